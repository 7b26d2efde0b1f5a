-- The detector's log: 'running' per run, 'no_eviction' ten seconds after each miss
-- before the run's first hit, and 'detected' at that hit; copies of a poll count once.
with polls as (
    select vm_id, run_started_at, polled_at,
           bool_or(coalesce(contains(payload, 'Preempt'), false)) as hit
    from event_polls
    group by vm_id, run_started_at, polled_at
), runs as (
    select vm_id, run_started_at, min(polled_at) filter (where hit) as first_hit
    from polls
    group by vm_id, run_started_at
)
select vm_id, run_started_at, run_started_at as logged_at, 'running' as status from runs
union all
select p.vm_id, p.run_started_at, p.polled_at + interval 10 second, 'no_eviction'
from polls p
join runs r on r.vm_id = p.vm_id and r.run_started_at = p.run_started_at
where not p.hit and (r.first_hit is null or p.polled_at < r.first_hit)
union all
select vm_id, run_started_at, first_hit, 'detected' from runs where first_hit is not null

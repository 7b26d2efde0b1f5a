-- Runs with a detection whose VM's next run also has one.
with runs as (
    select vm_id, run_started_at, bool_or(coalesce(contains(payload, 'Preempt'), false)) as evicted
    from event_polls
    group by vm_id, run_started_at
), ordered as (
    select vm_id, run_started_at, evicted,
           lead(run_started_at) over w as next_start,
           lead(evicted) over w as next_evicted
    from runs
    window w as (partition by vm_id order by run_started_at)
)
select vm_id, run_started_at as first_run, next_start as second_run,
       ((epoch_us(next_start) - epoch_us(run_started_at)) // 1000000)::bigint as gap_seconds
from ordered
where evicted and next_evicted

-- Sessions of consecutive runs per VM, ended by a run with a detection or a gap of more
-- than 300 seconds before the next run.
with runs as (
    select vm_id, run_started_at, bool_or(coalesce(contains(payload, 'Preempt'), false)) as evicted
    from event_polls
    group by vm_id, run_started_at
), marked as (
    select *, case when lag(run_started_at) over w is null
                     or epoch_us(run_started_at) - epoch_us(lag(run_started_at) over w) > 300000000
                     or lag(evicted) over w then 1 else 0 end as starts
    from runs
    window w as (partition by vm_id order by run_started_at)
), numbered as (
    select *, sum(starts) over (partition by vm_id order by run_started_at
                                rows between unbounded preceding and current row) as session
    from marked
)
select vm_id, min(run_started_at) as session_start, max(run_started_at) as session_end,
       count(*)::bigint as runs, arg_max(evicted, run_started_at) as ended_by_eviction
from numbered
group by vm_id, session

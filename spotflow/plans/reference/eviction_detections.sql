-- Per detector run with a flagged poll: the earliest flagged poll time and the number
-- of distinct earlier poll times in the run.
with hits as (
    select vm_id, run_started_at, min(polled_at) as detected_at
    from event_polls
    where contains(payload, 'Preempt')
    group by vm_id, run_started_at
)
select h.vm_id, h.run_started_at, h.detected_at,
       cast(count(distinct p.polled_at) filter (where p.polled_at < h.detected_at) as int)
           as poll_index
from hits h
join event_polls p on p.vm_id = h.vm_id and p.run_started_at = h.run_started_at
group by h.vm_id, h.run_started_at, h.detected_at

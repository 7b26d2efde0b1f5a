-- Every poll row, flagged when its raw text contains 'Preempt' (case-sensitive).
select vm_id, run_started_at, polled_at, coalesce(contains(payload, 'Preempt'), false) as is_preemption
from event_polls

-- Detections (first flagged poll per run) per region, size and UTC day of detection.
with usable as (
    select vm_id, fetched_at, document, document::json as j
    from vm_metadata
    where json_valid(document) and json_type(document::json) = 'OBJECT'
), vm_identity as (
    select vm_id,
           case when json_type(j, '$.compute.location') = 'VARCHAR'
                then j ->> '$.compute.location' end as location,
           case when json_type(j, '$.compute.vmSize') = 'VARCHAR'
                then j ->> '$.compute.vmSize' end as vmSize,
           case when json_type(j, '$.network.interface[0].ipv4.ipAddress[0].privateIpAddress')
                     = 'VARCHAR'
                then j ->> '$.network.interface[0].ipv4.ipAddress[0].privateIpAddress'
           end as privateIP
    from usable
    qualify row_number() over (partition by vm_id order by fetched_at desc, document desc) = 1
), detections as (
    select vm_id, run_started_at, min(polled_at) as detected_at
    from event_polls
    where contains(payload, 'Preempt')
    group by vm_id, run_started_at
)
select i.location, i.vmSize, cast(d.detected_at as date) as day,
       count(*)::bigint as evictions, count(distinct d.vm_id)::bigint as vms
from detections d
left join vm_identity i on i.vm_id = d.vm_id
group by i.location, i.vmSize, cast(d.detected_at as date)

-- Detections of VMs without a usable metadata document, with their metadata row count.
with usable as (
    select vm_id, fetched_at, document, document::json as j
    from vm_metadata
    where json_valid(document) and json_type(document::json) = 'OBJECT'
), vm_identity as (
    select vm_id, fetched_at,
           case when json_type(j, '$.compute.name') = 'VARCHAR' then j ->> '$.compute.name' end as name,
           case when json_type(j, '$.compute.resourceGroupName') = 'VARCHAR' then j ->> '$.compute.resourceGroupName' end as rgname,
           case when json_type(j, '$.compute.location') = 'VARCHAR' then j ->> '$.compute.location' end as location,
           case when json_type(j, '$.network.interface[0].ipv4.ipAddress[0].privateIpAddress') = 'VARCHAR' then j ->> '$.network.interface[0].ipv4.ipAddress[0].privateIpAddress' end as privateIP,
           case when json_type(j, '$.compute.sku') = 'VARCHAR' then j ->> '$.compute.sku' end as sku,
           case when json_type(j, '$.compute.vmSize') = 'VARCHAR' then j ->> '$.compute.vmSize' end as vmSize
    from usable
    qualify row_number() over (partition by vm_id order by fetched_at desc, document desc) = 1
), detections as (
    select vm_id, run_started_at, min(polled_at) as detected_at
    from event_polls
    where contains(payload, 'Preempt')
    group by vm_id, run_started_at
)
select d.vm_id, d.run_started_at, d.detected_at,
       (select count(*) from vm_metadata m where m.vm_id = d.vm_id)::bigint as metadata_rows
from detections d
where d.vm_id not in (select vm_id from vm_identity)

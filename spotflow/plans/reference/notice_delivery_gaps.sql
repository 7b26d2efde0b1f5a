-- Detections of named VMs with no post naming the VM within a minute of detection.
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
), posts as (
    select post_id, received_at,
           case when json_valid(body) and json_type(body::json) = 'OBJECT' then body::json end as j
    from notice_posts
), named as (
    select d.vm_id, d.run_started_at, i.name, d.detected_at
    from detections d join vm_identity i on i.vm_id = d.vm_id
    where i.name is not null
)
select n.vm_id, n.run_started_at, n.name, n.detected_at
from named n
where not exists (
    select 1 from posts p
    where case when json_type(j, '$.name') = 'VARCHAR' then j ->> '$.name' end = n.name
      and p.received_at >= n.detected_at
      and p.received_at <= n.detected_at + interval 60 second
)

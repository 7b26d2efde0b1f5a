-- Share of detector runs that saw a preemption, per VM size (null size a group).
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
), runs as (
    select vm_id, run_started_at, bool_or(coalesce(contains(payload, 'Preempt'), false)) as evicted
    from event_polls
    group by vm_id, run_started_at
)
select i.vmSize, count(*)::bigint as runs,
       count(*) filter (where r.evicted)::bigint as evictions,
       cast(count(*) filter (where r.evicted) as double) / count(*) as rate
from runs r
left join vm_identity i on i.vm_id = r.vm_id
group by i.vmSize

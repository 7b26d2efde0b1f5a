-- VMs per region and size from each VM's latest usable metadata document.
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
)
select location, vmSize, count(*)::bigint as vms, count(privateIP)::bigint as with_address
from vm_identity
group by location, vmSize

-- Per VM, refreshes whose size or first private address differs from the one before.
with usable as (
    select vm_id, fetched_at, document, document::json as j
    from vm_metadata
    where json_valid(document) and json_type(document::json) = 'OBJECT'
), per_fetch as (
    select vm_id, fetched_at,
           case when json_type(j, '$.compute.vmSize') = 'VARCHAR' then j ->> '$.compute.vmSize' end as vmSize,
           case when json_type(j, '$.network.interface[0].ipv4.ipAddress[0].privateIpAddress') = 'VARCHAR' then j ->> '$.network.interface[0].ipv4.ipAddress[0].privateIpAddress' end as privateIP
    from usable
    qualify row_number() over (partition by vm_id, fetched_at order by document desc) = 1
), lagged as (
    select *, row_number() over w as rn, lag(vmSize) over w as prev_size,
           lag(privateIP) over w as prev_ip
    from per_fetch
    window w as (partition by vm_id order by fetched_at)
)
select vm_id, fetched_at, 'vmSize' as field, prev_size as old_value, vmSize as new_value
from lagged where rn > 1 and prev_size is distinct from vmSize
union all
select vm_id, fetched_at, 'privateIP', prev_ip, privateIP
from lagged where rn > 1 and prev_ip is distinct from privateIP

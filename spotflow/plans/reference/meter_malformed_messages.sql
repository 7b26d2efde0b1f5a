-- Envelopes without a usable message: null or empty body, text that is not one JSON
-- object, or an object holding none of the four message keys.
with decoded as (
    select hub_partition, seq_no, enqueued_time, body, try_cast(try(decode(body)) as json) as j
    from meter_envelopes
)
select hub_partition, seq_no, enqueued_time,
       case when body is null then 'null'
            when octet_length(body) = 0 then 'empty'
            when j is null or json_type(j) <> 'OBJECT' then 'invalid'
            else 'no_fields' end as reason
from decoded
where body is null or octet_length(body) = 0 or j is null or json_type(j) <> 'OBJECT'
   or not list_has_any(json_keys(j), ['MeterId', 'SupplierId', 'Measurement', 'ObservationTime'])

-- Items (by meterId, first occurrence) added, removed or repriced between consecutive
-- complete listings ordered by completion time.
with pages as (
    select distinct on (p.snapshot_id, p.page_no) p.snapshot_id, p.page_no, p.items
    from price_pages p
    join snapshot_markers m on m.snapshot_id = p.snapshot_id
    where p.page_no >= 0 and p.page_no < m.page_count
), exploded as (
    select snapshot_id, page_no, unnest(items) as it, generate_subscripts(items, 1) - 1 as pos
    from pages
), items as (
    select snapshot_id, page_no, cast(page_no as bigint) * 1000000 + pos as item_pos,
       it.currencyCode as currencyCode,
       it.tierMinimumUnits as tierMinimumUnits,
       it.retailPrice as retailPrice,
       it.unitPrice as unitPrice,
       it.armRegionName as armRegionName,
       it.location as location,
       it.effectiveStartDate as effectiveStartDate,
       it.meterId as meterId,
       it.meterName as meterName,
       it.productId as productId,
       it.skuId as skuId,
       it.productName as productName,
       it.skuName as skuName,
       it.serviceName as serviceName,
       it.serviceId as serviceId,
       it.serviceFamily as serviceFamily,
       it.unitOfMeasure as unitOfMeasure,
       it.type as type,
       it.isPrimaryMeterRegion as isPrimaryMeterRegion,
       it.armSkuName as armSkuName,
       it.reservationTerm as reservationTerm
    from exploded
), firsts as (
    select snapshot_id, meterId, arg_min(unitPrice, item_pos) as price, count(*) as n
    from (select snapshot_id, meterId, unitPrice, item_pos,
                 row_number() over (partition by snapshot_id, meterId order by item_pos) as k
          from items where meterId is not null)
    where k = 1
    group by snapshot_id, meterId
), ordered as (
    select snapshot_id,
           lag(snapshot_id) over (order by completed_at, snapshot_id) as previous_snapshot_id
    from snapshot_markers
), steps as (
    select * from ordered where previous_snapshot_id is not null
), now_items as (
    select s.snapshot_id, s.previous_snapshot_id, f.meterId, f.price
    from steps s join firsts f on f.snapshot_id = s.snapshot_id
), old_items as (
    select s.snapshot_id, s.previous_snapshot_id, f.meterId, f.price
    from steps s join firsts f on f.snapshot_id = s.previous_snapshot_id
)
select coalesce(n.snapshot_id, o.snapshot_id) as snapshot_id,
       coalesce(n.previous_snapshot_id, o.previous_snapshot_id) as previous_snapshot_id,
       coalesce(n.meterId, o.meterId) as meterId,
       case when o.meterId is null then 'added' when n.meterId is null then 'removed'
            else 'changed' end as change,
       o.price as old_price, n.price as new_price
from now_items n
full join old_items o on o.snapshot_id = n.snapshot_id and o.meterId = n.meterId
where o.meterId is null or n.meterId is null or o.price is distinct from n.price

-- Region sweep rule for 'DS3 v2' / 'Virtual Machines DSv2 Series': every listed region
-- with the first matching spot and on-demand item's unit price.
with latest as (
    select snapshot_id, page_count
    from snapshot_markers
    order by completed_at desc, snapshot_id desc
    limit 1
), pages as (
    select distinct on (p.snapshot_id, p.page_no) p.snapshot_id, p.page_no, p.items
    from price_pages p
    join latest m on m.snapshot_id = p.snapshot_id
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
    select armRegionName,
           min(item_pos) filter (where contains(skuName, 'DS3 v2 Spot')) as spot_pos,
           min(item_pos) filter (where skuName = 'DS3 v2' and reservationTerm is null)
               as on_demand_pos
    from items
    where productName = 'Virtual Machines DSv2 Series'
    group by armRegionName
)
select r.region_pos, r.name as Location, sp.unitPrice as spot_price,
       od.unitPrice as on_demand_price
from regions r
left join firsts f on f.armRegionName = r.name
left join items sp on sp.item_pos = f.spot_pos
left join items od on od.item_pos = f.on_demand_pos

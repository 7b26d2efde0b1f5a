-- Per VM size, the region with the least spot price (ties: smaller region code).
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
), pairs as (
    select distinct armSkuName, armRegionName
    from items
    where armSkuName is not null and armRegionName is not null
), eligible as (
    select * from items
    where coalesce(serviceName = 'Virtual Machines'
                   and not contains(productName, 'Windows')
                   and not contains(productName, 'promo')
                   and not contains(meterName, 'Low Priority'), false)
      and reservationTerm is null
), firsts as (
    select armSkuName, armRegionName,
           min(item_pos) filter (where contains(meterName, 'Spot')) as spot_pos,
           min(item_pos) filter (where not contains(meterName, 'Spot')) as on_demand_pos
    from eligible
    group by armSkuName, armRegionName
), vm_size_prices as (
    select p.armSkuName, p.armRegionName, od.unitPrice as on_demand_price,
           sp.unitPrice as spot_price
    from pairs p
    left join firsts f on f.armSkuName = p.armSkuName and f.armRegionName = p.armRegionName
    left join items od on od.item_pos = f.on_demand_pos
    left join items sp on sp.item_pos = f.spot_pos
)
select armSkuName, armRegionName, spot_price, on_demand_price
from vm_size_prices
where spot_price is not null
qualify row_number() over (partition by armSkuName order by spot_price, armRegionName) = 1

-- Prices carried by well-formed notices against the catalog's prices for the same pair.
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
    select distinct snapshot_id, armSkuName, armRegionName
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
    select snapshot_id, armSkuName, armRegionName,
           min(item_pos) filter (where contains(meterName, 'Spot')) as spot_pos,
           min(item_pos) filter (where not contains(meterName, 'Spot')) as on_demand_pos
    from eligible
    group by snapshot_id, armSkuName, armRegionName
), vm_size_prices as (
    select p.snapshot_id, p.armSkuName, p.armRegionName, od.unitPrice as on_demand_price,
           sp.unitPrice as spot_price
    from pairs p
    left join firsts f on f.snapshot_id = p.snapshot_id and f.armSkuName = p.armSkuName
                      and f.armRegionName = p.armRegionName
    left join items od on od.snapshot_id = p.snapshot_id and od.item_pos = f.on_demand_pos
    left join items sp on sp.snapshot_id = p.snapshot_id and sp.item_pos = f.spot_pos
), posts as (
    select post_id, received_at,
           case when json_valid(body) and json_type(body::json) = 'OBJECT' then body::json end as j
    from notice_posts
), carried as (
    select post_id, case when json_type(j, '$.vmSize') = 'VARCHAR' then j ->> '$.vmSize' end as vmSize, case when json_type(j, '$.location') = 'VARCHAR' then j ->> '$.location' end as location,
           case when json_type(j, '$.vmPrice') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                then cast(j ->> '$.vmPrice' as double) end as vmPrice,
           case when json_type(j, '$.spotVmPrice') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                then cast(j ->> '$.spotVmPrice' as double) end as spotVmPrice
    from posts
)
select c.post_id, c.vmSize, c.location, c.vmPrice, c.spotVmPrice,
       v.on_demand_price as catalog_vm_price, v.spot_price as catalog_spot_price,
       c.vmPrice - cast(v.on_demand_price as double) as vm_price_diff,
       c.spotVmPrice - cast(v.spot_price as double) as spot_price_diff
from carried c
left join vm_size_prices v on v.armSkuName = c.vmSize and v.armRegionName = c.location
where c.vmSize is not null and c.location is not null and c.vmPrice is not null
  and c.spotVmPrice is not null

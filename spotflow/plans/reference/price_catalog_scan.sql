-- Items of every marked listing: pages 0 .. page_count-1, each page once, with
-- item_pos = page_no * 1,000,000 + the zero-based position in the page's list.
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
)
select * from items

-- The region list in region_pos order without its first entry.
select region_pos, name from regions order by region_pos offset 1

-- (hub_partition, seq_no) stored in more than one row, with the row count.
select hub_partition, seq_no, count(*) as copies
from meter_envelopes
group by hub_partition, seq_no
having count(*) > 1

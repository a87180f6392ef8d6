-- Per partition: record count, offset range and append-time range.
select "partition", count(*) as record_count, min("offset") as min_offset, max("offset") as max_offset,
       min("timestamp") as min_timestamp, max("timestamp") as max_timestamp
from trade_topic group by "partition"

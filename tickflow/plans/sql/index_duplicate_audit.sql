-- Trades stored in more than one row.
with per_batch as (
  select symbol, trade_timestamp, batch_id, count(*) as n from trade_index
  where symbol is not null and trade_timestamp is not null group by all)
select symbol, trade_timestamp, sum(n) as doc_count, count(*) as batch_count, max(n) > 1 as twice_in_batch
from per_batch group by symbol, trade_timestamp having sum(n) > 1

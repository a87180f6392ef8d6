-- Count and mean of finite trade values in [0, 1000).
select 0.0 as range_from, 1000.0 as range_to, count(*) as trade_count,
       cast(sum(try_cast(trade_value as decimal(38,10))) as double) / nullif(count(*), 0) as avg_value
from trade_index where isfinite(trade_value) and trade_value >= 0 and trade_value < 1000

-- Histogram of finite trade values with width 100, per direction.
select trade_direction, floor(trade_value / 100.0) * 100.0 as bucket_start, count(*) as trade_count,
       cast(sum(try_cast(trade_value as decimal(38,10))) as double) / count(*) as avg_value
from trade_index where isfinite(trade_value)
group by trade_direction, floor(trade_value / 100.0)

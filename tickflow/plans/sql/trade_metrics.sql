-- Count, finite count, exact sum, mean and exact median of trade value.
select count(*) as trade_count,
       count(*) filter (where isfinite(trade_value)) as value_count,
       coalesce(cast(sum(try_cast(trade_value as decimal(38,10))) filter (where isfinite(trade_value)) as double), 0) as total_value,
       cast(sum(try_cast(trade_value as decimal(38,10))) filter (where isfinite(trade_value)) as double)
         / nullif(count(*) filter (where isfinite(trade_value)), 0) as avg_value,
       median(trade_value) filter (where isfinite(trade_value)) as median_value
from trade_index

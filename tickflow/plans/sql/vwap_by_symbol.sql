-- Volume-weighted average price per symbol over rows with finite price and quantity.
select symbol, count(*) as trade_count,
       coalesce(cast(sum(try_cast(quantity as decimal(38,10))) as double), 0) as total_quantity,
       coalesce(cast(sum(try_cast(price * quantity as decimal(38,10))) as double), 0) as total_value,
       cast(sum(try_cast(price * quantity as decimal(38,10))) as double)
         / nullif(cast(sum(try_cast(quantity as decimal(38,10))) as double), 0) as vwap
from trade_index
where isfinite(price) and isfinite(quantity)
group by symbol

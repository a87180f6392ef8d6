-- Exact sum of the finite trade values of the serving table.
select coalesce(cast(sum(try_cast(trade_value as decimal(38,10))) filter (where isfinite(trade_value)) as double), 0) as total_value
from trade_index

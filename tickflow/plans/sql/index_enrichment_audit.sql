-- Stored rows whose derived columns disagree with the enrichment rules.
-- DuckDB, like Spark, treats NaN as equal to NaN in these comparisons.
with expected as (
  select doc_id, trade_direction, trade_value, is_anomaly,
         case when market_status then 'Sell' else 'Buy' end as d,
         price * quantity as v,
         coalesce(price > 100000 or isnan(price), false) as a
  from trade_index)
select doc_id,
       case when trade_direction is distinct from d then 'direction'
            when trade_value is distinct from v then 'value'
            when is_anomaly is distinct from a then 'anomaly' end as "check"
from expected
where trade_direction is distinct from d or trade_value is distinct from v or is_anomaly is distinct from a

-- Value per direction, top five plus Other, with shares.
with agg as (
  select trade_direction as k,
         coalesce(sum(try_cast(trade_value as decimal(38,10))) filter (where isfinite(trade_value)), 0) as v
  from trade_index where trade_direction is not null group by 1),
ranked as (select *, row_number() over (order by v desc, k asc nulls first) as rn from agg),
buckets as (
  select k as trade_direction, false as is_other, v from ranked where rn <= 5
  union all
  select 'Other', true, sum(v) from ranked where rn > 5 having count(*) > 0)
select trade_direction, is_other, cast(v as double) as total_value,
       case when sum(cast(v as double)) over () = 0 then null
            else cast(v as double) / sum(cast(v as double)) over () end as share
from buckets

-- The five seconds with the most traded quantity plus Other.
with agg as (
  select trade_time as k,
         coalesce(sum(try_cast(quantity as decimal(38,10))) filter (where isfinite(quantity)), 0) as v
  from trade_index where trade_time is not null group by 1),
ranked as (select *, row_number() over (order by v desc, k asc) as rn from agg)
select k as trade_time, false as is_other, cast(v as double) as total_quantity from ranked where rn <= 5
union all
select 'Other', true, cast(sum(v) as double) from ranked where rn > 5 having count(*) > 0

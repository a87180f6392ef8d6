-- The two seconds with the highest average trade value plus Other.
with agg as (
  select trade_time as k, count(*) as c, sum(try_cast(trade_value as decimal(38,10))) as s
  from trade_index where trade_time is not null and isfinite(trade_value) group by 1),
ranked as (select *, row_number() over (order by cast(s as double) / c desc, k asc) as rn from agg)
select k as trade_time, false as is_other, c as trade_count, cast(s as double) / c as avg_value from ranked where rn <= 2
union all
select 'Other', true, sum(c), cast(sum(s) as double) / sum(c) from ranked where rn > 2 having count(*) > 0

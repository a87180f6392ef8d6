-- Top three directions by average value plus Other, per automatic value bucket.
with vals as (select trade_direction, trade_value as v from trade_index where isfinite(trade_value)),
rng as (select (max(v) - min(v)) / 100.0 as step, min(v) = max(v) as flat from vals),
cand as (
  select min(c) as w from (
    select d * (case when k + s >= 0 then pow(10.0, k + s) else 1.0 / pow(10.0, -(k + s)) end) as c
    from rng, (select floor(log10(step)) as k from rng where step > 0),
         (values (1.0), (2.0), (5.0)) as ds(d), (values (-1), (0), (1)) as ss(s)) x, rng
  where c >= rng.step),
width as (select case when (select flat from rng) then 1.0 else (select w from cand) end as w),
per_dir as (select trade_direction, sum(try_cast(v as decimal(38,10))) / count(*) as a from vals group by 1),
top as (select trade_direction from per_dir order by a desc, trade_direction asc nulls first limit 3),
labeled as (
  select case when t.trade_direction is not null then x.trade_direction else 'Other' end as trade_direction,
         t.trade_direction is null as is_other, floor(x.v / width.w) as b, x.v
  from vals x cross join width left join top t on x.trade_direction is not distinct from t.trade_direction)
select trade_direction, is_other, b * (select w from width) as bucket_start,
       cast(sum(try_cast(v as decimal(38,10))) as double) / count(*) as avg_value
from labeled group by trade_direction, is_other, b

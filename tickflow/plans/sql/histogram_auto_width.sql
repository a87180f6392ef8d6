-- Automatic histogram width for trade values with at most 100 bars.
with vals as (select trade_value as v from trade_index where isfinite(trade_value)),
rng as (select min(v) as lo, max(v) as hi, (max(v) - min(v)) / 100.0 as step from vals),
cand as (
  select min(c) as w from (
    select d * (case when k + s >= 0 then pow(10.0, k + s) else 1.0 / pow(10.0, -(k + s)) end) as c
    from (select floor(log10(step)) as k from rng where step > 0),
         (values (1.0), (2.0), (5.0)) as ds(d), (values (-1), (0), (1)) as ss(s)) x, rng
  where c >= rng.step),
width as (select case when lo is null then null when lo = hi then 1.0 else (select w from cand) end as w from rng)
select lo as min_value, hi as max_value, (select w from width) as width,
       (select count(distinct floor(v / (select w from width))) from vals) as bucket_count
from rng

-- All seven dashboard panels in one long result, each tagged with its panel name.
select 'median_sell_price' as panel, cast(null as varchar) as trade_direction, cast(null as varchar) as trade_time,
       cast(null as boolean) as is_other, cast(null as boolean) as is_other_direction,
       cast(null as double) as bucket_start, cast(median_price as double) as measure, cast(null as double) as share
from (
    select median(price) as median_price
    from trade_index
    where market_status and price is not null and not isnan(price)
) as median_sell_price_rows
union all
select 'total_trade_value' as panel, cast(null as varchar) as trade_direction, cast(null as varchar) as trade_time,
       cast(null as boolean) as is_other, cast(null as boolean) as is_other_direction,
       cast(null as double) as bucket_start, cast(total_value as double) as measure, cast(null as double) as share
from (
    select coalesce(cast(sum(try_cast(trade_value as decimal(38,10))) filter (where isfinite(trade_value)) as double), 0) as total_value
    from trade_index
) as total_trade_value_rows
union all
select 'value_share_by_direction' as panel, cast(trade_direction as varchar) as trade_direction, cast(null as varchar) as trade_time,
       cast(is_other as boolean) as is_other, cast(null as boolean) as is_other_direction,
       cast(null as double) as bucket_start, cast(total_value as double) as measure, cast(share as double) as share
from (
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
) as value_share_by_direction_rows
union all
select 'top_seconds_by_quantity' as panel, cast(null as varchar) as trade_direction, cast(trade_time as varchar) as trade_time,
       cast(is_other as boolean) as is_other, cast(null as boolean) as is_other_direction,
       cast(null as double) as bucket_start, cast(total_quantity as double) as measure, cast(null as double) as share
from (
    with agg as (
      select trade_time as k,
             coalesce(sum(try_cast(quantity as decimal(38,10))) filter (where isfinite(quantity)), 0) as v
      from trade_index where trade_time is not null group by 1),
    ranked as (select *, row_number() over (order by v desc, k asc) as rn from agg)
    select k as trade_time, false as is_other, cast(v as double) as total_quantity from ranked where rn <= 5
    union all
    select 'Other', true, cast(sum(v) as double) from ranked where rn > 5 having count(*) > 0
) as top_seconds_by_quantity_rows
union all
select 'busiest_seconds' as panel, cast(null as varchar) as trade_direction, cast(trade_time as varchar) as trade_time,
       cast(is_other as boolean) as is_other, cast(null as boolean) as is_other_direction,
       cast(null as double) as bucket_start, cast(trade_count as double) as measure, cast(null as double) as share
from (
    with agg as (select trade_time as k, count(*) as c from trade_index where trade_time is not null group by 1),
    ranked as (select *, row_number() over (order by c desc, k asc) as rn from agg)
    select k as trade_time, false as is_other, c as trade_count from ranked where rn <= 3
    union all
    select 'Other', true, sum(c) from ranked where rn > 3 having count(*) > 0
) as busiest_seconds_rows
union all
select 'avg_value_histogram' as panel, cast(trade_direction as varchar) as trade_direction, cast(null as varchar) as trade_time,
       cast(is_other as boolean) as is_other, cast(null as boolean) as is_other_direction,
       cast(bucket_start as double) as bucket_start, cast(avg_value as double) as measure, cast(null as double) as share
from (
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
) as avg_value_histogram_rows
union all
select 'activity_by_direction' as panel, cast(trade_direction as varchar) as trade_direction, cast(trade_time as varchar) as trade_time,
       cast(is_other as boolean) as is_other, cast(is_other_direction as boolean) as is_other_direction,
       cast(null as double) as bucket_start, cast(trade_count as double) as measure, cast(null as double) as share
from (
    with base as (select trade_time, trade_direction from trade_index where trade_time is not null),
    outer_rank as (
      select trade_time, row_number() over (order by count(*) desc, trade_time asc) as rn
      from base group by trade_time),
    folded as (
      select case when o.rn <= 100 then b.trade_time else 'Other' end as trade_time,
             o.rn > 100 as is_other, b.trade_direction
      from base b join outer_rank o using (trade_time)),
    inner_agg as (select trade_time, is_other, trade_direction, count(*) as c from folded group by all),
    inner_rank as (
      select *, row_number() over (partition by trade_time, is_other order by c desc, trade_direction asc nulls first) as rn
      from inner_agg)
    select trade_time, is_other, trade_direction, false as is_other_direction, c as trade_count from inner_rank where rn <= 3
    union all
    select trade_time, is_other, 'Other', true, sum(c) from inner_rank where rn > 3 group by trade_time, is_other
) as activity_by_direction_rows

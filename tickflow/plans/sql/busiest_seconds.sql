-- The three seconds with the most stored trades plus Other.
with agg as (select trade_time as k, count(*) as c from trade_index where trade_time is not null group by 1),
ranked as (select *, row_number() over (order by c desc, k asc) as rn from agg)
select k as trade_time, false as is_other, c as trade_count from ranked where rn <= 3
union all
select 'Other', true, sum(c) from ranked where rn > 3 having count(*) > 0

-- Top five symbols by count plus Other; null symbols are a bucket of their own.
with agg as (select symbol as k, count(*) as c from trade_index group by 1),
ranked as (select *, row_number() over (order by c desc, k asc nulls first) as rn from agg)
select k as symbol, false as is_other, c as trade_count from ranked where rn <= 5
union all
select 'Other', true, sum(c) from ranked where rn > 5 having count(*) > 0

-- Top hundred seconds by count plus Other, each split into top three directions plus Other.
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

-- Top five symbols by count plus Other, each split into its three busiest seconds plus Other.
with base as (select symbol, trade_time from trade_index where symbol is not null),
outer_rank as (select symbol, row_number() over (order by count(*) desc, symbol) as rn from base group by symbol),
folded as (
  select case when o.rn <= 5 then b.symbol else 'Other' end as symbol, o.rn > 5 as is_other, b.trade_time
  from base b join outer_rank o using (symbol) where b.trade_time is not null),
inner_agg as (select symbol, is_other, trade_time, count(*) as c from folded group by all),
inner_rank as (
  select *, row_number() over (partition by symbol, is_other order by c desc, trade_time) as rn from inner_agg)
select symbol, is_other, trade_time, false as is_other_time, c as trade_count from inner_rank where rn <= 3
union all
select symbol, is_other, 'Other', true, sum(c) from inner_rank where rn > 3 group by symbol, is_other

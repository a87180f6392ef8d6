-- Top ten symbols by traded value plus Other, split by direction.
with base as (select symbol, trade_direction, trade_value from trade_index where symbol is not null),
outer_rank as (
  select symbol, row_number() over (
    order by coalesce(sum(try_cast(trade_value as decimal(38,10))) filter (where isfinite(trade_value)), 0) desc, symbol) as rn
  from base group by symbol)
select case when o.rn <= 10 then b.symbol else 'Other' end as symbol, o.rn > 10 as is_other, b.trade_direction,
       count(*) as trade_count,
       coalesce(cast(sum(try_cast(b.trade_value as decimal(38,10))) filter (where isfinite(b.trade_value)) as double), 0) as total_value
from base b join outer_rank o using (symbol)
group by 1, 2, 3

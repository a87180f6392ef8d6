-- Exact median price of the top five symbols by count plus Other.
with base as (select symbol, price from trade_index where symbol is not null),
ranked as (select symbol, row_number() over (order by count(*) desc, symbol) as rn from base group by symbol)
select case when r.rn <= 5 then b.symbol else 'Other' end as symbol, r.rn > 5 as is_other, count(*) as trade_count,
       median(b.price) filter (where b.price is not null and not isnan(b.price)) as median_price
from base b join ranked r using (symbol)
group by 1, 2

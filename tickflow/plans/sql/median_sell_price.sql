-- Exact median price of sell trades in the serving table.
select median(price) as median_price
from trade_index
where market_status and price is not null and not isnan(price)

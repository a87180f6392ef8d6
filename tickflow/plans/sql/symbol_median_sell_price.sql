-- Median sell price of the symbol ZORUSDQ, matched exactly.
select 'ZORUSDQ' as symbol,
       (select median(price) from trade_index
        where symbol = 'ZORUSDQ' and market_status and price is not null and not isnan(price)) as median_price

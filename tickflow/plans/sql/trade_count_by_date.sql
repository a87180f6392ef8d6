-- Daily totals by the date part of the trade time.
select substr(trade_time, 1, 10) as trade_date, count(*) as trade_count,
       coalesce(cast(sum(try_cast(trade_value as decimal(38,10))) filter (where isfinite(trade_value)) as double), 0) as total_value,
       count(*) filter (where is_anomaly) as anomaly_count
from trade_index group by 1

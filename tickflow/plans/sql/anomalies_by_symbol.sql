-- Per symbol: rows, anomaly rows and their share.
select symbol, count(*) as trade_count, count(*) filter (where is_anomaly) as anomaly_count,
       (count(*) filter (where is_anomaly)) / count(*) as anomaly_share
from trade_index group by symbol

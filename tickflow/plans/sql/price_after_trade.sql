WITH trades AS (
  SELECT DISTINCT ON (symbol, trade_timestamp) symbol, trade_timestamp, price, trade_direction,
    try_strptime(trade_time, '%Y-%m-%d %H:%M:%S') AS t
  FROM trade_index
  WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL AND isfinite(price) AND price > 0
    AND try_strptime(trade_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  ORDER BY symbol, trade_timestamp, doc_id
), moves AS (
  SELECT *, arg_max(price, (t, trade_timestamp)) OVER (
    PARTITION BY symbol ORDER BY t RANGE BETWEEN CURRENT ROW AND INTERVAL 1 HOUR FOLLOWING
  ) AS later
  FROM trades
)
SELECT symbol, trade_direction, count(*) AS trade_count, avg(later / price) AS avg_price_ratio
FROM moves GROUP BY symbol, trade_direction

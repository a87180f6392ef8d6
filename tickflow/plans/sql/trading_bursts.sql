WITH timed AS (
  SELECT symbol, trade_time, trade_value, try_strptime(trade_time, '%Y-%m-%d %H:%M:%S') AS t
  FROM trade_index WHERE symbol IS NOT NULL
), marked AS (
  SELECT *, t - lag(t) OVER (PARTITION BY symbol ORDER BY t) < INTERVAL 60 SECOND AS goes_on
  FROM timed WHERE t IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (WHERE goes_on IS NOT TRUE) OVER (PARTITION BY symbol ORDER BY t ROWS UNBOUNDED PRECEDING) AS run
  FROM marked
)
SELECT symbol, min(trade_time) AS start_time, max(trade_time) AS end_time, count(*) AS trade_count,
  coalesce(sum(trade_value) FILTER (WHERE isfinite(trade_value)), 0) AS total_value
FROM numbered GROUP BY symbol, run

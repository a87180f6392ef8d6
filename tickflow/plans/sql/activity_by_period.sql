WITH timed AS (
  SELECT *, try_strptime(trade_time, '%Y-%m-%d %H:%M:%S') AS t FROM trade_index
)
SELECT level, strftime(date_trunc(level, t), '%Y-%m-%d %H:%M:%S') AS period_start, trade_direction,
  count(*) AS trade_count,
  coalesce(sum(quantity) FILTER (WHERE isfinite(quantity)), 0) AS total_quantity,
  coalesce(sum(trade_value) FILTER (WHERE isfinite(trade_value)), 0) AS total_value
FROM timed, (VALUES ('minute'), ('hour'), ('day')) AS levels(level)
WHERE t IS NOT NULL
GROUP BY ALL

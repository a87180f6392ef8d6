"""DuckDB SQL that states what a corpus query returns, written independently of its Spark plan."""

FILTER_INTERACTIONS = r"""
WITH texts AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
    regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), marks AS (
  SELECT doc_id, bool_or(quality = 1) AS good, bool_or(toxic = 1) AS toxic FROM labels GROUP BY doc_id
), failed AS (
  SELECT part, coalesce(good, false) AS good, coalesce(toxic, false) AS toxic,
    (len(words) < 200)::int
    + 2 * (100 * len(list_distinct(words)) < 50 * len(words))::int
    + 4 * (100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 2 * length(text))::int
    + 8 * regexp_matches(text, '[#$%&*|]')::int
    + 16 * coalesce(doc_id > min(doc_id) OVER (PARTITION BY text), false)::int AS fails
  FROM texts LEFT JOIN marks USING (doc_id)
), sets AS (
  SELECT part, fails, count(*) AS n, count(*) FILTER (WHERE good) AS good, count(*) FILTER (WHERE toxic) AS toxic
  FROM failed GROUP BY part, fails
), letters AS (
  SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), orders AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), steps AS (
  SELECT filter_order, step, 1 << (ascii(filter_order[step]) - 65) AS own,
    list_sum([CASE WHEN strpos(filter_order, x) < step THEN 1 << (ascii(x) - 65) ELSE 0 END FOR x IN ['A', 'B', 'C', 'D', 'E']])::int AS before
  FROM orders, (SELECT unnest([1, 2, 3, 4, 5]) AS step)
), counted AS (
  SELECT part, filter_order, step, own,
    sum(n) FILTER (WHERE fails & (before | own) = 0) AS kept,
    sum(n) FILTER (WHERE fails & own > 0 AND fails & before = 0) AS removed,
    sum(n) FILTER (WHERE fails & own > 0 AND fails & before > 0) AS redundant,
    sum(n) FILTER (WHERE fails = own) AS unique_fails,
    sum(good) FILTER (WHERE fails & own > 0 AND fails & before = 0) AS good_lost,
    sum(toxic) FILTER (WHERE fails & own > 0 AND fails & before = 0) AS toxic_lost
  FROM sets, steps GROUP BY ALL
)
SELECT part, filter_order, step, coalesce(kept, 0)::bigint AS kept, coalesce(removed, 0)::bigint AS removed,
  coalesce(redundant, 0)::bigint AS redundant, coalesce(unique_fails, 0)::bigint AS unique_fails,
  coalesce(good_lost, 0)::bigint AS good_lost, coalesce(toxic_lost, 0)::bigint AS toxic_lost,
  coalesce(sum(removed) OVER (PARTITION BY part, own), 0)::bigint AS shapley
FROM counted
"""

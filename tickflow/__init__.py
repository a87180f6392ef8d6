"""tickflow: trade-message ingest, enrichment and dashboard analytics on Spark.

Trade messages arrive as JSON text from an exchange feed, pass through a
message log, are enriched into typed rows (direction, value, price-anomaly
flag) and stored in a serving table, from which dashboard panels are
computed. Every step is a DataFrame transformation that works the same on
tables and on streams.
"""

from tickflow.plans.enrichment import enrich_trades, parse_trades

__all__ = ["enrich_trades", "parse_trades"]

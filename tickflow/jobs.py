"""Runnable jobs: each reads the trade tables under a folder and returns a DataFrame.

Every job takes ``(spark, tables)``, where ``tables`` is a folder holding
``trade_topic.parquet`` (the message log), ``trade_index.parquet`` (the
serving table) and ``feed_lines.parquet`` (captured feed lines). Batch jobs
return DataFrames to run (the snapshot computes its shared parts at once); streaming jobs run their stream to completion
(``availableNow``) under a new folder inside the session's checkpoint folder
and return what the sink holds as a batch DataFrame.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions import payload_text, render_epoch_ms
from tickflow.plans import audits, dashboard, explore, outliers, periods, quantiles, sequences
from tickflow.plans.enrichment import enrich_trades, parse_trades, trade_keys
from tickflow.schema import PUBLISH_SCHEMA
from tickflow.sources import topic as topic_source
from tickflow.sources.serving import compact, export_documents, find_trades, read_days, read_stored, read_trades, store_by_date, store_by_id
from tickflow.sources.storage import new_work_dir
from tickflow.streaming import live
from tickflow.streaming.candles import maintain_candles, read_candles
from tickflow.streaming.counters import count_distinct_trades, count_frequent_seconds, distinct_trades, frequent_seconds
from tickflow.streaming.documents import read_documents, stream_documents
from tickflow.streaming.lost_trades import lost_trades, watch_lost_trades
from tickflow.streaming.pipeline import run_pipeline, run_to_end
from tickflow.streaming.quarantine import QUARANTINE_SCHEMA, write_with_quarantine
from tickflow.streaming.upsert import new_trades, rebuild_history

DEFAULT_REPLAY_START = "2025-06-06T12:00:00Z"


def table_path(tables: str, name: str) -> str:
    """Path of table ``name`` inside the tables folder."""
    return os.path.join(tables, f"{name}.parquet")


def topic_records(spark: SparkSession, tables: str) -> DataFrame:
    """The topic table as a bounded scan of message-log records."""
    return topic_source.scan_topic(spark, table_path(tables, "trade_topic"))


def stored_trades(spark: SparkSession, tables: str) -> DataFrame:
    """The serving table with its document and batch columns."""
    return read_stored(spark, table_path(tables, "trade_index"))


def serving_trades(spark: SparkSession, tables: str) -> DataFrame:
    """The serving table as the twelve panel columns."""
    return read_trades(spark, table_path(tables, "trade_index"))


# --- topic --------------------------------------------------------------------


def topic_replay_text(spark: SparkSession, tables: str) -> DataFrame:
    """Every retained topic record as UTF-8 text keyed by partition and offset (bad bytes become U+FFFD)."""
    return topic_source.replay_text(topic_records(spark, tables))


def topic_offset_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic partition: record count, offset range and append-time range, to pick replay starts."""
    return topic_source.offset_ranges(topic_records(spark, tables))


def parse_trade_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Each topic payload parsed against the nine-field wire schema; bad messages give rows of nulls."""
    return parse_trades(topic_records(spark, tables), keep=["partition", "offset"])


def enrich_topic(spark: SparkSession, tables: str) -> DataFrame:
    """Every topic record as one typed trade row with direction, value and anomaly flag."""
    return enrich_trades(topic_records(spark, tables), keep=["partition", "offset"])


def replay_since_timestamp(spark: SparkSession, tables: str, start: str = DEFAULT_REPLAY_START) -> DataFrame:
    """Topic records appended at or after ``start``, enriched; for resuming without a checkpoint."""
    records = topic_source.since(topic_records(spark, tables), start)
    return enrich_trades(records, keep=["partition", "offset"])


def trade_time_render_zone(spark: SparkSession, tables: str, tz: str = "America/New_York") -> DataFrame:
    """Each record's trade time rendered as a wall-clock string in zone ``tz``."""
    parsed = parse_trades(topic_records(spark, tables), keep=["partition", "offset"], fields=["trade_time_ms"])
    return parsed.select("partition", "offset", render_epoch_ms(F.col("trade_time_ms"), tz).alias("trade_time"))


def late_record_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Records per lateness band (append time minus trade time), to choose watermarks."""
    return audits.lateness_profile(topic_records(spark, tables))


def duplicate_delivery_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Trades the topic delivered more than once, with payload variants and first/last arrival."""
    return audits.duplicate_deliveries(topic_records(spark, tables))


# --- serving table ----------------------------------------------------------------


def serving_table_read(spark: SparkSession, tables: str) -> DataFrame:
    """The serving table's twelve columns read with their fixed schema."""
    return serving_trades(spark, tables)


def median_sell_price(spark: SparkSession, tables: str) -> DataFrame:
    """Dashboard number: exact median price of stored sell trades."""
    return dashboard.median_sell_price(serving_trades(spark, tables))


def total_trade_value(spark: SparkSession, tables: str) -> DataFrame:
    """Dashboard number: exact total of the finite trade values."""
    return dashboard.total_trade_value(serving_trades(spark, tables))


def value_share_by_direction(spark: SparkSession, tables: str) -> DataFrame:
    """Dashboard donut: value per direction, top five plus Other, with shares."""
    return dashboard.value_share_by_direction(serving_trades(spark, tables))


def top_seconds_by_quantity(spark: SparkSession, tables: str) -> DataFrame:
    """Dashboard bars: the five seconds with the most traded quantity plus Other."""
    return dashboard.top_seconds_by_quantity(serving_trades(spark, tables))


def busiest_seconds(spark: SparkSession, tables: str) -> DataFrame:
    """Dashboard line: the three seconds with the most trades plus Other."""
    return dashboard.busiest_seconds(serving_trades(spark, tables))


def avg_value_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Dashboard bars: average value per automatic bucket for the top three directions plus Other."""
    return dashboard.avg_value_histogram(serving_trades(spark, tables))


def activity_by_direction(spark: SparkSession, tables: str) -> DataFrame:
    """Dashboard area chart: top hundred seconds plus Other, split into top directions plus Other."""
    return dashboard.activity_by_direction(serving_trades(spark, tables))


def dashboard_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """All seven dashboard panels over one snapshot of the serving table, in one long result."""
    return dashboard.dashboard_snapshot(serving_trades(spark, tables))


def sell_trades_match(spark: SparkSession, tables: str) -> DataFrame:
    """Stored rows whose side flag is exactly true (sell trades)."""
    return explore.sell_trades(stored_trades(spark, tables))


def sell_trades_negated(spark: SparkSession, tables: str) -> DataFrame:
    """Stored rows whose side flag is not exactly true, nulls included."""
    return explore.sell_trades(stored_trades(spark, tables), negate=True)


def symbol_median_sell_price(spark: SparkSession, tables: str, symbol: str = "ZORUSDQ") -> DataFrame:
    """The median sell price panel restricted to one symbol, matched exactly."""
    return explore.symbol_median_sell_price(serving_trades(spark, tables), symbol)


def median_sell_price_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median sell price from a mergeable sketch (rank error under 1/10000)."""
    return explore.median_sell_price_approx(serving_trades(spark, tables))


def top_symbols_with_missing(spark: SparkSession, tables: str) -> DataFrame:
    """Top five symbols by count plus Other, with null symbols as a bucket of their own."""
    return explore.top_symbols_with_missing(serving_trades(spark, tables))


def value_histogram_fixed_width(spark: SparkSession, tables: str, width: float = 100.0) -> DataFrame:
    """Trade-value histogram of a given width per direction: count and mean per bucket."""
    return explore.value_histogram(serving_trades(spark, tables), width)


def histogram_auto_width(spark: SparkSession, tables: str, max_bars: int = 100) -> DataFrame:
    """The automatic histogram width for trade values, with the range and bucket count."""
    return explore.histogram_width(serving_trades(spark, tables), max_bars)


def range_buckets(spark: SparkSession, tables: str) -> DataFrame:
    """Count and mean of trade values per explicit range, by default [0, 1000)."""
    return explore.value_ranges(serving_trades(spark, tables))


def symbol_direction_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Top ten symbols by traded value plus Other, each split by direction."""
    return explore.symbol_direction_breakdown(serving_trades(spark, tables))


def symbol_value_share(spark: SparkSession, tables: str) -> DataFrame:
    """Top ten symbols' share of traded value plus Other."""
    return explore.symbol_value_share(serving_trades(spark, tables))


def top_seconds_per_symbol(spark: SparkSession, tables: str) -> DataFrame:
    """Top five symbols by count plus Other, each split into its three busiest seconds plus Other."""
    return explore.top_seconds_per_symbol(serving_trades(spark, tables))


def top_seconds_by_avg_value(spark: SparkSession, tables: str) -> DataFrame:
    """Seconds with the highest average value plus Other (sum over count of the rest)."""
    return explore.top_seconds_by_avg_value(serving_trades(spark, tables))


def median_price_by_top_symbols(spark: SparkSession, tables: str) -> DataFrame:
    """Exact median price of the top five symbols by count plus Other."""
    return explore.median_price_by_top_symbols(serving_trades(spark, tables))


def trade_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Row count, finite-value count, exact sum, mean and exact median of trade value."""
    return explore.trade_metrics(serving_trades(spark, tables))


def index_preview(spark: SparkSession, tables: str) -> DataFrame:
    """The first ten stored rows by symbol, trade id and document id, with the total count."""
    return explore.preview(stored_trades(spark, tables))


def anomalies_by_symbol(spark: SparkSession, tables: str) -> DataFrame:
    """Per symbol: rows, anomaly rows and their share."""
    return explore.anomalies_by_symbol(serving_trades(spark, tables))


def trade_count_by_date(spark: SparkSession, tables: str) -> DataFrame:
    """Daily rows, value and anomalies by the UTC date of the trade time."""
    return explore.trade_count_by_date(serving_trades(spark, tables))


def index_duplicate_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Trades stored in more than one row, with their batches."""
    return audits.stored_duplicates(stored_trades(spark, tables))


def index_enrichment_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Stored rows whose derived columns disagree with the enrichment rules."""
    return audits.enrichment_mismatches(stored_trades(spark, tables))


def index_topic_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Trade keys found in both the topic and the serving table, or in only one of them."""
    topic = trade_keys(topic_records(spark, tables))
    return audits.reconcile(topic, stored_trades(spark, tables))


# --- streams, sinks and writes -------------------------------------------------------
#
# These jobs run their stream or write to completion under a new folder inside
# the session's checkpoint folder, then return what the sink holds.

BOUNDED = {"availableNow": True}


def topic_stream(spark: SparkSession, tables: str, options: dict | None = None) -> DataFrame:
    """The topic table of ``tables`` subscribed to as a stream of new files."""
    return topic_source.read_topic(spark, table_path(tables, "trade_topic"), options=options)


def _enrich_to_new_target(spark: SparkSession, tables: str, name: str, **params) -> DataFrame:
    """Run the enrichment stream over the topic into a new target and read the target back."""
    work = new_work_dir(spark, name)
    target = f"{work}/serving"
    run_to_end(run_pipeline(topic_stream(spark, tables), target, f"{work}/checkpoint", trigger=BOUNDED, **params))
    return read_trades(spark, target)


def stream_enrich_to_index(spark: SparkSession, tables: str) -> DataFrame:
    """The main streaming job, run over the whole retained topic."""
    return _enrich_to_new_target(spark, tables, "stream-enrich")


def keyed_stream_write(spark: SparkSession, tables: str) -> DataFrame:
    """Streaming enrichment that stores one row per trade key, checked against stored keys."""
    return _enrich_to_new_target(spark, tables, "keyed-write", dedupe="stored")


def dedup_within_watermark_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Streaming enrichment that drops copies arriving within a six-hour watermark."""
    return _enrich_to_new_target(spark, tables, "watermark-dedup", dedupe="watermark", watermark_delay="6 hours")


def reprocess_new_threshold(spark: SparkSession, tables: str, threshold: float = 100250.0) -> DataFrame:
    """Reprocess the whole retained topic with another anomaly threshold into a new target."""
    return _enrich_to_new_target(spark, tables, "reprocess", threshold=threshold)


def topic_subscribe_earliest(spark: SparkSession, tables: str) -> DataFrame:
    """Subscribe from the earliest offsets and deliver each record's text and append time."""
    work = new_work_dir(spark, "subscribe")
    delivered = topic_stream(spark, tables).select(
        "partition", "offset", payload_text(F.col("value")).alias("value_text"), "timestamp"
    )
    query = (
        delivered.writeStream.format("parquet")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(**BOUNDED)
        .start(f"{work}/delivered")
    )
    run_to_end(query)
    return spark.read.schema(delivered.schema).parquet(f"{work}/delivered")


def _live_root(spark: SparkSession, tables: str, names=live.ALL_PANELS, **params) -> str:
    """Run the live-panel stream over the topic into a new folder; return the folder."""
    work = new_work_dir(spark, "live")
    root = f"{work}/panels"
    source = topic_stream(spark, tables)
    run_to_end(live.maintain_panels(source, root, f"{work}/checkpoint", trigger=BOUNDED, names=names, **params))
    return root


def live_panel_partials(spark: SparkSession, tables: str) -> DataFrame:
    """Live partials: per-second, per-direction counts and sums merged over all stream batches."""
    return live.partials_view(spark, _live_root(spark, tables, ["total_trade_value"], snapshot=False))


def live_sell_price_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Live partials: sell-trade counts per exact price, from which the live median is read."""
    return live.sell_prices_view(spark, _live_root(spark, tables, ["median_sell_price"], snapshot=False))


def _live_panel(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Keep one panel current from the topic stream; return what its last batch wrote."""
    return dashboard.panel_of(live.latest_snapshot(spark, _live_root(spark, tables, [name])), name)


def live_median_sell_price(spark: SparkSession, tables: str) -> DataFrame:
    """Live dashboard number: exact median sell price over everything streamed."""
    return _live_panel(spark, tables, "median_sell_price")


def live_total_trade_value(spark: SparkSession, tables: str) -> DataFrame:
    """Live dashboard number: total traded value over everything streamed."""
    return _live_panel(spark, tables, "total_trade_value")


def live_value_share_by_direction(spark: SparkSession, tables: str) -> DataFrame:
    """Live dashboard donut: value per direction, top five plus Other, with shares."""
    return _live_panel(spark, tables, "value_share_by_direction")


def live_top_seconds_by_quantity(spark: SparkSession, tables: str) -> DataFrame:
    """Live dashboard bars: the five seconds with the most quantity plus Other."""
    return _live_panel(spark, tables, "top_seconds_by_quantity")


def live_busiest_seconds(spark: SparkSession, tables: str) -> DataFrame:
    """Live dashboard line: the three busiest seconds plus Other."""
    return _live_panel(spark, tables, "busiest_seconds")


def live_avg_value_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Live dashboard bars: average value per automatic bucket, top three directions plus Other."""
    return _live_panel(spark, tables, "avg_value_histogram")


def live_activity_by_direction(spark: SparkSession, tables: str) -> DataFrame:
    """Live dashboard area chart: top hundred seconds plus Other, split by direction."""
    return _live_panel(spark, tables, "activity_by_direction")


def live_dashboard_filtered(spark: SparkSession, tables: str, symbol: str = "ZORUSDQ") -> DataFrame:
    """The whole dashboard kept current from the stream for one symbol, matched exactly."""
    return live.latest_snapshot(spark, _live_root(spark, tables, where=F.col("symbol") == symbol))


def invalid_message_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich every record into an output table and put failing ones in a quarantine."""
    work = new_work_dir(spark, "quarantine")
    write_with_quarantine(audits.validated(topic_records(spark, tables)), f"{work}/enriched", f"{work}/quarantine")
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{work}/quarantine")


def feed_to_topic(spark: SparkSession, tables: str, topic: str = topic_source.DEFAULT_TOPIC) -> DataFrame:
    """Publish every captured feed line as a keyless record to a Parquet topic log."""
    log = f"{new_work_dir(spark, 'feed-publish')}/log"
    lines = spark.read.parquet(table_path(tables, "feed_lines"))
    topic_source.publish(topic_source.as_records(lines, topic), log)
    return spark.read.schema(PUBLISH_SCHEMA).parquet(log)


def feed_enrich_direct(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich captured feed lines straight into trade rows, bypassing the topic."""
    lines = spark.read.parquet(table_path(tables, "feed_lines"))
    return enrich_trades(lines, payload="value", keep=["capture_file", "line_no"])


def serving_table_compaction(spark: SparkSession, tables: str) -> DataFrame:
    """Rewrite the serving table into a new target with fewer, larger files."""
    target = f"{new_work_dir(spark, 'compaction')}/serving"
    compact(spark, table_path(tables, "trade_index"), target)
    return read_stored(spark, target)


def index_upsert_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    """The serving table with the topic trades whose key it lacks, written to a folder beside it."""
    added = f"{new_work_dir(spark, 'upsert')}/added"
    stored = serving_trades(spark, tables)
    new_trades(stored, enrich_trades(topic_records(spark, tables))).write.parquet(added)
    return stored.unionByName(read_trades(spark, added))


def keyed_upsert_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the topic stream into a filled serving table, adding only trades it lacks on their date."""
    work = new_work_dir(spark, "keyed-upsert")
    target = f"{work}/serving"
    store_by_date(stored_trades(spark, tables), target)
    source = topic_stream(spark, tables)
    run_to_end(run_pipeline(source, target, f"{work}/checkpoint", trigger=BOUNDED, dedupe="stored", per_date=True))
    return read_trades(spark, target)


def serving_table_date_prune(
    spark: SparkSession, tables: str, first: str = "2025-06-04", last: str = "2025-06-05"
) -> DataFrame:
    """Stored trades of a range of trade dates, read from a table partitioned by date."""
    target = f"{new_work_dir(spark, 'by-date')}/serving"
    store_by_date(stored_trades(spark, tables), target)
    return read_days(spark, target, first, last)


def trade_lookup_by_id(
    spark: SparkSession, tables: str, ids: Iterable[int] = (7, 70, 700, 7000, 70000), symbol: str | None = None
) -> DataFrame:
    """Stored rows of some trade ids, found in a table that is sorted by id."""
    target = f"{new_work_dir(spark, 'by-id')}/serving"
    store_by_id(stored_trades(spark, tables), target)
    return find_trades(spark, target, ids, symbol)


def reprocess_full_history(
    spark: SparkSession, tables: str, threshold: float = 100250.0, first_batch: int = 2880
) -> DataFrame:
    """The whole trade history under another anomaly threshold, from the topic and, where that ends, the serving table."""
    target = f"{new_work_dir(spark, 'history')}/serving"
    rebuild_history(topic_records(spark, tables), stored_trades(spark, tables), target, first_batch, threshold)
    return read_trades(spark, target)


def serving_table_repair(spark: SparkSession, tables: str) -> DataFrame:
    """Rewrite the serving table into a new target that stores each trade once."""
    target = f"{new_work_dir(spark, 'repair')}/serving"
    audits.once_per_trade(stored_trades(spark, tables)).write.parquet(target)
    return read_stored(spark, target)


def index_document_export(
    spark: SparkSession, tables: str, fmt: str = "json", options: dict | None = None
) -> DataFrame:
    """Export the serving table as documents for a search index; returns them read back."""
    target = f"{new_work_dir(spark, 'documents')}/export"
    stored = stored_trades(spark, tables)
    export_documents(stored, target, fmt, options)
    return spark.read.schema(stored.drop("batch_id").schema).format(fmt).options(**(options or {})).load(target)


def search_document_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the topic into a search index as one document per trade, under stable ids."""
    work = new_work_dir(spark, "search-documents")
    run_to_end(stream_documents(topic_stream(spark, tables), f"{work}/index", f"{work}/checkpoint", trigger=BOUNDED))
    return read_documents(spark, f"{work}/index")


def lost_trade_watch(
    spark: SparkSession, tables: str, start: str = "2025-06-04 00:00:00", delay: str = "6 hours"
) -> DataFrame:
    """Gaps in each symbol's trade ids that the stream has not closed after ``delay``."""
    work = new_work_dir(spark, "lost-trades")
    run_to_end(watch_lost_trades(topic_stream(spark, tables), f"{work}/runs", f"{work}/checkpoint", start, trigger=BOUNDED))
    return lost_trades(spark, f"{work}/runs", delay)


def live_distinct_trades(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct trades per trade date in the stream, and those the serving table lacks, from sketches."""
    work = new_work_dir(spark, "distinct")
    run_to_end(count_distinct_trades(topic_stream(spark, tables), f"{work}/dates", f"{work}/checkpoint", trigger=BOUNDED))
    return distinct_trades(spark, f"{work}/dates", serving_trades(spark, tables))


def live_frequent_seconds(spark: SparkSession, tables: str) -> DataFrame:
    """Trade seconds with an unusual share of the stream's trades, from counts of limited size."""
    work = new_work_dir(spark, "seconds")
    run_to_end(count_frequent_seconds(topic_stream(spark, tables), f"{work}/seconds", f"{work}/checkpoint", trigger=BOUNDED))
    return frequent_seconds(spark, f"{work}/seconds")


def live_minute_candles(spark: SparkSession, tables: str) -> DataFrame:
    """One-minute price candles per symbol, kept current from the topic stream."""
    work = new_work_dir(spark, "candles")
    run_to_end(maintain_candles(topic_stream(spark, tables), f"{work}/live", f"{work}/checkpoint", trigger=BOUNDED))
    return read_candles(spark, f"{work}/live")


def trade_id_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Ranges of trade ids that neither the topic nor the serving table holds: lost trades."""
    return sequences.trade_id_gaps(trade_keys(topic_records(spark, tables)), serving_trades(spark, tables))


def price_jump_alerts(spark: SparkSession, tables: str, limit: float = 0.02) -> DataFrame:
    """Stored trades whose price jumps from the same symbol's previous trade."""
    return sequences.price_jumps(stored_trades(spark, tables), limit)


def rolling_price_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Stored trades whose price lies far from the median of the symbol's last thousand trades."""
    return outliers.rolling_outliers(stored_trades(spark, tables))


def price_after_trade(spark: SparkSession, tables: str, horizon: int = 3600) -> DataFrame:
    """How the price moves in the hour after buys and after sells, per symbol."""
    return periods.price_after_trade(stored_trades(spark, tables), horizon)


def trading_bursts(spark: SparkSession, tables: str, pause: int = 60) -> DataFrame:
    """Each symbol's runs of trades without a pause of a minute."""
    return periods.trading_bursts(serving_trades(spark, tables), pause)


def activity_by_period(spark: SparkSession, tables: str) -> DataFrame:
    """Trades, quantity and value by minute, hour and day at once, per direction."""
    return periods.activity_by_period(serving_trades(spark, tables))


def price_quantiles_by_dates(
    spark: SparkSession, tables: str, first: str = "2025-06-03", last: str = "2025-06-05"
) -> DataFrame:
    """Price quantiles per symbol over a range of trade dates, from stored sketches."""
    target = f"{new_work_dir(spark, 'price-sketches')}/sketches"
    quantiles.store_price_sketches(serving_trades(spark, tables), target)
    return quantiles.price_quantiles(spark, target, first, last)


def reprocess_cutover_diff(spark: SparkSession, tables: str, threshold: float = 100250.0) -> DataFrame:
    """Trades and columns in which the reprocessed topic differs from the serving table."""
    return audits.table_differences(serving_trades(spark, tables), enrich_trades(topic_records(spark, tables), threshold=threshold))


def symbol_spelling_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Instruments stored under several symbol spellings (case, spaces)."""
    return explore.symbol_spelling_audit(serving_trades(spark, tables))


def vwap_by_symbol(spark: SparkSession, tables: str) -> DataFrame:
    """Volume-weighted average price per symbol over the serving table."""
    return explore.vwap_by_symbol(serving_trades(spark, tables))

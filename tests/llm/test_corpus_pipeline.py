"""Stages of the corpus pipeline on documents whose ids are missing or repeated."""

from pyspark.sql import functions as F

from corpus_pipeline import drop_benchmark_leaks, keep_one_of_each, run

SCHEMA = "doc_id long, text string, source string"


def _text(name, size=40):
    return " ".join(f"{name}{i}" for i in range(size))


def test_a_leak_takes_no_other_document_of_its_id_along(tiny, spark, scratch):
    tiny([(1, _text("item"))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = [(None, _text("a"), "x"), (None, None, "x"), (5, _text("b"), "x"), (6, _text("c"), None)]
    leaks = [(None, _text("item"), "x"), (5, f"so {_text('item')}", "x")]
    kept = drop_benchmark_leaks(spark, tiny(clean + leaks, SCHEMA), scratch)
    assert {tuple(r) for r in kept.collect()} == set(clean) and kept.count() == len(clean)


def test_near_duplicates_are_dropped_by_text_whatever_their_ids(tiny, spark, scratch):
    kept = [(1, _text("a"), "x"), (5, _text("b"), "x"), (5, _text("c"), "x"), (None, _text("d"), "x"), (None, None, "x"), (None, "", "x"), (None, "", "x"), (7, None, "x")]
    copies = [(5, _text("a"), "x"), (None, _text("a"), "x"), (None, _text("d"), "x"), (9, _text("c") + " end", "x"), (1, _text("a"), "x")]
    found = keep_one_of_each(spark, tiny(copies + kept, SCHEMA), scratch).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, kept))


def test_columns_of_any_name_come_through_all_stages(spark, tables_dir, scratch):
    clashing = ["copies", "id", "origin", "row_key", "quality_score", "others", "class_id", "_block", "size", "a.b`c", "_0"]
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    wide = docs.select("*", *[F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in clashing], F.lit(-1).alias("slot"))
    wide.write.parquet(f"{scratch}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{tables_dir}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    got = run(spark, scratch)
    assert got.columns == [*docs.columns, *clashing, "shard", "slot"]
    rows, plain = got.collect(), run(spark, tables_dir)
    assert all(r[c] == f"{c} {r.doc_id}" for r in rows for c in clashing)
    key = lambda r: (r.doc_id, r.text, r.lang, r.source, r.n_chars, r.shard, r.slot)
    assert rows and sorted(map(key, rows)) == sorted(map(key, plain.collect()))


def test_no_documents(tiny, spark, tables_dir, scratch):
    spark.read.parquet(f"{tables_dir}/documents.parquet").limit(0).write.parquet(f"{scratch}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{tables_dir}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    assert run(spark, scratch).count() == 0

"""From raw documents to training shards: five stages over one table.

Each stage takes the session, the documents its predecessor kept and the folder
of the other tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.decontamination import find_leaks
from tickflow.llm.mixing import mix_sources, word_count
from tickflow.llm.neardup import near_duplicates
from tickflow.llm.quality import fit_quality, score_quality
from tickflow.llm.sharding import even_tree, place
from tickflow.sources.storage import new_work_dir


#: Columns of documents that stages read.
READ = ("doc_id", "text", "source")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def any_columns(stage: Stage) -> Stage:
    """The same stage for documents with any further columns, whatever their names.

    They travel in one struct, so none can clash with a column that the stage makes. Columns
    that the stage adds replace those of the same name.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
        quoted = {c: "`" + c.replace("`", "``") + "`" for c in docs.columns}
        others = [c for c in docs.columns if c not in READ]
        packed = F.struct(F.lit(0).alias("_"), *[F.col(quoted[c]).alias(f"_{i}") for i, c in enumerate(others)])
        out = stage(spark, docs.select(*READ, packed.alias("others")), tables)
        added = [c for c in out.columns if c not in (*READ, "others")]
        kept = [F.col(f"others._{others.index(c)}").alias(c) if c in others else F.col(c) for c in docs.columns if c not in added]
        return out.select(*kept, *added)

    return run_stage


def with_row_key(docs: DataFrame) -> DataFrame:
    """Adds ``row_key``, which tells rows apart whose ids are missing or repeated; rows alike in id and text share it."""
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text"))


@any_columns
def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labels, does not reject."""
    model = fit_quality(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return score_quality(docs, model).filter("quality_score >= 0.5").select(docs.columns)


@any_columns
def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of every near-duplicate class, that of the smallest id; rows with neither an id nor a word all stay."""
    has_word = F.coalesce(F.col("text").rlike(r"[0-9A-Za-z]|[^\x00-\x7F]"), F.lit(False))
    comparable = F.col("doc_id").isNotNull() | has_word
    keyed = with_row_key(docs.filter(comparable))
    classes = near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row_key")
    # false sorts before true, so a row without an id stands for its class only where no other can
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = keyed.select("doc_id", "row_key").join(classes, "row_key").groupBy("class_id").agg(F.min(order)["row_key"].alias("row_key"))
    kept = keyed.join(first.select("row_key"), "row_key").dropDuplicates(["row_key"]).select(docs.columns)
    return kept.union(docs.filter(~comparable))


@any_columns
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item; one of one or two words gives nothing away."""
    keyed = with_row_key(docs)
    texts = keyed.select(F.col("row_key").alias("doc_id"), "text")
    leaks = find_leaks(texts, spark.read.parquet(f"{tables}/benchmark.parquet"), least_words=3).select(F.col("doc_id").alias("row_key")).distinct()
    return keyed.join(leaks, "row_key", "left_anti").select(docs.columns)


@any_columns
def mix_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The mix of all sources: a document taken twice stands in it twice."""
    mix = mix_sources(docs.select("doc_id", "source", word_count("text").alias("size"))).filter("copies > 0")
    mix = mix.select(F.col("doc_id").alias("id"), F.col("source").alias("origin"), "copies")
    same = docs["doc_id"].eqNullSafe(mix["id"]) & docs["source"].eqNullSafe(mix["origin"])
    repeated = docs.join(mix, same).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select(docs.columns)


@any_columns
def deal_to_shards(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Every document with its shard and its place there."""
    return place(docs, even_tree(8))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is written as Parquet and read again."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

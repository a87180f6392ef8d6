"""Top-k search, sharding and mixing against their definitions, on rows the tests invent."""

import numpy as np
from pyspark.sql import functions as F

from tickflow.llm import topk
from tickflow.llm.mixing import flight, mix_sources, source_mix
from tickflow.llm.sharding import even_tree, place, shard_of, shard_placement, with_new_region
from tickflow.llm.topk import embedding_neighbours, nearest


def _best(rows, query, k):
    scores = sorted((-sum(a * b for a, b in zip(rows[query], v)), i) for i, v in rows.items() if i != query)
    return [(i, -s) for s, i in scores[:k]]


def test_search_equals_brute_force(tiny):
    rng = np.random.default_rng(1)
    rows = {i: rng.integers(-4, 5, 6).astype(float).tolist() for i in range(5000)}
    rows.update({i: [1.0] * 6 for i in range(5000, 7000)})  # one very common vector
    odd = [(9001, None), (9002, [1.0, None, 1.0]), (9003, [float("nan")] * 6), (None, [1.0] * 6), (0, rows[0])]
    table = tiny([(i, v, 0) for i, v in [*rows.items(), *odd]], "vec_id long, vector array<double>, shard int")
    got = {}
    for r in nearest(table, "vec_id % 500 = 0", k=7).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(got) == set(range(0, 7000, 500))
    for query, found in got.items():
        assert [x[1:] for x in sorted(found)] == _best(rows, query, 7)
    assert nearest(table.limit(0), "vec_id % 20 = 0").count() == 0


def test_many_shards_are_searched_in_rounds(tiny, monkeypatch):
    monkeypatch.setattr(topk, "SHARD", 40)
    monkeypatch.setattr(topk, "QUERIES", 3)
    rng = np.random.default_rng(2)
    rows = {i: rng.integers(-2, 3, 4).astype(float).tolist() for i in range(900)}  # few different scores, so many ties
    got = {}
    for r in nearest(tiny(list(rows.items()), "vec_id long, vector array<double>"), "vec_id % 50 = 0", k=5).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert len(got) == 18
    for query, found in got.items():
        assert [x[1:] for x in sorted(found)] == _best(rows, query, 5)


def test_few_partners_and_whole_table(spark, tiny, tables_dir):
    few = tiny([(0, [1.0]), (1, [2.0]), (2, [3.0, 1.0])], "vec_id long, vector array<double>")
    assert [tuple(r) for r in nearest(few, "vec_id = 0").collect()] == [(0, 1, 1, 2)]
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet").collect()
    rows = {r.vec_id: np.floor(np.array(r.embedding, float) * 64).tolist() for r in table}
    got = embedding_neighbours(spark, tables_dir).filter("query_id = 40").orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == _best(rows, 40, 20)


def test_one_more_shard_takes_rows_only_into_itself(spark, tables_dir):
    rows = shard_placement(spark, tables_dir).collect()
    for shard in range(8):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert all(r.grown_shard in (r.shard, 8) for r in rows) and any(r.grown_shard == 8 for r in rows)


def test_weights_and_odd_keys(tiny, spark):
    tree = even_tree(4)
    heavy = (*tree[:3], type(tree[0])(tree[3].region, tree[3].rack, 3, 5.0))
    keys = spark.range(4000).select(shard_of(F.col("id"), tree).alias("a"), shard_of(F.col("id"), heavy).alias("b"))
    counts = dict(keys.groupBy("b").count().collect())
    assert 2300 < counts[3] < 2700
    assert with_new_region(tree)[-1].shard == 4
    rows = place(tiny([(None, "x"), (None, "x"), (1, None), (1, "")], "doc_id long, slot string"), tree).collect()
    assert len(rows) == 4 and all(r.slot is not None for r in rows)
    assert place(tiny([], "doc_id long"), tree).count() == 0


def test_flight_keeps_expected_size():
    import random

    draw = random.Random(3)
    sizes, chances = [draw.randint(0, 900) for _ in range(999)], [0.3] * 999
    taken = flight(sizes, chances, random.Random(1), land=True)
    assert set(taken) == {0.0, 1.0} and abs(sum(s * t for s, t in zip(sizes, taken)) - 0.3 * sum(sizes)) < 5


def test_mix_meets_its_targets_again_and_again(spark, tables_dir, tiny):
    rows = source_mix(spark, tables_dir).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, source_mix(spark, tables_dir).collect()), key=str)
    targets = {r.source: r.target for r in rows}
    sizes = {r.source: r.source_size for r in rows}
    # the definition, step by step: share out by weight, stop at twice the size, share the rest again
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    want, free, left = {}, set(names), 1.5 * sum(sizes.values())
    while free:
        offer = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        full = {s for s in free if offer[s] > 2 * sizes[s]}
        want.update({s: 2.0 * sizes[s] for s in full} if full else offer)
        left, free = left - sum(2 * sizes[s] for s in full), free - full if full else set()
    for s in names:
        assert abs(targets[s] - want[s]) < 1e-6 * want[s]
        assert abs(sum(r.taken for r in rows if r.source == s) - want[s]) < 0.02 * want[s]
    odd = tiny([(1, None, 5), (1, None, 5), (2, "a", None), (None, "b", 3)], "doc_id long, source string, size long")
    assert mix_sources(odd).count() == 3 and mix_sources(odd.limit(0)).count() == 0

"""The audit of text filters against removing documents one by one, on rows the test invents."""

import re
from collections import Counter
from itertools import permutations

import duckdb
import pytest

from tickflow.llm.filter_audit import audit_orders, failed_filters, filter_interactions, shapley_coefficients
from tickflow.llm.reference_sql import FILTER_INTERACTIONS


def _plain(docs, labels):
    good, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in (0, 1))
    rows = []
    for doc_id, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in docs),
        }
        rows.append((source or "", {f for f, hit in fails.items() if hit}, doc_id in good, doc_id in toxic))
    out, shares = {}, {}
    for part in {r[0] for r in rows}:
        for order in permutations("ABCDE"):
            left = [r for r in rows if r[0] == part]
            for step, letter in enumerate(order, 1):
                gone = [r for r in left if letter in r[1]]
                left = [r for r in left if letter not in r[1]]
                failing = [r for r in rows if r[0] == part and letter in r[1]]
                shares[part, letter] = shares.get((part, letter), 0) + len(gone)
                out[part, "".join(order), step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(r[1] == {letter} for r in failing), sum(r[2] for r in gone), sum(r[3] for r in gone),
                )
    return {(*k, *v, shares[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_every_step_of_every_order(tiny):
    long = " ".join(f"word{i}" for i in range(250))
    texts = [long, long, "Same same", "Same same", None, "", long + " #", "a\tb\x0bc \n" * 90, " ".join("word" for _ in range(300)), long.upper(), "é" * 40 + " A"]
    docs = [(i, t, ["web", None, "", "books"][i % 4]) for i, t in enumerate(texts * 3)]
    docs += [(None, long, "web"), (0, long, "web"), (5, "x", None), (5, "x", None)]
    labels = [(i, i % 2, i % 3 == 0) for i in range(0, 30, 2)] + [(4, 1, None), (4, None, 1), (None, 1, 1)]
    labels = [(i, q, None if t is None else int(t)) for i, q, t in labels]
    failed = failed_filters(tiny([(*d, 7) for d in docs], "doc_id long, text string, source string, part int"), tiny(labels, "doc_id long, quality int, toxic int"))
    got = audit_orders(failed).collect()
    assert len(got) == 3 * 600 and {tuple(r) for r in got} == _plain(docs, [x for x in labels if x[0] is not None])


def test_no_documents(tiny):
    empty = failed_filters(tiny([], "doc_id long, text string, source string"), tiny([], "doc_id long, quality int, toxic int"))
    assert audit_orders(empty).count() == 0


def test_coefficients_share_a_joint_removal_equally():
    worth = lambda k: 12 if k & 3 == 3 else 0  # two players achieve something only together
    assert [sum(c * worth(k) for k, c in enumerate(row)) for row in shapley_coefficients(3)] == [36, 36, 0]


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_audit_equals_its_sql(spark, request, folder):
    tables, con = request.getfixturevalue(folder), duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"create view {name} as select * from '{tables}/{name}.parquet'")
    assert Counter(map(tuple, filter_interactions(spark, tables).collect())) == Counter(con.execute(FILTER_INTERACTIONS).fetchall())

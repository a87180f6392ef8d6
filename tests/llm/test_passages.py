import hashlib
import os
import random
import re

from tickflow.llm.passages import COVER, PERIOD, passage_removal, remove_repeated_passages


def brute_force(rows, window=20):
    """Kept words per document, from the definition."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    seen, out = set(), {}
    for i in sorted(words):
        w, gone = words[i], set()
        for k in range(len(w) - window + 1):
            run = tuple(w[k : k + window])
            if run in seen:
                gone.update(range(k, k + window))
            seen.add(run)
        out[i] = [x for k, x in enumerate(w) if k not in gone]
    return words, out


def test_cover_holds_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_matches_definition_on_invented_rows(tiny):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(40)] + ["É", "x\0y", "\x85"]
    passages = [[rng.choice(vocabulary) for _ in range(n)] for n in (19, 20, 21, 33, 60)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "a " * 500), (4, "a " * 30), (5, "b")]
    for i in range(6, 60):
        text = []
        for _ in range(rng.randint(0, 5)):
            text += rng.choice(passages) if rng.random() < 0.6 else [rng.choice(vocabulary) for _ in range(rng.randint(1, 30))]
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(text)))
    rng.shuffle(rows)
    words, kept = brute_force(rows)
    got = {r.doc_id: r for r in remove_repeated_passages(tiny([(*r, "x") for r in rows], "doc_id long, text string, block string")).collect()}
    assert len(got) == len(rows)
    for i, w in words.items():
        assert got[i].text == " ".join(kept[i]), i
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(w) - len(kept[i]))


def test_repeated_rows_and_empty_table(tiny):
    text = " ".join(f"w{i}" for i in range(25))
    got = remove_repeated_passages(tiny([(1, text), (1, text), (None, text)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (1, 25), (1, 25)]
    assert remove_repeated_passages(tiny([], "doc_id long, text string")).count() == 0


def test_whole_table_matches_definition(spark, tables_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(tables_dir, "documents.parquet")).collect()]
    words, kept = brute_force(rows)
    want = {(i, len(w), len(w) - len(kept[i]), hashlib.sha256(" ".join(kept[i]).encode()).hexdigest()) for i, w in words.items()}
    assert {tuple(r) for r in passage_removal(spark, tables_dir).collect()} == want

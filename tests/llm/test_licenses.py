import os
import re

from tickflow.llm.licenses import NOTICES, PHRASES, find_licenses, license_scan, words_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_scan(text):
    """The named places, from the definition."""
    words = WORD.findall((text or "").translate(LOWER))
    places = []
    for t in PHRASES:
        p = t.text.split()
        places += [(k, t.label) for k in range(len(words)) if words[k : k + len(p)] == p]
    return len(words), places


def plain_notices(text):
    """Label, start and share of the notices, from the definition: every stretch is compared as a set."""
    words, out = words_of(text), []
    for t in NOTICES:
        size, want = len(words_of(t.text)), set(words_of(t.text))
        share = {k: len(want & set(words[k : k + size])) / len(want) for k in range(len(words)) if words[k] in want}
        good = {k: x for k, x in share.items() if x >= t.share - 1e-9}
        while good:
            best = max((k for k in good if k < min(good) + size), key=lambda k: (good[k], -k))
            out.append((t.label, best, good[best]))
            good = {k: x for k, x in good.items() if k >= best + size}
    return out


ODD = [
    (1, None), (2, ""), (3, "..."), (4, "CC BY cc by-nc CC\0BY"), (5, "MIT\nLicense, mit licenses"), (6, "mit license " * 300),
    (7, "É apache License gnu GENERAL public license"), (8, "Licensed under the apache licence version 2.0"),
    (9, "x " * 3000 + "Permission is granted free of charge to any person obtaining a copy of this software and documentation files"),
    (10, "license mit apache"), (12, "MIT Released under the MIT License"), (13, "Released under the MIT License. " * 3 + "released the MIT license under"),
    (14, f"x {NOTICES[-3].text} y {NOTICES[-1].text[40:]} {NOTICES[-2].text.replace('SOFTWARE', 'program')} the"), (11, "İ mit license"), (11, "İ mit license"), (None, "cc by"),
]


def test_matches_definition(tiny):
    got = find_licenses(tiny([(*r, 0) for r in ODD], "doc_id long, text string, found int")).collect()
    key = lambda r: (r[0] or 0, r[1])
    want = sorted(((i, plain_scan(t)[0], sorted(plain_scan(t)[1]), sorted(plain_notices(t))) for i, t in ODD), key=key)
    have = sorted(((r.doc_id, r.n_words, sorted((f.start, f.label) for f in r.found if f.phrase), sorted((f.label, f.start, f.share) for f in r.found if not f.phrase)) for r in got), key=key)
    assert have == want


def test_empty_table(tiny):
    assert find_licenses(tiny([], "doc_id long, text string")).count() == 0


def test_whole_table(spark, tables_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(tables_dir, "documents.parquet")).collect()}
    got = license_scan(spark, tables_dir).collect()
    assert len(got) == len(texts)
    for r in got:
        n, places = plain_scan(texts[r.doc_id])
        starts = [k for k, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (n, len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({x for _, x in places}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1

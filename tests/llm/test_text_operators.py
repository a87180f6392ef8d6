"""Near-duplicates, benchmark leaks, classifiers and derived records, on rows the tests invent."""

import glob
import gzip
import re
import time
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pytest

from tickflow.llm import decontamination
from tickflow.llm.darts import signatures
from tickflow.llm.decontamination import benchmark_leaks, find_leaks
from tickflow.llm.language import language_predictions
from tickflow.llm.neardup import near_duplicates
from tickflow.llm.quality import fit_quality, quality_scores, score_quality
from tickflow.llm.warc import derive_records, digest, page_derivatives, read_page, write_warc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _shingles(text):
    words = WORD.findall((text or "").lower())
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def test_near_duplicates_are_the_classes_of_all_similar_pairs(tiny):
    rng = np.random.default_rng(4)
    rows = [(900, None), (901, ""), (902, "..."), (903, "One two"), (904, "one TWO!"), (903, "One two")]
    for family in range(6):
        seed = [f"w{x}" for x in rng.integers(0, 5000, 150)]
        for copy in range(20):
            words = list(seed)
            for place in rng.integers(0, 150, rng.integers(0, 5)):
                words[place] = f"x{rng.integers(0, 9999)}"
            rows.append((family * 20 + copy, " ".join(words)))
    # the same shingles, but not as often: only the last two are alike
    rows += [(910 + n, "a line that stands here again and again " * n) for n in (3, 12, 13)]
    sets = {i: _shingles(t) for i, t in rows}
    least = {i: i for i in sets}
    alike = [(i, j) for i, a in sets.items() for j, b in sets.items() if i < j and a and (a & b).total() >= 0.8 * (a | b).total()]
    for _ in range(20):
        for i, j in alike:
            least[i] = least[j] = min(least[i], least[j])
    got = near_duplicates(tiny([(*r, 1) for r in rows] + [(None, "One two", 1)], "doc_id long, text string, class_id int")).collect()
    assert {r.doc_id: r.class_id for r in got if r.doc_id is not None} == least and len(got) == len(sets) + 1
    assert least[923] == 922 and least[913] == 913
    assert near_duplicates(tiny([], "doc_id long, text string")).count() == 0


def test_signatures_agree_as_often_as_weights_do():
    rng = np.random.default_rng(9)
    element = rng.integers(1, 2**63, 300).astype(np.uint64)
    for scale in (0.5, 4.0):
        a, b = rng.random((2, 300)) ** 3 * scale + 1e-3
        a[:100] = b[:100]
        marks = signatures(np.repeat([0, 1], 300), np.tile(element, 2), np.concatenate([a, b]), 2, 2048)
        exact = np.minimum(a, b).sum() / np.maximum(a, b).sum()
        assert abs((marks[0] == marks[1]).mean() - exact) < 4 * (exact * (1 - exact) / 2048) ** 0.5
    assert (signatures(np.empty(0, int), np.empty(0, np.uint64), np.empty(0), 1, 8) == np.iinfo(np.uint64).max).all()


def test_leaks_are_found_at_any_place(tiny, spark, tables_dir):
    item = " ".join(f"Word{i}" for i in range(60))
    edited = item.replace("Word31 ", "other ")
    docs = [(1, f"a b, {item}!"), (2, f"x {edited} y"), (3, "a b c d e"), (4, None), (5, ""), (None, item), (6, "red green blue " * 9), (1, "z")]
    found = find_leaks(tiny([(*d, 0) for d in docs], "doc_id long, text string, item_id int"), tiny([(7, item), (8, "Red, green, blue red"), (9, None), (9, "a")], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.start) for r in found.collect()} == {(1, 7, 2), (2, 7, 1), (None, 7, 0), (6, 8, 0), (1, 9, 0), (3, 9, 0)}
    norm = lambda t: f" {' '.join(WORD.findall(t.lower()))} "
    items = [(r.item_id, norm(r.text)) for r in spark.read.parquet(f"{tables_dir}/benchmark.parquet").collect()]
    want = {(r.doc_id, i) for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect() for i, t in items if t in norm(r.text)}
    assert want <= {(r.doc_id, r.item_id) for r in benchmark_leaks(spark, tables_dir).collect()}


def test_items_of_one_or_two_words(tiny):
    docs = tiny([(1, "Blue sky, blue SKY"), (2, "sky blue"), (3, "blue"), (4, None), (None, "x blue-sky")], "doc_id long, text string")
    items = tiny([(1, "blue sky"), (2, "Sky!"), (3, "sea")], "item_id long, text string")
    want = {(1, 1, 0, 1.0), (1, 2, 1, 1.0), (2, 2, 0, 1.0), (None, 1, 1, 1.0), (None, 2, 2, 1.0)}
    found = find_leaks(docs, items).collect()
    assert {(r.doc_id, r.item_id, r.start, r.similarity) for r in found} == want and len(found) == len(want)
    assert find_leaks(docs, items, least_words=3).count() == 0


def test_leaks_with_changed_end_words_are_found(tiny):
    changed = {15: [(0,), (14,)], 22: [(0, 21)], 26: [(0, 25)], 30: [(0, 29)], 31: [(0, 29, 30)], 45: [(0, 1, 43, 44)]}
    items, docs = [], []
    for size, edits in changed.items():
        words = [f"w{size}x{i:02}" for i in range(size)]
        items.append((size, " ".join(words)))
        for edit in edits:
            copy = ["new00" if i in edit else word for i, word in enumerate(words)]
            docs.append((len(docs), size, f"before it {' '.join(copy)} after it"))
    found = find_leaks(tiny(docs, "doc_id long, size int, text string"), tiny(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, size) for i, size, _ in docs]


def test_changed_items_are_found_by_the_fingerprint_of_the_whole(tiny, spark, tables_dir, monkeypatch):
    monkeypatch.setattr(decontamination, "PART_RADIUS", -1)
    docs, items = [], []
    for r in spark.read.parquet(f"{tables_dir}/benchmark.parquet").collect():
        words = WORD.findall(r.text.lower())
        if len(words) > 30:
            items.append((r.item_id, r.text))
            docs.append((r.item_id, " ".join(["before", "changed", *words[1:-1], "altered", "after"])))
    found = find_leaks(tiny(docs, "doc_id long, text string"), tiny(items, "item_id long, text string")).collect()
    # a place one word off leaves out one changed word and can be as similar
    assert all(r.doc_id == r.item_id and r.start in (0, 1, 2) and r.similarity < 1 for r in found)
    assert len(found) >= 0.9 * len(docs) > 0


def test_held_out_accuracy(spark, tables_dir):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables_dir}/labels.parquet").collect()}
    scored = [r for r in quality_scores(spark, tables_dir).collect() if r.held_out and r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id] for r in scored]) > 0.95
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()}
    assert np.mean([r.lang_pred == langs[r.doc_id] for r in language_predictions(spark, tables_dir).collect() if r.held_out]) > 0.95


def test_classifier_without_labels(tiny):
    docs = tiny([(1, None, "x"), (2, "", "x"), (2, "a b", "x")], "doc_id long, text string, quality_score string")
    model = fit_quality(docs, tiny([(None, 1), (1, None)], "doc_id long, quality int"))
    assert [r.quality_score for r in score_quality(docs, model).collect()] == [0.5] * 3


def test_derived_records_round_trip(tiny, scratch):
    page = "<html lang=en><title>A &amp; b</title><script>x('</p>')</script><p>One<b>two</b></p>É<a href='/c?d&amp;e'>link</a>"
    table = tiny([("<urn:uuid:1>", "http://a/", None, page, 1), (None, None, "2025-06-02T00:00:00Z", None, 2)], "response_id string, url string, date string, payload string, block int")
    records = derive_records(table)
    rows = records.collect()
    assert read_page(page)[0] == "A & b\nOnetwo\nÉlink"
    assert [r.block for r in rows] == ["title: A & b\r\nlanguage: en\r\noutlink: /c?d&e\r\n", "A & b\nOnetwo\nÉlink", "", ""]
    assert rows[0].refers_to == rows[1].refers_to == "<urn:uuid:1>" and rows[0].source_digest == digest(page.encode())
    write_warc(records, f"{scratch}/warc")
    data = b"".join(gzip.open(f).read() for f in sorted(glob.glob(f"{scratch}/warc/*.gz")))
    blocks = []
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert head.startswith(b"WARC/1.1\r\n") and rest[size : size + 4] == b"\r\n\r\n"
        blocks.append(rest[:size].decode())
        data = rest[size + 4 :]
    assert sorted(blocks) == sorted(r.block for r in rows)


class _Reader(HTMLParser):
    """Visible text of a page by the standard library's parser."""

    HIDDEN = {"script", "style", "template", "noscript"}
    INLINE = {"a", "b", "i", "em", "span", "strong", "img", "meta", "link", "html", "input", "button", "label", "small", "code", "u"}

    def __init__(self):
        super().__init__()
        self.parts, self.links, self.hidden = [], [], 0

    def handle_starttag(self, tag, attrs):
        self.hidden += tag in self.HIDDEN
        self.parts.append("" if tag in self.INLINE | self.HIDDEN else "\n")
        if tag == "a" and not self.hidden:
            self.links.append(dict(attrs).get("href") or "")

    def handle_endtag(self, tag):
        self.hidden -= tag in self.HIDDEN
        self.parts.append(" " if tag in self.HIDDEN else "" if tag in self.INLINE else "\n")

    def handle_data(self, data):
        self.parts.append("" if self.hidden else data)


def test_every_page_gives_its_text_and_links(spark, tables_dir):
    pages = Counter()
    for r in spark.read.parquet(f"{tables_dir}/pages.parquet").collect():
        reader = _Reader()
        reader.feed(r.html or "")
        reader.close()
        links = tuple(x for x in (" ".join(link.split()) for link in reader.links) if x)
        pages[r.url, "".join("".join(reader.parts).split()), links] += 1
    records = page_derivatives(spark, tables_dir).collect()
    texts = {r.refers_to: r for r in records if r.record_type == "conversion"}
    got = Counter()
    for r in records:
        if r.record_type == "metadata":
            text = texts[r.refers_to]
            assert r.target_uri == text.target_uri and r.source_digest == text.source_digest
            links = tuple(line.removeprefix("outlink: ") for line in r.block.split("\r\n") if line.startswith("outlink: "))
            got[r.target_uri, "".join(text.block.split()), links] += 1
    assert len(texts) * 2 == len(records) and got == pages


@pytest.mark.parametrize(
    "page, text",
    [
        ('<p title="a>b">x</p>', "x"),
        ("<p title='>' class=it's>x</p>", "x"),
        ("a < b <3 &lt;p&gt;", "a < b <3 <p>"),
        ("x<!-- never closed <p>y", "x"),
        ("x<script>never closed <p>y", "x"),
        ('x<a href="never closed>y', "x"),
        ("x</script>y<SCRIPT a='</script>'>z</Script >!", "x y !"),
    ],
)
def test_odd_markup(page, text):
    assert read_page(page)[0] == text


@pytest.mark.parametrize("part", ["<!--", "<script>", "<a", "<a ", '<a b="', "<", "<a =", "<title>", "</script", "<p '"])
def test_pages_take_time_in_proportion_to_their_length(part):
    start = time.process_time()
    read_page(part * (10**7 // len(part)))
    assert time.process_time() - start < 20


def test_source_headers_and_digests_are_carried_over(tiny, scratch):
    rows = [("<urn:uuid:1>", "http://a/", None, "x", "sha1:GIVEN", {"WARC-IP-Address": "192.0.2.1"}), (None, None, None, "x", None, None)]
    records = derive_records(tiny(rows, "response_id string, url string, date string, payload string, payload_digest string, headers map<string,string>"))
    assert [(r.source_digest, r.source_headers, r.date) for r in records.collect()] == [("sha1:GIVEN", rows[0][5], None)] * 2 + [(digest(b"x"), None, None)] * 2
    write_warc(records, f"{scratch}/warc")
    data = b"".join(gzip.open(f).read() for f in glob.glob(f"{scratch}/warc/*.gz"))
    assert data.count(b"WARC-IP-Address: 192.0.2.1\r\n") == 2 == data.count(b"WARC-Source-Payload-Digest: sha1:GIVEN\r\n")
    assert data.count(b"WARC-Date: ") == 4

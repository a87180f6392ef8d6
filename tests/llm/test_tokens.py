"""Packing and alignment against the plain definitions, with texts the test invents."""

import hashlib
import os
import random
import zlib
from bisect import bisect
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickflow.llm.alignment import align_tokens
from tickflow.llm.packing import pack, plan_sequences
from tickflow.llm.tokens import BYTE_LEVEL, PIECES, byte_level, tokenizer_file

ODD = [
    None, "", " ", "a", "  two  blanks ", "tab\tand\nline", "<|endoftext|>", "x <|endoftext|> y", "a▁b", "日本語 テキスト", "é \x00 \x1c", "🙂🙂 it's 2025!",
    "\n" * 3000 + "x", "</s> <unk>",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = [" ".join(rng.choice(["the", "token", "Größe", "a1", "unbelievable,", "--", "\n"]) for _ in range(rng.choice([3, 40, 900, 2500]))) for _ in range(60)]
    return ODD + made + made[:20] + ["the token"] * 50


def _tokenizer(plain):
    tokenizer = Tokenizer.from_str(tokenizer_file(BYTE_LEVEL).decode())
    tokenizer.encode_special_tokens = plain
    return tokenizer


@pytest.mark.parametrize("plain", [True, False])
def test_ids_are_those_of_the_tokenizer(texts, plain):
    ids, counts = byte_level(tokenizer_file(BYTE_LEVEL), plain).encode([t or "" for t in texts])
    want = [e.ids for e in _tokenizer(plain).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == want


def _best_fit(lengths):
    """The number of sequences if every piece, longest first, goes where it leaves the least room."""
    room = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in room if r >= length]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else 2048) - length)
    return len(room)


def test_packing_round_trip(tiny, texts):
    docs = [(i, t, 0) for i, t in enumerate(texts)] + [(None, "x", 0), (3, "a", 0)]
    got = pack(tiny(docs, "doc_id long, text string, length int").repartition(5), tokenizer_file(BYTE_LEVEL)).collect()
    tokenizer, want = _tokenizer(False), Counter()
    for doc_id, text, _ in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        cuts = [0, *range(len(ids) % 2048 or 2048, len(ids) + 1, 2048)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            want[doc_id, piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in got) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(held)])]
        assert [o for o, _ in sorted(held)] == ends[:-1] and ends[-1] <= 2048
    assert len(sequences) <= _best_fit([r.length for r in got])
    assert pack(tiny([], "doc_id long, text string"), tokenizer_file(BYTE_LEVEL)).count() == 0


def test_plans_use_every_piece_and_fill_what_can_be_filled():
    rng = np.random.default_rng(2)
    for lengths in (rng.integers(1, 101, 5000), rng.integers(1, 9, 5000), np.full(7, 34), np.array([100, 60, 20, 10, 10, 5])):
        counts = np.bincount(lengths, minlength=101)
        plan, used = plan_sequences(counts), np.zeros(101, int)
        for pattern, times in plan:
            assert times > 0 and sum(length * n for length, n in pattern.items()) <= 100
            for length, n in pattern.items():
                used[length] += n * times
        assert used.tolist() == counts.tolist()
        best = -(-int(lengths.sum()) // 100) if lengths[0] != 34 else 4
        assert sum(times for _, times in plan) <= best * 1.01 + 1


def _aligned(texts):
    """Each text's tokens, groups and links by direct comparison of byte ranges."""
    one, other = _tokenizer(True), SentencePieceProcessor(model_proto=tokenizer_file(PIECES))
    byte = {}
    free = 256
    for b in range(256):
        printable = 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b
        byte[chr(b if printable else free)] = b
        free += not printable
    out = []
    for text in texts:
        raw = f" {text}".encode()
        a = one.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = other.encode(text) if text else []
        held = [
            [bytes(byte[c] for c in one.id_to_token(i)) for i in a],
            [bytes([int(p[3:5], 16)]) if other.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [other.id_to_piece(i)]],
        ]
        if not text or any(b"".join(h) != raw for h in held):
            out.append(([], [], "", Counter()))
            continue
        ends = [np.cumsum([len(x) for x in h]).tolist() for h in held]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups, at = [], 0
        for cut in cuts:
            sides = [ids[bisect(end, at) : bisect(end, cut)] for ids, end in zip((a, b), ends)]
            groups.append("|".join(",".join(map(str, side)) for side in sides))
            at = cut
        spans = [list(zip(ids, [0, *end], end)) for ids, end in zip((a, b), ends)]
        links, j = Counter(), 0
        for i, start, end in spans[0]:
            while spans[1][j][2] <= start:
                j += 1
            k = j
            while k < len(b) and spans[1][k][1] < end:
                links[i, spans[1][k][0]] += 1
                k += 1
        out.append((a, b, groups, links))
    return out


def test_alignment_equals_direct_comparison(tiny, texts):
    docs = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "the token", "x"), (3, "a", "x")]
    got = align_tokens(tiny(docs, "doc_id long, text string, same string").repartition(4), tokenizer_file(BYTE_LEVEL), tokenizer_file(PIECES))
    found = _aligned([t for _, t, _ in docs])
    counts, best = Counter(p for *_, links in found for p in links), {}
    for (first, _), n in counts.items():
        best[first] = max(best.get(first, 0), n)
    want = []
    for (doc_id, *_), (a, b, groups, links) in zip(docs, found):
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        n_best = sum(n for p, n in links.items() if counts[p] == best[p[0]])
        want.append((doc_id, len(a), len(b), len(groups), links.total(), n_best, sum(counts[p] * n for p, n in links.items()), digest))
    assert Counter(tuple(r) for r in got.collect()) == Counter(want)
    assert align_tokens(tiny([], "doc_id long, text string"), tokenizer_file(BYTE_LEVEL), tokenizer_file(PIECES)).count() == 0

"""Token ids of whole texts, and the bytes behind every id.

Tokenisers are given as the bytes of their files, which a job reads once and sends
to its tasks, so executors need no copy of the files.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import cache
from itertools import chain

import numpy as np

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"

#: How the byte-level vocabulary's own definition splits a text before it merges bytes.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# tiktoken cannot split longer runs of white space
_LONG_BLANK = re.compile(r"\s{1000}")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokeniser's file; the folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class Encoder:
    """Turns texts into ids; ``held`` has the bytes of every id."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], held: list[bytes]) -> None:
        self._encode, self.held = encode, held

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` one after another, and how many each text has."""
        lists = self._encode(texts)
        counts = np.fromiter(map(len, lists), np.int64, len(lists))
        return np.fromiter(chain.from_iterable(lists), np.int64, counts.sum()), counts


@cache
def byte_level(definition: bytes, plain: bool) -> Encoder:
    """The byte-level tokeniser that a JSON ``definition`` describes.

    With ``plain``, the strings of special tokens inside a text are ordinary text. The
    merges run in tiktoken, whose ids are the same and which takes a quarter of the time.
    """
    import tiktoken
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(definition.decode())
    whole.encode_special_tokens = plain
    special = {t["content"]: t["id"] for t in json.loads(definition)["added_tokens"]}
    # printable bytes stand for themselves, the others for the characters after the first 256
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte[c] for c in piece): i for piece, i in whole.get_vocab().items() if piece not in special}
    quick = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
    held = [b""] * whole.get_vocab_size()
    for piece, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
        held[i] = piece

    def one(text: str) -> list[int]:
        if _LONG_BLANK.search(text) or not plain and any(s in text for s in special):
            return whole.encode(text, add_special_tokens=False).ids
        return quick.encode_ordinary(text)

    return Encoder(lambda texts: [one(text) for text in texts], held)


@cache
def sentence_pieces(model: bytes) -> Encoder:
    """The tokeniser of a SentencePiece ``model``, which itself puts a space before every text."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    held = [
        bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
        for i in range(pieces.get_piece_size())
    ]
    return Encoder(lambda texts: pieces.encode(texts, num_threads=1), held)

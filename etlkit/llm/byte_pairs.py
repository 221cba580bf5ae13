"""Encode texts with a byte-pair vocabulary, and decode them.

Merging the most important pair again and again gives one way to cut a text into
tokens.  It is the only one in which every two neighbours are compatible: no
merge across their border comes before those that built them.  So the encoder
looks for it directly.  An Aho-Corasick automaton finds the longest token at
every place.  Tokens are taken from left to right, the longest first, each
checked against the one before.  Where none fits, the last token gives way to
the next shorter one, and the place is never tried again; the work stays linear.

The decoder keeps the bytes of all tokens in one row, with a table of offsets.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from etlkit.llm.rows import pieces

VOCABULARY_FILE = "byte_bpe_50k.json"
#: Pieces of text, and pairs of tokens, that a task remembers; longer pieces are encoded each time.
REMEMBERED, SHORT = 300_000, 40
#: Tokens that are decoded at a time.
DECODED = 1 << 18
NEVER = 1 << 62


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in vocabulary files: printable ones for themselves, the others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _ranges(characters: list[str]) -> str:
    codes = list(map(ord, characters))
    starts = [b for a, b in pairwise([-2, *codes]) if b != a + 1]
    ends = [a for a, b in pairwise([*codes, NEVER]) if b != a + 1]
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(starts, ends, strict=True))


@lru_cache(maxsize=1)
def splitter() -> re.Pattern:
    """How a text is cut before pairs merge: short endings, words, numbers, other characters, white space.

    Unicode gains letters and numbers with each version.  Those that Python does
    not know count only if the tokenizer's own tables have them.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    tables = ByteLevel(add_prefix_space=False)

    def of_kind(kind: str, example: str) -> str:
        found = regex.findall(rf"\p{{{kind}}}", every)
        return _ranges([c for c in found if unicodedata.category(c) != "Cn" or len(tables.pre_tokenize_str(example + c)) == 1])

    letter, number, space = of_kind("L", "a"), of_kind("N", "1"), _ranges(regex.findall(r"\s", every))
    return re.compile(
        rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"
    )


class BytePairs:
    """A vocabulary with its merges, from the content of a tokenizer file."""

    def __init__(self, content: bytes):
        file = json.loads(content)
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        by_character, ids = byte_characters(), file["model"]["vocab"]
        known = {i: bytes(map(by_character.__getitem__, t)) for t, i in ids.items() if t not in self.special}
        known |= {i: t.encode() for t, i in self.special.items()}
        self.tokens = [known.get(i, b"") for i in range(max(known) + 1)]
        self.sizes = list(map(len, self.tokens))
        self.offsets = np.concatenate([[0], np.cumsum(self.sizes)])
        self.row = np.frombuffer(b"".join(self.tokens), np.uint8)
        # Which merge joins two tokens, which one makes a token, and from what.
        self.merges: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(file["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[ids[left], ids[right]] = rank
            self.made.setdefault(ids[left + right], (rank, ids[left], ids[right]))
        plain = {self.tokens[i]: i for t, i in ids.items() if t not in self.special}
        self.shorter = {i: next((plain[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in plain), None) for t, i in plain.items()}
        # Read backwards, so that matches that end at a place are the tokens that start there.
        self.automaton = ahocorasick.Automaton()
        for token, i in plain.items():
            self.automaton.add_word(token[::-1].decode("latin-1"), i)
        self.automaton.make_automaton()

    def edge(self, token: int, side: int) -> Iterator[tuple[int, int]]:
        """What stood at a token's left (1) or right (2) edge while it was built, with the merge that used it up."""
        used = NEVER
        while True:
            yield token, used
            if token not in self.made:
                return
            used, token = self.made[token][0], self.made[token][side]

    def compatible(self, left: int, right: int) -> bool:
        """Whether no merge across the border of two tokens comes before those that built them."""
        starts = list(self.edge(right, 1))
        for a, a_used in self.edge(left, 2):
            for b, b_used in starts:
                rank = self.merges.get((a, b), NEVER)
                # Of equal pairs the left one merges first.
                if rank < a_used and rank <= b_used and rank != NEVER:
                    return False
        return True

    def cut(self, piece: bytes, pairs: dict[tuple[int, int], bool]) -> list[int]:
        """The tokens of a piece; pairs is the table of compatible pairs, filled as they are met."""
        # Of the matches that end at one place the longest comes first, and the last one put into the table stays.
        longest = dict(reversed(list(self.automaton.iter(piece[::-1].decode("latin-1")))))
        sizes, shorter, size = self.sizes, self.shorter, len(piece)
        tokens: list[int] = []
        spent, at, token = set(), 0, longest.get(size - 1)
        while at < size:
            while token is not None:
                if at + sizes[token] not in spent:
                    if not tokens:
                        break
                    pair = (tokens[-1], token)
                    if pair not in pairs:
                        if len(pairs) > REMEMBERED:
                            pairs.clear()
                        pairs[pair] = self.compatible(*pair)
                    if pairs[pair]:
                        break
                token = shorter[token]
            if token is None:
                spent.add(at)
                token = tokens.pop()
                at -= sizes[token]
                token = shorter[token]
            else:
                tokens.append(token)
                at += sizes[token]
                token = longest.get(size - 1 - at)
        return tokens

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of tokens, picked from the row of all tokens by their offsets."""
        parts = []
        for start in range(0, len(ids), DECODED):
            some = ids[start : start + DECODED]
            sizes = self.offsets[some + 1] - self.offsets[some]
            ends = np.cumsum(sizes)
            parts.append(self.row[np.repeat(self.offsets[some] - ends + sizes, sizes) + np.arange(ends[-1])].tobytes())
        return b"".join(parts)


class Encoder(dict):
    """Tokens of short pieces, worked out when first asked for."""

    def __init__(self, vocabulary: BytePairs):
        super().__init__()
        self.vocabulary, self.pairs = vocabulary, {}
        names = sorted(vocabulary.special, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None

    def __missing__(self, piece: str) -> list[int]:
        tokens = self.vocabulary.cut(piece.encode(), self.pairs)
        if len(piece) <= SHORT:
            self[piece] = tokens
        return tokens

    def encode(self, text: str) -> list[int]:
        if len(self) > REMEMBERED:
            self.clear()
        tokens: list[int] = []
        # Every second part is a special token.
        for i, part in enumerate(self.special.split(text) if self.special else [text]):
            if i % 2:
                tokens.append(self.vocabulary.special[part])
            else:
                tokens += chain.from_iterable(map(self.__getitem__, splitter().findall(part)))
        return tokens


@lru_cache(maxsize=1)
def _vocabulary(content: bytes) -> BytePairs:
    return BytePairs(content)


def _content(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        return file.read()


def encode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """doc_id and tokens (their ids) of every whole text of docs(doc_id, text).

    vocabulary is the path of a tokenizer file with a byte-level pair model, by
    default in the folder that TOKENIZER_DIR names.  Names of special tokens in
    a text become those tokens; none are added.  NULL and empty texts have no
    tokens.  Repeated rows stay repeated.
    """
    content = _content(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(_vocabulary(content))
        for batch in pieces(batches):
            tokens = [np.array(encoder.encode(t or ""), np.int32) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(tokens, pa.list_(pa.int32()))], names=["doc_id", "tokens"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, tokens array<int>")


def decode(rows: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """rows(doc_id, tokens) with text, the text that the tokens stand for; NULL has an empty one.

    Bytes that are no text, as where tokens were cut off, become replacement characters.
    """
    content = _content(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _vocabulary(content)
        for batch in batches:
            found = [known.decode(t.values.to_numpy()).decode(errors="replace") if t.is_valid else "" for t in batch.column(1)]
            yield pa.record_batch([*batch.columns, pa.array(found, pa.string())], names=["doc_id", "tokens", "text"])

    rows = rows.select("doc_id", F.col("tokens").cast("array<int>").alias("tokens"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, tokens array<int>, text string")

"""Byte-pair encoding and decoding as streams with bounded lookahead.

A token sequence is the byte-pair encoding of its text exactly when no merge
would have crossed any seam between neighbouring tokens. So the encoder only
keeps, for each position of a word, the last token of the encoding that ends
there. A new position looks back no further than the longest token, which is the
merge list's sufficient lookahead. Once the paths from all positions in
that span share their beginning, the tokens of that beginning can't change any
more: they are emitted and forgotten. Memory stays the same for a word of any length.

Decoding feeds the bytes of each token to an incremental UTF-8 decoder, which
holds back a character until its last byte has come.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from bazaar.llm.common import read_table, schema_with

#: Entries kept in each table of words already encoded; a full table starts anew.
REMEMBERED = 500_000
#: Characters of the longest entry that is kept, so that a full table's size is bounded in any script.
REMEMBERED_LENGTH = 64
#: Symbols of one word after which settled tokens are emitted.
SETTLE_EVERY = 256
WORD_END = "</w>"
#: Runs of text that merges never cross; white space is dropped.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte, to the byte."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Table(dict):
    """Results by key, worked out when first asked for; starts anew when full. Long keys are worked out each time."""

    def __init__(self, work):
        super().__init__()
        self.work = work

    def __missing__(self, key):
        if len(key) > REMEMBERED_LENGTH:
            return self.work(key)
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = found = self.work(key)
        return found


class Tokenizer:
    """A word-level byte-pair vocabulary read from the text of a tokenizer JSON file."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        letters = byte_letters()
        self.spelling = {i: token for token, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.spelling |= {i: t for t, i in self.special.items()}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.rank, self.left, self.right, self.pairs = ({} for _ in range(4))
        for rank, pair in enumerate(merges):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            token = vocab[a + b]
            self.rank[token], self.left[token], self.right[token] = rank, vocab[a], vocab[b]
            self.pairs[vocab[a], vocab[b]] = rank
        self.inner, self.last, self.raw = {}, {}, {}
        for token, i in vocab.items():
            body = token.removesuffix(WORD_END) or token
            raw = bytes(letters[c] for c in body)
            self.rank.setdefault(i, -1)
            self.raw[i] = raw + b" " * (body != token)
            if self.rank[i] < 0 or self._seam(self.left[i], self.right[i], self.rank[i]):
                (self.last if body != token else self.inner)[raw] = i
        self.longest: dict[bytes, int] = {}
        for raw in [*self.inner, *self.last]:
            self.longest[raw[-3:]] = max(len(raw), self.longest.get(raw[-3:], 0))
        self.lookahead = max(self.longest.values())
        self.words, self.pieces = Table(self._word), Table(self._piece)

    def _seam(self, a: int, b: int, limit: float = float("inf")) -> bool:
        """Whether tokens a and b can stand side by side.

        Takes apart, step by step, the one formed last. If the parts at the seam
        have a merge that ranks before the one just undone, it would have crossed.
        """
        rank, pairs = self.rank, self.pairs
        while True:
            crossing = pairs.get((a, b))
            if crossing is not None and crossing < limit:
                return False
            if rank[a] > rank[b]:
                limit, a = rank[a], self.right[a]
            elif rank[b] < 0:
                return True
            else:  # of equal merges the left one comes first
                limit, b = rank[b] + 1, self.left[b]

    def _end(self, word: bytes, base: int, ends: dict, at: int, table: dict) -> tuple[int, int]:
        """The last token of the encoding that ends at `at`, and where it starts.

        Positions before it are worked out only where a longer token needs them.
        """
        # No token with this ending is longer.
        longest = self.longest.get(word[at - 3:at], 2) if at > 2 else 2
        for start in range(max(base, at - longest), at):
            token = table.get(word[start:at])
            if token is None:
                continue
            if start not in ends:
                ends[start] = self._end(word, base, ends, start, self.inner)
            before = ends[start][0]
            if before is None or self._seam(before, token):
                return token, start
        raise ValueError("the vocabulary lacks a byte")

    def stream(self, word: bytes) -> Iterable[int]:
        """The tokens of one word, each as soon as nothing that follows can change it."""
        if len(word) > SETTLE_EVERY:
            return self._settled(word)
        ends: dict[int, tuple] = {0: (None, 0)}
        ends[len(word)] = self._end(word, 0, ends, len(word), self.last)
        return self._path(ends, 0, len(word))

    def _settled(self, word: bytes) -> Iterator[int]:
        ends: dict[int, tuple] = {0: (None, 0)}
        base, size = 0, len(word)
        for at in range(SETTLE_EVERY, size, SETTLE_EVERY):
            live = set(range(at - self.lookahead + 1, at + 1))
            for i in sorted(live):
                ends[i] = ends.get(i) or self._end(word, base, ends, i, self.inner)
            while len(live) > 1:  # go back from the furthest until all paths meet
                far = max(live)
                live.remove(far)
                live.add(ends[far][1])
            meet = live.pop()
            yield from self._path(ends, base, meet)
            ends = {i: end for i, end in ends.items() if i >= meet}
            base = meet
        ends[size] = self._end(word, base, ends, size, self.last)
        yield from self._path(ends, base, size)

    @staticmethod
    def _path(ends: dict, base: int, at: int) -> list[int]:
        path = []
        while at > base:
            token, at = ends[at]
            path.append(token)
        return path[::-1]

    def _piece(self, piece: str) -> bytes:
        return array("I", self.stream(piece.encode())).tobytes()

    def _word(self, word: str) -> bytes:
        """Tokens of a run of text without spaces, as little-endian 32-bit numbers."""
        if self.specials and (parts := self.specials.split(word))[1:]:
            return b"".join(np.array([self.special[p]], "<u4").tobytes() if i % 2 else self._word(p)
                            for i, p in enumerate(parts))
        # Lower-casing letter by letter knows no final sigma.
        plain = (word if word.isascii() else unicodedata.normalize("NFC", word).replace("Σ", "σ")).lower()
        return b"".join([self.pieces[p] for p in PIECES.findall(plain)])

    def encode(self, text: str) -> bytes:
        """The text's tokens as little-endian 32-bit numbers."""
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))

    def decode(self, ids: Iterable[int], spelled: bool = False) -> Iterator[str]:
        """Text of the tokens, piece by piece.

        By default the bytes that tokens stand for, with a space after each word.
        `spelled` gives the vocabulary's own spelling, one space between tokens.
        """
        state = codecs.getincrementaldecoder("utf-8")("replace")
        table, gap = (self.spelled_bytes, b" ") if spelled else (self.raw_bytes, b"")
        ids = np.asarray(ids).tolist()
        for at in range(0, len(ids), 1 << 16):
            part = gap.join(map(table.__getitem__, ids[at: at + (1 << 16)]))
            yield state.decode(gap + part if at else part)
        yield state.decode(b"", final=True)

    @property
    def spelled_bytes(self) -> dict[int, bytes]:
        if not hasattr(self, "_spelled"):
            self._spelled = {i: t.encode() for i, t in self.spelling.items()}
        return self._spelled

    @property
    def raw_bytes(self) -> dict[int, bytes]:
        if not hasattr(self, "_raw"):
            self._raw = self.raw | {i: t.encode() for t, i in self.special.items()}
        return self._raw


@lru_cache(2)
def shipped_tokenizer(name: str) -> Tokenizer:
    """The tokenizer file that the session sent to every executor; read once in each worker."""
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return Tokenizer(file.read())


def ship(spark: SparkSession, path: str) -> str:
    """Send the tokenizer file to the executors; returns the name tasks know it by."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """`docs` with `tokens` (array of ids) and `decoded`, the text read back from them.

    Null texts count as empty and give an empty array and an empty text. Every row
    gives one row. Columns named tokens or decoded are replaced.
    """
    docs = docs.drop("tokens", "decoded")
    name = ship(docs.sparkSession, path)
    schema = schema_with(docs, tokens="array<int>", decoded="string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shipped_tokenizer(name)
        for batch in batches:
            ids = [np.frombuffer(codec.encode(t or ""), "<u4") for t in batch.column("text").to_pylist()]
            sizes = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = pa.array(np.concatenate([*ids, np.zeros(0, "<u4")]).astype(np.int32))
            tokens = pa.ListArray.from_arrays(pa.array(sizes), flat)
            decoded = pa.array(["".join(codec.decode(i)) for i in ids], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, tokens, decoded],
                                             names=[*batch.schema.names, "tokens", "decoded"])

    return docs.mapInArrow(run, schema)


ROUND_TRIP = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Token count and digests of each text's ids and of their spelled-out decoding.

    Every row gives one row; null texts count as empty; extra columns are ignored.
    """
    name = ship(docs.sparkSession, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shipped_tokenizer(name)
        for batch in batches:
            counts, coded, read = [], [], []
            for text in batch.column("text"):
                ids = codec.encode(text.as_py() or "")
                counts.append(len(ids) // 4)
                coded.append(hashlib.sha256(ids).hexdigest())
                digest = hashlib.sha256()
                for part in codec.decode(np.frombuffer(ids, "<u4"), spelled=True):
                    digest.update(part.encode())
                read.append(digest.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(coded, pa.string()),
                 pa.array(read, pa.string())], names=[c.split()[0] for c in ROUND_TRIP.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, ROUND_TRIP)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with the vocabulary in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return round_trip(read_table(spark, folder, "documents"), path)

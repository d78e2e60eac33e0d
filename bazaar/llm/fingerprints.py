"""Document fingerprints that add up: a sum of wide vectors hashed from paragraphs.

Each paragraph (a line) becomes one vector; a document's fingerprint is the sum of
its paragraphs' vectors, every lane modulo a power of two. So the order of
paragraphs doesn't matter, and a paragraph can be added to or taken from a
fingerprint without the rest of the text (`combine`).

The vector has two parts:
- eight 64-bit lanes from a 512-bit hash of the paragraph's bytes, which decide
  equality;
- `LANES` 32-bit lanes where each three-word sequence of the paragraph adds 1 or -1
  at a hashed place. Their cosine estimates how many sequences two documents share
  (standard error about 1 / sqrt(LANES)).
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.sequence import range_index
from bazaar.llm.common import LOWEST_ID, read_table, schema_with, text_or_empty
from bazaar.llm.words import Words, blocks, line_offsets

LANES = 256
SEQUENCE_WORDS = 3
EXACT_LANES = 8


def vectors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The exact lanes and the likeness lanes of each text; null counts as empty."""
    exact, alike = [], []
    for first, end, data, offsets in blocks(texts):
        n = end - first
        lines, text = line_offsets(data, offsets)
        raw = data.tobytes()
        # The last line of a text has no newline; the others' are left out here.
        inner = np.append(text[1:] == text[:-1], False)
        digests = b"".join(hashlib.blake2b(raw[a:b], digest_size=64).digest()
                           for a, b in zip(lines[:-1].tolist(), (lines[1:] - inner).tolist()))
        lanes = np.frombuffer(digests, "<u8").reshape(-1, EXACT_LANES)
        exact.append(np.add.reduceat(lanes, np.searchsorted(text, np.arange(n)), axis=0))
        line, _, h = Words(data, lines).sequences(SEQUENCE_WORDS)
        place = text[line] * LANES + (h % np.uint64(LANES)).astype(np.int64)
        sign = ((h >> np.uint64(40)) & np.uint64(1)).astype(np.float64) * 2 - 1
        sums = np.bincount(place, sign, minlength=n * LANES)
        alike.append(sums.astype(np.int64).astype(np.int32).reshape(n, LANES))
    if not exact:
        return np.zeros((0, EXACT_LANES), np.uint64), np.zeros((0, LANES), np.int32)
    return np.concatenate(exact), np.concatenate(alike)


def encode(exact: np.ndarray, alike: np.ndarray) -> list[str]:
    """Fingerprints as base64 text: the exact lanes, then the likeness lanes."""
    return [base64.b64encode(a.astype("<u8").tobytes() + b.astype("<i4").tobytes()).decode()
            for a, b in zip(exact, alike)]


def decode(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    raw = base64.b64decode(fingerprint)
    return np.frombuffer(raw[:8 * EXACT_LANES], "<u8"), np.frombuffer(raw[8 * EXACT_LANES:], "<i4")


def combine(fingerprint: str, other: str, sign: int = 1) -> str:
    """The fingerprint with the paragraphs of `other` added (sign 1) or taken out (-1)."""
    (a, b), (c, d) = decode(fingerprint), decode(other)
    return encode([a + c if sign > 0 else a - c], [b + d if sign > 0 else b - d])[0]


def likeness(one: tuple, other: tuple) -> np.ndarray:
    """0 to 1 for each pair of rows: 1 for equal fingerprints, else the cosine of the likeness lanes."""
    a, b = one[1].astype(np.float64), other[1].astype(np.float64)
    size = np.sqrt((a * a).sum(1) * (b * b).sum(1))
    cosine = np.clip((a * b).sum(1) / np.where(size > 0, size, 1), 0, 1)
    return np.where((one[0] == other[0]).all(1), 1.0, cosine)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """`docs` with a column `fingerprint` of each whole text; null counts as empty.

    Every row gives one row. A column named fingerprint is replaced.
    """
    docs = docs.drop("fingerprint")
    schema = schema_with(docs, fingerprint="string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = pa.array(encode(*vectors(batch.column("text"))), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, column],
                                             names=[*batch.schema.names, "fingerprint"])

    return docs.mapInArrow(run, schema)


def with_next_document(docs: DataFrame) -> DataFrame:
    """Lay the rows out so that each document is followed by the next one, descending doc_id.

    Ids are cut into ranges. A range holds its documents and, as its last rows
    (`guest` true), the documents that come next after it; after the last document
    comes the first. Ranges stay whole and sorted within a partition. Rows with
    equal ids follow each other by a hash of the text; a null id comes after all others.
    """
    keyed = docs.select("doc_id", text_or_empty().alias("text"),
                        F.coalesce("doc_id", F.lit(LOWEST_ID)).alias("key"))
    ids = docs.select(F.coalesce("doc_id", F.lit(LOWEST_ID)).alias("key"))
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = ids.approxQuantile("key", [i / ranges for i in range(1, ranges)], 0.1 / ranges)
    bounds = sorted({int(x) for x in cuts})
    part = range_index(F.col("key"), bounds)
    # One row for each range: few, whatever the table's size.
    tops = sorted(ids.groupBy(part.alias("part")).agg(F.max("key").alias("top")).collect())
    # A range's first document also stands, as a guest, at the end of the range above.
    above = {r["top"]: tops[(i + 1) % len(tops)]["part"] for i, r in enumerate(tops)}
    if above:
        host = F.when(F.col("key").isin(list(above)), F.element_at(
            F.create_map(*[F.lit(x) for pair in above.items() for x in pair]), F.col("key")))
    else:
        host = F.lit(None).cast("int")
    places = F.array_compact(F.array(F.struct(part.alias("part"), F.lit(False).alias("guest")),
                                     F.when(host.isNotNull(), F.struct(host.alias("part"), F.lit(True).alias("guest")))))
    return (keyed.withColumn("place", F.explode(places))
            .select("doc_id", "text", "key", "place.part", "place.guest")
            .repartition("part")
            .sortWithinPartitions("part", "guest", F.desc("key"), F.xxhash64("text")))


def edited_text(text: str, following: str) -> str:
    """The last half of `text` (rounded down) gives way to the first as many characters of `following`."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


EDIT_REPORT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
               "edited_fingerprint string, near_edited double, near_next double")


def edit_report(docs: DataFrame) -> DataFrame:
    """How fingerprints answer to a half-rewritten text and to an unrelated one.

    Each document is compared with its edited text, whose second half comes from
    the next document in descending doc_id, and with that next document. Every
    row gives one row; null texts count as empty; extra columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None  # the last row so far, whose next document is still to come
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = pa.concat_tables([rest, table]) if rest else table
            if len(rest) < 2:
                continue
            ids, part, guest = (rest.column(c).to_pylist() for c in ("doc_id", "part", "guest"))
            texts = rest.column("text").combine_chunks()
            words = texts.to_pylist()
            own = [i for i in range(len(ids) - 1) if not guest[i] and part[i] == part[i + 1]]
            rest = rest.slice(len(rest) - 1).combine_chunks()
            if not own:
                continue
            edits = [edited_text(words[i], words[i + 1]) for i in own]
            plain, changed = vectors(texts), vectors(pa.array(edits, pa.large_string()))
            mine, following = ([x[np.array(own) + k] for x in plain] for k in (0, 1))
            yield pa.RecordBatch.from_arrays([
                pa.array([ids[i] for i in own], pa.int64()),
                pa.array([len(words[i]) for i in own], pa.int64()),
                pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edits]),
                pa.array(encode(*mine)), pa.array(encode(*changed)),
                pa.array(likeness(mine, changed)), pa.array(likeness(mine, following)),
            ], names=[c.split()[0] for c in EDIT_REPORT.split(", ")])

    return with_next_document(docs).mapInArrow(run, EDIT_REPORT)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and its half-rewritten text."""
    return edit_report(read_table(spark, folder, "documents"))

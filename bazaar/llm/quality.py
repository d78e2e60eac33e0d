"""Document quality from a linear-chain conditional random field over lines.

Each line is labelled good or bad. Its evidence is a set of plain measures of the
line and of the lines before and after it; a transition weight ties neighbouring
labels together. Forward and backward sums give each line's probability of being
good, and a document's score is their mean, weighted by line length.

Only documents are labelled, so in training every line bears its document's label,
and the weights follow the mean log-likelihood of whole documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.common import read_table, schema_with, text_or_empty
from bazaar.llm.words import WHITE, Words, blocks, line_offsets, mix

#: Bound of the labelled sample that the weights are fitted on: documents, and lines in one of them.
TRAIN_DOCUMENTS = 6000
TRAIN_LINES = 100
THRESHOLD = 0.7

_CLASSES = {
    "upper": [*range(65, 91)], "lower": [*range(97, 123)], "digit": [*range(48, 58)],
    "stop": [ord(c) for c in ".,;:"], "mark": [ord(c) for c in "!?"],
    "symbol": [ord(c) for c in "#$%&*+/<=>@\\^_`~"], "bar": [ord("|")], "bracket": [ord(c) for c in "()[]{}\"'-"],
    "other": [*range(128, 256)],
}
MEASURES = [*_CLASSES, "repeated", "longest run", "word length", "capitals", "log length", "brief"]
#: Added to a line's length when shares of it are taken.
FEW_CHARACTERS, FEW_WORDS = 20, 4


def line_measures(data: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """MEASURES of each line, most of them shares from 0 to 1.

    Shares are damped, so that a line of a few characters says little either way.
    """
    n = len(lines) - 1
    words = Words(data, lines)
    owner = np.repeat(np.arange(n), np.diff(lines))
    ink = np.bincount(owner[~WHITE[data]], minlength=n)
    columns = []
    for members in _CLASSES.values():
        mask = np.zeros(256, bool)
        mask[members] = True
        columns.append(np.bincount(owner[mask[data]], minlength=n) / (ink + FEW_CHARACTERS))
    count = words.counts + FEW_WORDS
    same = np.zeros(len(words.hash), bool)
    same[1:] = (words.hash[1:] == words.hash[:-1]) & (words.unit[1:] == words.unit[:-1])
    columns.append(np.bincount(words.unit[same], minlength=n) / count)
    # Words within a run of repeats, counted from its start.
    at = np.arange(len(same))
    run = at - np.maximum.accumulate(np.where(same, 0, at)) if len(same) else at
    longest = np.zeros(n)
    np.maximum.at(longest, words.unit, run)
    columns.append(np.minimum(longest, 8) / 8)
    columns.append(np.minimum(ink / count, 20) / 20)
    capital = (data[words.start] >= 65) & (data[words.start] <= 90) if len(words.start) else np.zeros(0, bool)
    columns.append(np.bincount(words.unit[capital], minlength=n) / count)
    columns.append(np.minimum(np.log1p(ink), 10) / 10)
    columns.append(1 / (1 + words.counts))
    return np.stack(columns, axis=1).astype(np.float32)


def with_neighbours(measures: np.ndarray, text: np.ndarray) -> np.ndarray:
    """A constant, the line's measures, and those of the lines before and after it in its text."""
    n, width = measures.shape
    x = np.zeros((n, 1 + 3 * width), np.float32)
    x[:, 0] = 1
    x[:, 1:1 + width] = measures
    follows = text[1:] == text[:-1]
    x[1:, 1 + width:1 + 2 * width] = measures[:-1] * follows[:, None]
    x[:-1, 1 + 2 * width:] = measures[1:] * follows[:, None]
    return x


def messages(evidence: np.ndarray, text: np.ndarray, tie: float, direction: int) -> np.ndarray:
    """What each line hears from the lines before it (direction 1) or after it (-1), as log-odds of good.

    evidence: log-odds from each line alone. tie: weight of two neighbours having one
    label. Texts advance together, line by line.
    """
    heard = np.zeros(len(evidence))
    if not len(evidence):
        return heard
    starts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    lengths = np.diff(np.r_[starts, len(text)])
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    for step in range(1, int(lengths[0])):
        live = int(np.searchsorted(-lengths, -step))  # texts with more than `step` lines
        at = starts[:live] + (step if direction > 0 else lengths[:live] - 1 - step)
        said = evidence[at - direction] + heard[at - direction]
        heard[at] = np.logaddexp(tie, -said) - np.logaddexp(0, tie - said)
    return heard


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class QualityModel:
    """Weights of the evidence, the tie between neighbours, and the scale of the final score."""

    weights: np.ndarray
    tie: float = 0.0
    scale: float = 1.0
    shift: float = 0.0
    #: False if the labelled documents gave nothing to tell apart; all texts then have one score.
    learned: bool = True

    def documents(self, x: np.ndarray, text: np.ndarray, length: np.ndarray, n: int) -> np.ndarray:
        """Length-weighted mean of the lines' probabilities of being good, for each of n texts."""
        evidence = x @ self.weights
        odds = evidence + messages(evidence, text, self.tie, 1) + messages(evidence, text, self.tie, -1)
        good = _sigmoid(odds)
        return np.bincount(text, good * length, n) / np.maximum(np.bincount(text, length, n), 1e-9)

    def score(self, texts: pa.Array) -> np.ndarray:
        parts = [np.zeros(0)]
        for first, end, data, offsets in blocks(texts):
            lines, text = line_offsets(data, offsets)
            x = with_neighbours(line_measures(data, lines), text)
            mean = self.documents(x, text, np.diff(lines) + 1.0, end - first)
            parts.append(_sigmoid(self.scale * mean + self.shift))
        return np.concatenate(parts)


def fit(texts: list[np.ndarray], labels: np.ndarray, rounds: int = 200) -> QualityModel:
    """Fit to the line measures (with line lengths as last column) of labelled documents.

    The gradient of the log-likelihood is the labels' own counts less those expected
    under the model. All documents weigh the same.
    """
    if not len(texts) or labels.min() == labels.max():  # nothing to tell apart
        only = float(labels[0]) if len(texts) else 0.5
        return QualityModel(np.zeros(1 + 3 * len(MEASURES)), shift=4 * only - 2, scale=0, learned=False)
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    rows = np.concatenate(texts)
    x, length = with_neighbours(rows[:, :-1], text), rows[:, -1]
    y = labels[text].astype(float)
    weight = length / np.bincount(text, length)[text] / len(texts)
    tied = np.flatnonzero(text[1:] == text[:-1])
    model, state = QualityModel(np.zeros(x.shape[1])), np.zeros((2, x.shape[1] + 1))
    for step in range(1, rounds + 1):
        evidence = x @ model.weights
        before, after = (messages(evidence, text, model.tie, d) for d in (1, -1))
        good = _sigmoid(evidence + before + after)
        # The chance that a line and the next one agree, from what each knows without the other.
        a, b = (evidence + before)[tied], (evidence + after)[tied + 1]
        agree = np.logaddexp(0, a + b) + model.tie
        differ = np.logaddexp(a, b)
        slope = np.r_[x.T @ (weight * (y - good)) - 1e-4 * model.weights,
                      (weight[tied] * (1 - _sigmoid(agree - differ))).sum() - 1e-2 * model.tie]
        state[0] = 0.9 * state[0] + 0.1 * slope
        state[1] = 0.99 * state[1] + 0.01 * slope ** 2
        move = 0.1 * (state[0] / (1 - 0.9 ** step)) / (np.sqrt(state[1] / (1 - 0.99 ** step)) + 1e-8)
        model.weights = model.weights + move[:-1]
        model.tie = float(np.clip(model.tie + move[-1], 0, 3))
    mean = model.documents(x, text, length, len(texts))
    for _ in range(50):  # logistic regression of the label on the mean
        p = _sigmoid(model.scale * mean + model.shift)
        z = np.stack([mean, np.ones_like(mean)])
        hessian = (z * (p * (1 - p))) @ z.T + 0.1 * np.eye(2)
        change = np.linalg.solve(hessian, z @ (labels - p) - 0.1 * np.array([model.scale, model.shift]))
        model.scale, model.shift = model.scale + change[0], model.shift + change[1]
    return model


def crc_remainder(column: str = "doc_id") -> Column:
    """crc32 of the id as text, modulo 4; rows with remainder 2 are held out from training."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % 4, F.lit(0))


def training_documents(docs: DataFrame, labels: DataFrame, most: int = TRAIN_DOCUMENTS,
                       lines: int = TRAIN_LINES) -> tuple[list[np.ndarray], np.ndarray]:
    """Line measures and label of at most `most` labelled documents that aren't held out.

    The ids with the smallest hashes are taken, so the sample doesn't depend on the
    order of rows. A document of more than `lines` lines takes part with so many lines
    in a row, from a place that its id draws.
    A document with several labels has their rounded mean.
    """
    marks = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & (crc_remainder() != 2))
             .groupBy("doc_id").agg(F.round(F.avg("quality")).cast("int").alias("quality")))
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    ids = docs.select("doc_id").distinct()
    chosen = marks.join(ids, "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for first, end, data, offsets in blocks(batch.column("text")):
                at, text = line_offsets(data, offsets)
                rows_of = np.c_[line_measures(data, at), np.diff(at) + 1.0].astype("<f4")
                cuts = np.searchsorted(text, np.arange(len(offsets)))
                spare = np.maximum(np.diff(cuts) - lines, 0)
                drawn = mix(batch.column("doc_id").to_numpy()[first:end].astype(np.uint64)) % (spare + 1).astype(np.uint64)
                starts = cuts[:-1] + drawn.astype(np.int64)
                rows += [rows_of[a: min(a + lines, b)].tobytes() for a, b in zip(starts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(rows, pa.binary())],
                                             names=["doc_id", "quality", "measures"])

    # `chosen` has at most `most` ids, so it may be broadcast.
    sample = (texts.join(F.broadcast(chosen), "doc_id")
              .mapInArrow(run, "doc_id long, quality int, measures binary").toPandas()
              .sort_values(["doc_id", "measures"], kind="stable"))
    width = len(MEASURES) + 1
    return ([np.frombuffer(m, "<f4").reshape(-1, width) for m in sample["measures"]],
            sample["quality"].to_numpy(int))


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    return fit(*training_documents(docs, labels))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """`docs` with `score`, 0 to 1: how likely the whole text is of good quality.

    Every row gives one row; null texts count as empty, which is one empty line.
    A column named score is replaced.
    """
    docs = docs.drop("score")
    schema = schema_with(docs, score="double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(batch.column("text")))],
                                             names=[*batch.schema.names, "score"])

    return docs.mapInArrow(run, schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model trained on the labelled ones that aren't held out."""
    docs = read_table(spark, folder, "documents")
    model = train(docs, read_table(spark, folder, "labels"))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", (crc_remainder() == 2).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

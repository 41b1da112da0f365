"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What a line looks like, what its neighbours look like and how often labels change between
lines decide together; forward and backward messages give each line's probability of being good, and a document's
score is their mean weighted by line length. The field is fitted on documents that are labelled as a whole, whose
lines all take the document's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import arrowtext as at

# Labelled documents that the field is fitted on, at most.
TRAINING_DOCS = 4000
GOOD_SCORE = 0.7
_STEPS, _RATE, _DECAY = 250, 0.1, 1e-3

_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
_STOP = np.isin(np.arange(256), np.frombuffer(b".,;:?'\"-()", dtype=np.uint8))
_BAR = np.isin(np.arange(256), np.frombuffer(b"|<>{}[]_=/\\", dtype=np.uint8))
_MARK = np.isin(np.arange(256), np.frombuffer(b"!#$%&*+@^~`", dtype=np.uint8))
_SPACE = ~at.SPACED_WORDS


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line with those of the lines before and after it, the lines' lengths, and each text's bounds."""
    raw, bounds = at.text_bytes(texts)
    breaks = np.flatnonzero(raw == 10)
    docs = len(bounds) - 1
    of_text = np.searchsorted(breaks, bounds) + np.arange(docs + 1)
    starts = np.empty(of_text[-1], dtype=np.int64)
    first = np.zeros(len(starts), dtype=bool)
    first[of_text[:-1]] = True
    starts[first], starts[~first] = bounds[:-1], breaks + 1
    ends = np.append(starts[1:], len(raw)) - np.append(~first[1:], False)
    length = ends - starts

    def share(table: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(table[raw], dtype=np.int64)])
        return (total[ends] - total[starts]) / np.maximum(length, 1)

    word, word_end, _ = at.words(raw, bounds, at.SPACED_WORDS)
    hashes = at.word_hashes(raw, word, word_end)
    again = np.zeros(len(word) + 1, dtype=np.int64)
    again[2:] = np.cumsum(hashes[1:] == hashes[:-1]) if len(word) else 0
    lo, hi = np.searchsorted(word, starts), np.searchsorted(word, ends)
    n_words = hi - lo
    repeated = (again[hi] - again[np.minimum(lo + 1, hi)]) / np.maximum(n_words - 1, 1)
    columns = [share(t) for t in (_UPPER, _DIGIT, _STOP, _BAR, _MARK, _SPACE)]
    columns += [np.minimum(c * 20, 1) for c in (columns[3], columns[4])]
    columns += [repeated, np.log1p(length) / 8, np.minimum(length / np.maximum(n_words, 1) / 20, 3), n_words == 0]
    own = np.stack(columns, axis=1).astype(np.float64)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    last = np.append(first[1:], True)
    before[first], after[last] = 0, 0
    return np.hstack([own, before, after, np.stack([first, last, np.ones(len(own))], axis=1)]), length, of_text


@dataclass
class LineField:
    """Weights of the features for a good line, and the scores of the label pairs bad-bad, bad-good, good-bad, good-good."""

    weights: np.ndarray
    pairs: np.ndarray

    def _pass(self, unary: np.ndarray, order: np.ndarray, active: list[int], step: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Messages along the chains: the log odds that each line gets from the lines on one side of it."""
        message = np.zeros(len(unary))
        at_ = order.copy()
        for n in active[1:]:
            odds = unary[at_[:n]] + message[at_[:n]]
            at_[:n] += step[:n]
            message[at_[:n]] = np.logaddexp(pairs[1], odds + pairs[3]) - np.logaddexp(pairs[0], odds + pairs[2])
        return message

    def messages(self, unary: np.ndarray, of_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward log odds of every line; chains advance side by side, the longest first."""
        counts = np.diff(of_text)
        longest = np.argsort(-counts, kind="stable")
        active = np.searchsorted(-counts[longest], -np.arange(counts.max(initial=0))).tolist()
        ones = np.ones(len(counts), dtype=np.int64)
        forward = self._pass(unary, of_text[:-1][longest], active, ones, self.pairs)
        return forward, self._pass(unary, of_text[1:][longest] - 1, active, -ones, self.pairs[[0, 2, 1, 3]])

    def score(self, texts: pa.Array) -> np.ndarray:
        """Mean probability of a good line for each text, weighted by length."""
        features, length, of_text = line_features(texts)
        unary = features @ self.weights
        forward, backward = self.messages(unary, of_text)
        good = 1 / (1 + np.exp(-np.clip(unary + forward + backward, -30, 30)))
        return np.add.reduceat(good * (length + 1), of_text[:-1]) / np.add.reduceat(length + 1, of_text[:-1])


def fit(texts: pa.Array, good: np.ndarray) -> LineField:
    """Fit the field by gradient ascent on the likelihood of the labels, each document counting alike."""
    features, _, of_text = line_features(texts)
    counts = np.diff(of_text)
    label, weight = np.repeat(good.astype(float), counts), np.repeat(1 / counts, counts) / len(counts)
    link = np.flatnonzero(np.repeat(np.arange(len(counts)), counts)[1:] == np.repeat(np.arange(len(counts)), counts)[:-1])
    seen = np.array([np.sum(weight[link] * (1 - label[link])), 0, 0, np.sum(weight[link] * label[link])])
    values = np.zeros(features.shape[1] + 4)
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, _STEPS + 1):
        field = LineField(values[:-4], values[-4:])
        unary = features @ field.weights
        forward, backward = field.messages(unary, of_text)
        good_line = 1 / (1 + np.exp(-np.clip(unary + forward + backward, -30, 30)))
        left, right = (unary + forward)[link], (unary + backward)[link + 1]
        joint = np.stack([np.zeros(len(link)), right, left, left + right]) + field.pairs[:, None]
        joint = np.exp(joint - joint.max(axis=0))
        expected = (joint / joint.sum(axis=0)) @ weight[link]
        slope = np.concatenate([features.T @ (weight * (label - good_line)), seen - expected]) - _DECAY * values
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        values = values + _RATE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return LineField(values[:-4], values[-4:])


def fit_on_sample(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = TRAINING_DOCS) -> LineField:
    """Fit on at most ``most`` documents labelled 0 or 1, chosen by a hash of their ids.

    Labels that are null, or of documents without text, are left out. With no labels at all every line is as likely
    good as bad.
    """
    chosen = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("_good"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")
    table = rows.select("text", "_good", "doc_id").toArrow().sort_by("doc_id").combine_chunks()
    if table.num_rows == 0:
        return LineField(np.zeros(39), np.zeros(4))
    return fit(table.column("text").combine_chunks(), table.column("_good").to_numpy())


def score_documents(docs: DataFrame, field: LineField) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, of every row; a null text is scored as an empty line."""
    carried = docs.sparkSession.sparkContext.broadcast(field)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in at.pieces(batches, "text"):
            scores = carried.value.score(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(score, "doc_id bigint, score double")


def keep_good(docs: DataFrame, field: LineField, least: float = GOOD_SCORE) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with all their columns; one pass, without a shuffle."""
    carried = docs.sparkSession.sparkContext.broadcast(field)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in at.pieces(batches, "text"):
            yield batch.filter(pa.array(carried.value.score(batch.column("text")) >= least))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id) -> object:
    """Whether a document is kept from training: a quarter of all, by the checksum of the id's digits."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score all ``documents`` with a field fitted on ``labels`` outside the held-out quarter."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scores = score_documents(docs, fit_on_sample(docs, labels.where(~held_out("doc_id"))))
    predicted = (F.col("score") >= GOOD_SCORE).cast("int")
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", predicted.alias("predicted"))

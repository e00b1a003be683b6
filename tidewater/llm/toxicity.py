"""Toxicity scores from a linear model on character n-grams, scaled by naive Bayes ratios."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.sides import join_small
from tidewater.llm.words import LOWER, slices, span_hashes, text_bytes

#: Lengths of the n-grams, in bytes, and bits of the number that each is hashed to.
LENGTHS, BITS = (4, 6), 20
#: The sample of labelled documents that the model is fitted on: documents and their distinct n-grams at most.
MOST_DOCUMENTS, MOST_NGRAMS = 8000, 50_000_000
#: N-grams of the sample that are looked at together while fitting.
BLOCK = 1 << 20


def _distinct(x: np.ndarray) -> np.ndarray:
    """Sorted distinct numbers; for mostly distinct ones this is faster than hashing them."""
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])[: len(x)]]


def features(texts: pa.Array, chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text as pairs of (text, feature), in order; of the chosen ones only, if given."""
    data, bounds = text_bytes(texts)
    pairs = [np.zeros(0, np.int64)]
    for at, to in slices(data, bounds):
        part = data[at:to]
        text = np.searchsorted(bounds, np.arange(at, to, dtype=np.int64), "right") - 1 if to - at < 64 else None
        if text is None:
            inner = bounds[np.searchsorted(bounds, at, "right") : np.searchsorted(bounds, to, "left")] - at
            text = np.searchsorted(bounds, at, "right") - 1 + np.cumsum(np.bincount(inner, minlength=to - at))
        for length in LENGTHS:
            starts = np.flatnonzero(text[: max(0, to - at - length + 1)] == text[length - 1 :])
            feature = (span_hashes(part, starts, starts + length, LOWER) >> np.uint64(64 - BITS)).astype(np.int64)
            if chosen is not None:
                hit = chosen[feature]
                starts, feature = starts[hit], feature[hit]
            pairs.append(_distinct(text[starts] << BITS | feature))
    pairs = _distinct(np.concatenate(pairs))
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


@dataclass
class Model:
    """``weights`` by feature (0 for those not used) and the score of a text without any."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        text, feature = features(texts, self.weights != 0)
        total = np.bincount(text, self.weights[feature], len(texts)) if len(text) else np.zeros(len(texts))
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -500, 500)))


def evidence(clean: np.ndarray, toxic: np.ndarray, clean_docs: int, toxic_docs: int) -> np.ndarray:
    """How much more often n-grams occur in toxic documents, as a log ratio that fades where it may be chance."""
    share = (toxic_docs + 1) / (clean_docs + toxic_docs + 2)
    n = clean + toxic
    ratio = np.log((toxic + share) / share) - np.log((clean + 1 - share) / (1 - share))
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = 2 * (np.where(toxic > 0, toxic * np.log(toxic / (n * share)), 0) + np.where(clean > 0, clean * np.log(clean / (n * (1 - share))), 0))
    return ratio * np.clip(surprise / 9, 0, 1)


def _minimum(slope: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray, steps: int = 25, memory: int = 6) -> np.ndarray:
    """Where a smooth function is least, by L-BFGS; ``slope`` gives its value and gradient."""
    past: list[tuple[np.ndarray, np.ndarray]] = []
    value, gradient = slope(x)
    for _ in range(steps):
        way, shares = gradient.copy(), []
        for moved, turned in reversed(past):
            shares.append(moved @ way / (moved @ turned))
            way -= shares[-1] * turned
        way *= past[-1][0] @ past[-1][1] / (past[-1][1] @ past[-1][1]) if past else 1 / max(1.0, np.linalg.norm(gradient))
        for (moved, turned), share in zip(past, reversed(shares), strict=True):
            way += moved * (share - turned @ way / (moved @ turned))
        length = 1.0
        new_value, new_gradient = slope(x - way)
        while new_value > value - 1e-4 * length * (gradient @ way) and length > 1e-3:
            length /= 4
            new_value, new_gradient = slope(x - length * way)
        if new_value >= value:
            break
        settled = value - new_value < 1e-4 * value
        past = [*past, (-length * way, new_gradient - gradient)][-memory:]
        if past[-1][0] @ past[-1][1] <= 1e-12:
            past.pop()
        x, value, gradient = x - length * way, new_value, new_gradient
        if settled:
            break
    return x


def fit_weights(documents: tuple[list[np.ndarray], list[np.ndarray]], penalty: float = 1e-3) -> Model:
    """Logistic regression with a weight for every n-gram, from the n-grams of each clean and each toxic document.

    An n-gram's value is its evidence. In a document of the sample, it is the evidence that all other documents
    give: its own label would give itself away by n-grams that occur nowhere else.
    """
    size = 1 << BITS
    total = sum(map(len, documents))
    if not total:
        return Model(np.zeros(size), float(np.log(0.5)))
    counts = [np.zeros(size, np.int64), np.zeros(size, np.int64)]
    blocks = []
    for label, texts in enumerate(documents):
        lengths = np.array([len(x) for x in texts], np.int64)
        parts = np.cumsum(lengths) // BLOCK
        for part in np.unique(parts):
            own = np.flatnonzero(parts == part)
            feature = np.concatenate([texts[i] for i in own])
            counts[label] += np.bincount(feature, minlength=size)
            blocks.append((label, lengths[own], feature))
        texts.clear()
    clean, toxic = counts
    docs = [sum(len(lengths) for label, lengths, _ in blocks if label == x) for x in (0, 1)]
    worth = [evidence(np.maximum(clean - 1, 0), toxic, *docs), evidence(clean, np.maximum(toxic - 1, 0), *docs)]

    def slope(x: np.ndarray) -> tuple[float, np.ndarray]:
        weights = x[:-1]
        loss, gradient = penalty / 2 * (weights @ weights), np.append(penalty * weights, 0.0)
        used = [weights * w for w in worth]
        pull = [np.zeros(size), np.zeros(size)]
        for label, lengths, feature in blocks:
            text = np.repeat(np.arange(len(lengths)), lengths)
            z = np.bincount(text, used[label][feature], len(lengths)) + x[-1]
            error = 1 / (1 + np.exp(-np.clip(z, -500, 500))) - label
            loss += float((np.logaddexp(0, z) - label * z).sum()) / total
            pull[label] += np.bincount(feature, error[text], size)
            gradient[-1] += error.sum() / total
        gradient[:-1] += (pull[0] * worth[0] + pull[1] * worth[1]) / total
        return loss, gradient

    best = _minimum(slope, np.zeros(size + 1))
    return Model(best[:-1] * evidence(clean, toxic, *docs), float(best[-1]))


def fit(docs: DataFrame, labels: DataFrame, most_documents: int = MOST_DOCUMENTS) -> Model:
    """Fit the model to documents whose ``label`` (0 or 1) is known.

    If there are more than ``most_documents`` labels, those with the least hashes of the id are used;
    null ids or labels are not. Documents that would take the sample beyond ``MOST_NGRAMS`` are left out of it,
    so one task can hold it. Repeated rows count as often as they occur. Without any toxic document every score
    is near 0, and without any labels no text scores 0.5.
    """
    known = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("label").cast("int"))
    known = known.orderBy(F.xxhash64("doc_id"), "label").limit(most_documents)
    rows = join_small(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), known, "doc_id")

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                some = batch.slice(start, 500)
                text, feature = features(some.column(2))
                ends = pa.array(np.searchsorted(text, np.arange(some.num_rows + 1)), pa.int32())
                found = pa.ListArray.from_arrays(ends, pa.array(feature, pa.int32()))
                yield pa.RecordBatch.from_arrays([some.column(0), some.column(1), found], ["place", "label", "features"])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents: tuple[list[np.ndarray], list[np.ndarray]] = ([], [])
        held = 0
        for batch in batches:
            found = batch.column(2)
            data, ends = found.values.to_numpy(), found.offsets.to_numpy()
            for label, start, end in zip(batch.column(1).to_pylist(), ends[:-1], ends[1:], strict=True):
                if held + end - start <= MOST_NGRAMS:
                    documents[int(label > 0)].append(data[start:end].copy())
                    held += int(end - start)
        model = fit_weights(documents)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.astype(np.float32).tobytes()]), pa.array([model.bias])], ["weights", "bias"])

    sample = rows.select(F.xxhash64("doc_id").alias("place"), "label", "text").mapInArrow(listed, "place long, label int, features array<int>")
    found = sample.repartition(1).sortWithinPartitions("place").mapInArrow(fitted, "weights binary, bias double").first()
    if found is None:
        return fit_weights(([], []))
    return Model(np.frombuffer(found["weights"], np.float32), found["bias"])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` (0 to 1) of every row; null and empty texts get the score of a text without features."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 250):
                some = batch.slice(start, 250)
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(shared.value.score(some.column(1)))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")

"""Score documents for quality with a linear-chain conditional random field over lines.

Every line gets a label, good or bad, from its own features, those of the lines
before and after it, and the labels next to it.  Forward-backward gives each
line's probability of being good; their mean, weighted by line length, is mapped
to the probability that the document is good.

In training all lines carry their document's label.  The model is fitted in one
process on a sample of at most ``SAMPLE`` labelled documents, whose features (not
texts) are collected, of at most ``SAMPLE_LINES`` neighbouring lines each; scoring runs
over all lines of all documents on the executors.  Long texts are described a slice at
a time, and their chains are cut into segments that are handled side by side.

Blank lines are skipped; a NULL text or one without words counts as one empty line.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from rentlens.llm.sampling import labelled_sample
from rentlens.llm.tables import slices_by_size

SAMPLE = 5000
SAMPLE_LINES = 500
LONG_CHAIN = 10_000
_SLICE_CHARS = 1 << 21
_LINES_BYTES = 1 << 20
_UPPER = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()
_STOPS = b".,;:'\""
_SIGNS = bytes(set(string.punctuation.encode()) - set(_STOPS))
_PROSE = bytes(range(97, 123)) + bytes(range(128, 256)) + b" " + _STOPS


def _line_features(line: bytes) -> tuple[float, ...]:
    n = max(1, len(line))
    words = line.split()
    count = max(1, len(words))
    share = lambda chars: 1 - len(line.translate(None, chars)) / n if line else 0.0
    signs = share(_SIGNS)
    distinct = len(set(words)) / count
    return (
        1.0,
        share(_UPPER),
        share(_DIGITS),
        signs,
        min(1.0, 20 * signs),
        share(_PROSE),
        distinct,
        sum(map(eq, words, words[1:])) / count,
        min(1.0, 2 * distinct) if count > 8 else 1.0,
        min(1.0, n / count / 20),
        min(1.0, count / 40),
        float(line.rstrip()[-1:] in (b".", b"!", b"?")),
    )


FEATURES = len(_line_features(b""))


def _line_slices(text: str | None) -> Iterator[list[bytes]]:
    """The lines of a text that are not blank, about a megabyte at a time; an empty line if there are none."""
    data, start, found = (text or "").encode(), 0, False
    while start < len(data):
        end = data.find(b"\n", start + _LINES_BYTES)
        end = len(data) if end < 0 else end
        lines = [x for x in data[start:end].split(b"\n") if x.strip()]
        if lines:
            found = True
            yield lines
        start = end + 1
    if not found:
        yield [b""]


def describe(text: str | None, most: int = SAMPLE_LINES) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line, those of its neighbours beside them, and the line lengths.

    Of a text with more than ``most`` lines, as many from its middle.
    """
    lines = [x for part in _line_slices(text) for x in part]
    lines = lines[max(0, (len(lines) - most) // 2) :][:most]
    own = np.array([_line_features(x) for x in lines])
    around = np.zeros((len(own), 3 * FEATURES))
    around[:, :FEATURES] = own
    around[1:, FEATURES : 2 * FEATURES] = own[:-1]
    around[:-1, 2 * FEATURES :] = own[1:]
    return around, np.array([max(1, len(x)) for x in lines], dtype=float)


class Chains:
    """Documents as chains of lines, laid out so that one step handles a line of each."""

    def __init__(self, counts: np.ndarray):
        begin = np.concatenate(([0], np.cumsum(counts)[:-1]))
        order = np.argsort(-counts, kind="stable")
        active = len(counts) - np.searchsorted(np.sort(counts), np.arange(counts.max()), side="right")
        self.steps = [begin[order[:n]] + t for t, n in enumerate(active)]

    def marginals(self, scores: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of being good, and the expected counts of label pairs.

        ``scores`` are the lines' log-odds of good; ``links[a, b]`` scores label b after a.
        """
        emit = np.stack((np.ones_like(scores), np.exp(np.clip(scores, -30, 30))), axis=1)
        emit /= emit.sum(axis=1, keepdims=True)
        move = np.exp(links)
        ahead, behind = np.empty_like(emit), np.ones_like(emit)
        before = None
        for rows in self.steps:
            part = emit[rows] if before is None else emit[rows] * (ahead[before[: len(rows)]] @ move)
            ahead[rows] = part / part.sum(axis=1, keepdims=True)
            before = rows
        pairs = np.zeros((2, 2))
        for rows, after in zip(self.steps[-2::-1], self.steps[:0:-1]):
            rows = rows[: len(after)]
            later = emit[after] * behind[after]
            part = later @ move.T
            joint = ahead[rows][:, :, None] * move * later[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            behind[rows] = part / part.sum(axis=1, keepdims=True)
        both = ahead * behind
        return both[:, 1] / both.sum(axis=1), pairs


def long_chain(scores: np.ndarray, links: np.ndarray) -> np.ndarray:
    """The same probabilities as :meth:`Chains.marginals`, for a single long chain.

    The chain is cut into segments.  One pass over all segments at once gives what each
    does to the probabilities that reach it, from which follow those at its ends; a
    second pass fills in the lines between.
    """
    length = math.isqrt(len(scores)) + 1
    segments = -(-len(scores) // length)
    good = np.full(segments * length, np.nan)
    good[: len(scores)] = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
    good, move = good.reshape(segments, length), np.exp(links)

    def steps(j: int) -> np.ndarray:
        """How line ``j`` of each segment changes the probabilities: by label before and label there."""
        emit = np.stack((1 - good[:, j], good[:, j]), axis=1)[:, None, :]
        out = np.where(np.isnan(emit), np.eye(2), move * emit)
        if j == 0:
            out[0] = emit[0]  # nothing comes before the first line
        return out

    whole = np.tile(np.eye(2), (segments, 1, 1))
    for j in range(length):
        whole = whole @ steps(j)
        whole /= whole.sum(axis=(1, 2), keepdims=True)
    ahead, behind = np.full((segments, 2), 0.5), np.ones((segments, 2))
    for k in range(1, segments):
        ahead[k] = ahead[k - 1] @ whole[k - 1]
        ahead[k] /= ahead[k].sum()
        behind[-k - 1] = whole[-k] @ behind[-k]
        behind[-k - 1] /= behind[-k - 1].sum()
    before = np.empty((segments, length))
    for j in range(length):
        ahead = (ahead[:, None, :] @ steps(j))[:, 0]
        ahead /= ahead.sum(axis=1, keepdims=True)
        before[:, j] = ahead[:, 1]
    for j in range(length - 1, -1, -1):
        behind /= behind.sum(axis=1, keepdims=True)
        yes, no = before[:, j] * behind[:, 1], (1 - before[:, j]) * behind[:, 0]
        before[:, j] = yes / (yes + no)
        behind = (steps(j) @ behind[:, :, None])[:, :, 0]
    return before.ravel()[: len(scores)]


@dataclass
class LineModel:
    weights: np.ndarray
    links: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def line_scores(self, documents: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
        counts = np.array([len(lengths) for _, lengths in documents])
        features = np.concatenate([x for x, _ in documents])
        good, _ = Chains(counts).marginals(features @ self.weights, self.links)
        return np.split(good, np.cumsum(counts)[:-1])

    def line_odds(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Each line's log-odds of being good by its features, and the line lengths."""
        weights, parts, lengths = self.weights.reshape(3, FEATURES).T, [], []
        for lines in _line_slices(text):
            parts.append(np.array([_line_features(x) for x in lines]) @ weights)
            lengths.append(np.array([max(1, len(x)) for x in lines], dtype=float))
        odds, before, after = np.concatenate(parts).T
        odds[1:] += before[:-1]
        odds[:-1] += after[1:]
        return odds, np.concatenate(lengths)

    def judge(self, texts: Iterable[str | None]) -> tuple[np.ndarray, list[np.ndarray]]:
        """The score of each text, and of each of its lines."""
        described = [self.line_odds(t) for t in texts]
        good = [long_chain(odds, self.links) if len(odds) > LONG_CHAIN else None for odds, _ in described]
        short = [i for i, g in enumerate(good) if g is None]
        if short:
            counts = np.array([len(described[i][0]) for i in short])
            found, _ = Chains(counts).marginals(np.concatenate([described[i][0] for i in short]), self.links)
            for i, part in zip(short, np.split(found, np.cumsum(counts)[:-1])):
                good[i] = part
        return self.scores(described, good), good

    def raw(self, documents: list[tuple[np.ndarray, np.ndarray]], good: list[np.ndarray]) -> np.ndarray:
        """Length-weighted log-odds of the documents' lines."""
        means = [np.average(g, weights=n) for g, (_, n) in zip(good, documents)]
        p = np.clip(means, 1e-6, 1 - 1e-6)
        return np.log(p / (1 - p))

    def scores(self, documents: list[tuple[np.ndarray, np.ndarray]], good: list[np.ndarray]) -> np.ndarray:
        raw = self.raw(documents, good)
        return 1 / (1 + np.exp(-(self.slope * raw + self.offset)))


def _ascend(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Adam: gradient ascent with a step size of its own for each weight."""
    x, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for t in range(1, steps + 1):
        g = gradient(x)
        mean = 0.9 * mean + 0.1 * g
        square = 0.99 * square + 0.01 * g * g
        x += rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-9)
    return x


def fit_lines(documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = 100) -> LineModel:
    """Fit the field by maximum likelihood, then the map from its mean to a probability."""
    counts = np.array([len(n) for _, n in documents])
    features = np.concatenate([x for x, _ in documents])
    chains, target = Chains(counts), np.repeat(labels, counts)
    seen = np.zeros((2, 2))
    for label in (0, 1):
        seen[label, label] = (counts[labels == label] - 1).sum()
    size = features.shape[1]

    def gradient(x: np.ndarray) -> np.ndarray:
        good, pairs = chains.marginals(features @ x[:size], x[size:].reshape(2, 2))
        g = np.concatenate((features.T @ (target - good), (seen - pairs).ravel())) / len(target)
        return g - 1e-3 * x

    x = _ascend(gradient, np.zeros(size + 4), steps, 0.1)
    model = LineModel(x[:size], x[size:].reshape(2, 2))
    raw = model.raw(documents, model.line_scores(documents))
    scale = max(1e-6, np.abs(raw).mean())

    def slope_gradient(y: np.ndarray) -> np.ndarray:
        error = labels - 1 / (1 + np.exp(-np.clip(y[0] * raw / scale + y[1], -30, 30)))
        return np.array([(error * raw / scale).mean(), error.mean()]) - 1e-3 * y

    slope, model.offset = _ascend(slope_gradient, np.array([1.0, 0.0]), 300, 0.05)
    model.slope = max(0.0, slope / scale)
    return model


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = SAMPLE) -> LineModel:
    """Fit the model on a sample of the labelled documents; without any, every score is 0.5."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for text, good in zip(frame["text"], frame["label"]):
                lines, lengths = describe(text)
                yield pd.DataFrame({"label": [good], "lines": [lines.astype("<f4").tobytes()], "lengths": [lengths.astype("<f4").tobytes()]})

    found = labelled_sample(docs, labels, label, rows).mapInPandas(run, "label int, lines binary, lengths binary").collect()
    if not found:
        return LineModel(np.zeros(3 * FEATURES), np.zeros((2, 2)))
    found.sort(key=lambda r: (r["label"], bytes(r["lines"])))  # the same sums in every run
    documents = [(np.frombuffer(r["lines"], "<f4").reshape(-1, 3 * FEATURES), np.frombuffer(r["lengths"], "<f4")) for r in found]
    return fit_lines(documents, np.array([r["label"] for r in found], dtype=float))


def score(docs: DataFrame, model: LineModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``score`` (0 to 1) and ``line_scores``."""

    @F.pandas_udf(StructType([StructField("score", DoubleType()), StructField("line_scores", ArrayType(DoubleType()))]))
    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in texts:
            out = []
            for a, b in slices_by_size([len(t or "") for t in part], _SLICE_CHARS):
                scores, good = model.judge(part.iloc[a:b])
                out.append(pd.DataFrame({"score": scores, "line_scores": good}))
            yield pd.concat(out, ignore_index=True) if out else pd.DataFrame({"score": [], "line_scores": []})

    return docs.select(F.col(id_col), judge(F.col(text_col)).alias("judged")).select(id_col, "judged.*")


def drop_rejected(docs: DataFrame, model: LineModel, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The documents whose score is at least ``least``, all columns kept."""

    @F.pandas_udf("double")
    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            bounds = slices_by_size([len(t or "") for t in part], _SLICE_CHARS)
            yield pd.Series([s for a, b in bounds for s in model.judge(part.iloc[a:b])[0]], dtype=float)

    rows = docs.select(F.struct("*").alias("row"), judge(F.col(text_col)).alias("score"))
    return rows.where(F.col("score") >= least).select("row.*")

"""Score documents for toxicity with a support vector machine on a string kernel.

Two strings are similar if they share many character subsequences of length
``LENGTH``; gaps cost a factor ``DECAY`` per character.  So an insult is still
recognised with characters put in, left out or changed.  The kernel is compared
with ``LANDMARKS`` strings from the training data only (Nyström approximation),
which makes the machine linear.  Its weights on the landmarks add up to one weight for
each subsequence, so judging a string takes a look-up for each of its subsequences.

A sentence is as toxic as its worst string: a word, a piece of a very long one, or
a run of single characters written apart; strings
with other signs in them are also judged by their letters alone.  A document is as toxic as its worst
sentence, so the worst string decides.

Only documents are labelled, so training first has to find the toxic strings: the few
that together occur in most toxic documents and at least ``TIMES`` as often there as in
others, which may quote an insult or have a wrong label.  They and the other strings of
harmless documents train a first machine.  For the next one, the worst string of each
toxic document joins the toxic examples, and harmless strings with high scores join
the others.  At most ``SAMPLE`` labelled documents are used, in one process.

A NULL text, or one without words, scores like a text of harmless words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations, groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.sampling import labelled_sample
from rentlens.llm.tables import slices_by_size

SAMPLE = 5000
LANDMARKS = 200
#: Length of the subsequences, the most characters one may span, and the cost of each.
LENGTH, SPAN, DECAY = 3, 7, 0.6
TABLE_BITS = 18
ROUNDS = 4
TIMES = 10
REMEMBERED = 400_000
_PIECE, _STEP = 20, 10
_CHUNK = 4096
_SLICE_CHARS = 1 << 22
_APART = re.compile(r"(?<!\S)(?:\S ){3,}\S(?!\S)")
_MARGIN = ".,;:!?\"'()[]|*%$#&"


def strings(text: str | None) -> set[str]:
    """The distinct strings of a text that are judged one by one."""
    low = (text or "").lower()
    found = {w.strip(_MARGIN) for w in set(low.split())}
    found.update([m[0].replace(" ", "") for m in _APART.finditer(low)])
    found.update(["".join(filter(str.isalpha, w)) for w in found if not w.isalpha()])
    for word in [w for w in found if len(w) > _PIECE]:
        found.remove(word)
        found.update(word[i : i + _PIECE] for i in range(0, len(word) - _STEP, _STEP))
    found.discard("")
    return found


@lru_cache(maxsize=64)
def _places(width: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of all subsequences in a string of this width, and their normalised weights."""
    found = [
        (i, *rest) for i in range(width) for rest in combinations(range(i + 1, min(width, i + SPAN)), LENGTH - 1)
    ]
    places = np.array(found).reshape(-1, LENGTH)
    weights = DECAY ** (places[:, -1] - places[:, 0] + 1.0)
    return places, weights / max(1e-9, np.sqrt((weights**2).sum()))


def _features(words: list[str]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """For words of equal length: their positions, the subsequences as table places, the weights."""
    marked = [f"^{w}$" for w in words]
    order = sorted(range(len(words)), key=lambda i: len(marked[i]))
    for width, group in groupby(order, key=lambda i: len(marked[i])):
        group = list(group)
        places, weights = _places(width)
        for i in range(0, len(group), _CHUNK):
            part = group[i : i + _CHUNK]
            text = "".join(marked[k] for k in part).encode("utf-32-le", "surrogatepass")
            codes = np.frombuffer(text, "<u4").reshape(-1, width)
            keys = np.zeros((len(part), len(places)), np.uint32)
            for column in range(LENGTH):
                keys = (keys + codes[:, places[:, column]]) * np.uint32(0x9E3779B1)
            yield part, keys >> np.uint32(32 - TABLE_BITS), weights


def _table(words: list[str], amounts: np.ndarray) -> np.ndarray:
    """The sum of the words' feature vectors, each times its amount."""
    table = np.zeros(1 << TABLE_BITS)
    for part, keys, weights in _features(words):
        np.add.at(table, keys, amounts[part][:, None] * weights)
    return table


def _apply(table: np.ndarray, words: list[str]) -> np.ndarray:
    """The inner product of each word's feature vector with a table."""
    out = np.zeros(len(words))
    for part, keys, weights in _features(words):
        out[part] = table[keys] @ weights
    return out


def similarities(landmarks: list[str], words: list[str]) -> np.ndarray:
    """Kernel values, one row for each word and one column for each landmark."""
    features = list(_features(words))
    out = np.zeros((len(words), len(landmarks)))
    for column, landmark in enumerate(landmarks):
        table = _table([landmark], np.ones(1))
        for part, keys, weights in features:
            out[part, column] = table[keys] @ weights
    return out


@dataclass
class InsultModel:
    """The machine's weights on landmarks, summed up in one table over subsequences."""

    table: np.ndarray | None = None
    offset: float = -1.0
    slope: float = 1.0
    shift: float = -2.0

    def judge(self, words: list[str]) -> np.ndarray:
        """Signed distance of each string from the machine's boundary."""
        return np.full(len(words), self.offset) + (_apply(self.table, words) if self.table is not None else 0)

    def probability(self, worst: np.ndarray) -> np.ndarray:
        """The probability that a document is toxic, given its worst string's distance."""
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.shift, -30, 30)))


def _train(features: np.ndarray, labels: np.ndarray, steps: int = 400) -> tuple[np.ndarray, float]:
    """A linear support vector machine with equal weight for both classes."""
    signs = np.where(labels, 1.0, -1.0)
    share = np.where(labels, 0.5 / max(1, labels.sum()), 0.5 / max(1, (~labels).sum()))
    x = np.zeros(features.shape[1] + 1)
    design = np.hstack((features, np.ones((len(features), 1))))
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for t in range(1, steps + 1):
        slack = np.maximum(0, 1 - signs * (design @ x))
        g = -2 * design.T @ (share * signs * slack) + 1e-5 * np.append(x[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x -= 0.3 * (1 - t / steps) * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-9)
    return x[:-1], float(x[-1])


def _calibrate(worst: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the labels, by Newton's method."""
    x, design = np.zeros(2), np.stack((worst, np.ones_like(worst)), axis=1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(design @ x, -30, 30)))
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.05 * np.eye(2)
        x += np.clip(np.linalg.solve(curve, design.T @ (labels - p) - 0.05 * x), -3, 3)
    return float(x[0]), float(x[1])


def _harmless(documents: list[set[str]], labels: np.ndarray) -> set[str]:
    """The strings of harmless documents, without those that are far more frequent in toxic ones."""
    toxic, other = (Counter(w for d, t in zip(documents, labels) if t == kind for w in d) for kind in (True, False))
    share = TIMES * (labels.sum() + 1) / ((~labels).sum() + 1)
    return {w for w, n in other.items() if toxic[w] < share * (n + 4)}


def _telling(documents: list[set[str]], harmless: set[str]) -> list[str]:
    """Few strings that cover the toxic documents and are not harmless, most frequent first."""
    left = [{w for w in d if len(w) >= LENGTH and w not in harmless} for d in documents]
    often = Counter(w for d in left for w in d)
    chosen = []
    counts = Counter(often)
    while counts:
        word = max(counts, key=lambda w: (counts[w], often[w], w))
        if counts[word] < 3:
            break
        chosen.append(word)
        for d in left:
            if word in d:
                counts.subtract(d)
                d.clear()
        counts = +counts
    return chosen


def fit_strings(documents: list[set[str]], labels: np.ndarray) -> InsultModel:
    """Fit the machine on documents given by their strings and labels."""
    good = _harmless(documents, labels)
    toxic_documents = [sorted(d) for d, toxic in zip(documents, labels) if toxic and d]
    telling = _telling([set(d) for d in toxic_documents], good)
    if not telling or not good:
        return InsultModel()
    harmless = sorted(good)
    random = np.random.default_rng(0)
    negative = sorted(random.choice(harmless, min(len(harmless), 4000), replace=False).tolist())
    hard = negative
    for _ in range(ROUNDS):
        landmarks = telling[: LANDMARKS // 2] + hard[: LANDMARKS // 2]
        words = telling + negative
        values, vectors = np.linalg.eigh(similarities(landmarks, landmarks))
        # Nystroem: the landmarks' own kernel, inverted and rooted, makes the features orthogonal.
        root = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
        weights, offset = _train(similarities(landmarks, words) @ root, np.arange(len(words)) < len(telling))
        model = InsultModel(_table(landmarks, root @ weights), offset)
        witnesses = Counter(d[int(np.argmax(model.judge(d)))] for d in toxic_documents)
        telling += [w for w, _ in witnesses.most_common() if w not in good and w not in telling]
        ranked = np.argsort(-model.judge(harmless), kind="stable")[:2000]
        hard = [harmless[i] for i in ranked]
        negative = sorted({*negative, *hard})
    worst = np.array([model.judge(sorted(d)).max() if d else model.offset for d in documents])
    model.slope, model.shift = _calibrate(worst, labels.astype(float))
    return model


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = SAMPLE) -> InsultModel:
    """Fit the model on a sample of the labelled documents; their distinct strings are collected."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for text, toxic in zip(frame["text"], frame["label"]):
                yield pd.DataFrame({"label": [toxic], "strings": [" ".join(sorted(strings(text)))]})

    found = labelled_sample(docs, labels, label, rows).mapInPandas(run, "label int, strings string").collect()
    return fit_strings([set(r["strings"].split()) for r in found], np.array([r["label"] == 1 for r in found], dtype=bool))


def score(docs: DataFrame, model: InsultModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``score`` (0 to 1) and ``worst``, the string that decides."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, float] = {}
        for frame in frames:
            for a, b in slices_by_size([len(t or "") for t in frame["text"]], _SLICE_CHARS):
                part = frame.iloc[a:b]
                found = [strings(t) for t in part["text"]]
                if len(known) > REMEMBERED:
                    known.clear()
                new = sorted(set().union(*found) - known.keys())
                known.update(zip(new, model.judge(new).tolist()))
                worst = [max(d, key=lambda w: (known[w], w), default=None) for d in found]
                distance = np.array([known[w] if w else model.offset for w in worst], dtype=float)
                yield pd.DataFrame({"id": part["id"], "score": model.probability(distance), "worst": worst})

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInPandas(run, f"id {kind}, score double, worst string").withColumnRenamed("id", id_col)

"""Find e-mail addresses, IP addresses, card numbers and phone numbers in documents.

Patterns find the well-formed ones (base spans).  A skip-chain conditional random
field then adds mentions that the patterns miss, such as a phone number repeated
without its country code.  Its nodes are the words with a digit or an at sign; a number
written in groups of digits is one node.  Neighbouring nodes are linked.  Nodes of a
document that are equal but for punctuation, or end in the same seven digits, are all
linked to one more node that stands for their name.  Loopy message passing spreads
what is known over these links until it settles, so that equal words get equal labels.

Base spans are given to the field as known, and it never removes one.  It is fitted by
pseudo-likelihood on the patterns' own findings in ``SAMPLE`` documents, in one process.

Offsets count characters of the text, ends exclusive.  A NULL text counts as empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.tables import slices_by_size, stored

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
SAMPLE = 6000
CERTAIN = 0.9
#: Weight for equal labels on equal words before any training; repeats may be rare in a sample.
ALIKE = 8.0
_SLICE_CHARS = 1 << 21

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGN = re.compile(r"[0-9@]")
_WORD = re.compile(r"\S+")
_MARGIN = ".,;:!?()[]\"'"
_GROUP = re.compile(r"\+?[(]?[0-9][0-9()./-]*\Z")
_STOP = tuple(".,;:!?")
#: The most digits of a number in groups, and rounds of messages; they settle long before.
_MOST_DIGITS, _MOST_ROUNDS = 19, 1000

Span = tuple[int, int, int]  # kind, start, end


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each at sign with the longest name before it and domain after it, from left to right."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            end = domain.end()
        at = text.find("@", max(at + 1, end))


def _digits(text: str) -> str:
    return "".join([c for c in text if "0" <= c <= "9"])


def _luhn(digits: str) -> bool:
    doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))]
    return sum(doubled) % 10 == 0


def pattern_spans(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """Base spans by kind and place, and matches of a pattern that failed its check."""
    found, failed = [(0, a, b) for a, b in _emails(text)], []
    if not _SIGN.search(text):
        return found, failed
    checks = (
        (_IP, lambda t: all(len(n) < 4 and int(n or 0) < 256 for n in (part.lstrip("0") for part in t.split(".")))),
        (_CARD, lambda t: 16 <= len(d := _digits(t)) <= 19 and _luhn(d)),
        (_PHONE, lambda t: 8 <= len(_digits(t)) <= 15),
    )
    for kind, (pattern, passes) in enumerate(checks, 1):
        for m in pattern.finditer(text):
            if passes(m[0]):
                found.append((kind, m.start(), m.end()))
            elif m.end() - m.start() > 6:
                failed.append((m.start(), m.end()))
    return found, failed


def _joined_groups(text: str) -> Iterator[tuple[int, int]]:
    """Places of the words with a digit or an at sign; neighbouring groups of digits are joined."""
    start = end = size = 0
    for m in _WORD.finditer(text):
        if not _SIGN.search(m[0]):
            continue
        group = len(_digits(m[0])) if _GROUP.match(m[0].rstrip(_MARGIN)) else 0
        apart = m.start() != end + 1 or text[end - 1] in _STOP or m[0][0] == "+" or min(size, group) >= 7
        if size and group and not apart and size + group <= _MOST_DIGITS:
            end, size = m.end(), size + group
            continue
        if end:
            yield start, end
        start, end, size = *m.span(), group
    if end:
        yield start, end


@dataclass
class Words:
    """The field's nodes: places, features, known labels, and links as pairs of node numbers.

    Nodes that stand for a name come last and have no place and no features.
    """

    spans: list[tuple[int, int]] = field(default_factory=list)
    features: list[tuple[float, ...]] = field(default_factory=list)
    known: list[int] = field(default_factory=list)
    near: list[tuple[int, int]] = field(default_factory=list)
    alike: list[tuple[int, int]] = field(default_factory=list)

    def add(self, text: str, base: list[Span], failed: list[tuple[int, int]]) -> None:
        mentions: dict[str, list[int]] = {}
        before = -2
        by_place = sorted((a, b, k) for k, a, b in base) + [(len(text) + 1, 0, OTHER)]
        bad = sorted(failed) + [(len(text) + 1, 0)]
        i = j = 0
        for start, end in _joined_groups(text):
            while by_place[i][1] <= start and i < len(by_place) - 1:
                i += 1
            while bad[j][1] <= start and j < len(bad) - 1:
                j += 1
            whole = text[start:end]
            word = whole.strip(_MARGIN)
            digits = _digits(word)
            node, n = len(self.known), len(digits)
            left = start + len(whole) - len(whole.lstrip(_MARGIN))
            self.spans.append((left, left + len(word)))
            self.known.append(by_place[i][2] if by_place[i][0] < end else OTHER)
            self.features.append(
                (1.0, n < 4, 4 <= n < 8, 8 <= n < 16, n >= 16, "@" in word, word.count(".") == 3, "+" in word[:1], "-" in word,
                 "=" in word, any(map(str.isalpha, word)), bad[j][0] < end)
            )
            if start <= before + 1:
                self.near.append((node - 1, node))
            before = end
            name = digits[-7:] if n >= 7 else "".join(filter(str.isalnum, word.lower())) if len(word) >= 6 else ""
            if name:
                mentions.setdefault(name, []).append(node)
        for nodes in mentions.values():
            if len(nodes) > 1:
                self.alike += [(node, len(self.known)) for node in nodes]
                self.known.append(min(self.known[node] for node in nodes))
                self.features.append((0.0,) * len(self.features[0]))


@dataclass
class FieldModel:
    node: np.ndarray
    near: np.ndarray
    alike: np.ndarray

    def beliefs(self, words: Words) -> np.ndarray:
        """Probabilities of the labels of each node, by loopy belief propagation."""
        known = np.array(words.known)
        own = np.array(words.features, dtype=float) @ self.node
        own = np.where((known < OTHER)[:, None], np.where(np.arange(OTHER + 1) == known[:, None], 0.0, -30.0), own)
        links = np.array(words.near + words.alike, dtype=int).reshape(-1, 2)
        weights = np.concatenate((np.repeat(self.near[None], len(words.near), 0), np.repeat(self.alike[None], len(words.alike), 0)))
        source, target = np.concatenate((links[:, 0], links[:, 1])), np.concatenate((links[:, 1], links[:, 0]))
        weights = np.concatenate((weights, weights.transpose(0, 2, 1)))
        back = np.roll(np.arange(len(source)), len(links))
        messages = np.zeros((len(source), OTHER + 1))
        for _ in range(_MOST_ROUNDS if len(links) else 0):
            total = own.copy()
            np.add.at(total, target, messages)
            sent = (total[source] - messages[back])[:, :, None] + weights
            top = sent.max(axis=1)
            new = top + np.log(np.exp(sent - top[:, None]).sum(axis=1))
            change = new - new.max(axis=1, keepdims=True) - messages
            messages += 0.5 * change
            if np.abs(change).max() < 1e-3:
                break
        np.add.at(own, target, messages)
        p = np.exp(own - own.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)


def fit_field(words: Words, steps: int = 300) -> FieldModel:
    """Fit by pseudo-likelihood: each label from its node's features and its neighbours' labels.

    A mention that the patterns missed, of a number they know elsewhere, teaches nothing.
    """
    labels, features = np.array(words.known, dtype=int), np.array(words.features, dtype=float)
    missed = {a for a, b in words.alike if labels[a] == OTHER != labels[b]}
    taught = np.array([i not in missed for i in range(len(labels))], dtype=float)[:, None]
    near, alike = ([link for link in links if missed.isdisjoint(link)] for links in (words.near, words.alike))
    one = np.eye(OTHER + 1)
    blocks = [features] if len(labels) else [np.zeros((0, 12))]
    for links, turned in ((near, False), (near, True), (alike, False), (alike, True)):
        a, b = np.array(links, dtype=int).reshape(-1, 2).T[:: -1 if turned else 1]
        around = np.zeros((len(labels), OTHER + 1))
        np.add.at(around, b, one[labels[a]])
        blocks.append(around)
    design = np.hstack(blocks)
    prior = np.zeros((design.shape[1], OTHER + 1))
    prior[-2 * (OTHER + 1) :] = np.tile(ALIKE * one, (2, 1))
    x = prior.copy()
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for t in range(1, steps + 1):
        z = design @ x
        p = np.exp(z - z.max(axis=1, keepdims=True))
        g = design.T @ (taught * (one[labels] - p / p.sum(axis=1, keepdims=True))) / max(1, len(labels)) - 1e-4 * (x - prior)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x += 0.1 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-9)
    n, k = design.shape[1] - 4 * (OTHER + 1), OTHER + 1
    ahead, behind, alike, alike_back = (x[n + i * k : n + (i + 1) * k] for i in range(4))
    return FieldModel(x[:n], (ahead + behind.T) / 2, (alike + alike_back + alike.T + alike_back.T) / 4)


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows: int = SAMPLE) -> FieldModel:
    """Fit the field on the documents with the smallest id hashes; nodes are collected, not texts."""
    chosen = stored(docs.select(F.col(id_col).alias("id")).distinct().orderBy(F.xxhash64("id"), "id").limit(rows), "sampled-ids")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i, text in zip(frame["key"], frame["text"]):
                words = Words()
                words.add(text, *pattern_spans(text))
                if words.known:
                    yield pd.DataFrame({"key": [i], "features": [np.array(words.features, "<f4").tobytes()], "known": [words.known],
                                        "near": [[x for link in words.near for x in link]], "alike": [[x for link in words.alike for x in link]]})

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).join(F.broadcast(chosen), "id")
    found = texts.select(F.xxhash64("id", "text").alias("key"), "text").mapInPandas(
        run, "key long, features binary, known array<long>, near array<long>, alike array<long>"
    )
    merged = Words()
    for row in sorted(found.collect(), key=lambda r: r["key"]):
        first = len(merged.known)
        merged.known += row["known"]
        merged.features += np.frombuffer(row["features"], "<f4").reshape(len(row["known"]), -1).tolist()
        for name in ("near", "alike"):
            flat = [first + x for x in row[name]]
            getattr(merged, name).extend(zip(flat[::2], flat[1::2]))
    return fit_field(merged)


def added_spans(words: Words, model: FieldModel) -> list[Span]:
    """Spans of the nodes that the field is certain of and no pattern found; neighbours are joined."""
    if not words.known:
        return []
    beliefs = model.beliefs(words)
    out: list[Span] = []
    joined = {b for _, b in words.near}
    before = None
    for i, (known, p) in enumerate(zip(words.known[: len(words.spans)], beliefs)):
        kind = int(p.argmax())
        new = known == OTHER and kind != OTHER and p[kind] >= CERTAIN
        if new and before == (i - 1, kind) and i in joined:
            out[-1] = (kind, out[-1][1], words.spans[i][1])
        elif new:
            out.append((kind, *words.spans[i]))
        before = (i, kind) if new else None
    return out


def _named(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def find_personal_data(docs: DataFrame, model: FieldModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: base spans per kind, ``base`` and ``spans`` as ``kind:start:end`` lists."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for a, b in slices_by_size([len(t or "") for t in frame["text"]], _SLICE_CHARS):
                rows = []
                for i, text in zip(frame["id"].iloc[a:b], frame["text"].iloc[a:b]):
                    base, failed = pattern_spans(text or "")
                    words = Words()
                    if base or failed or _SIGN.search(text or ""):
                        words.add(text, base, failed)
                    counts = [sum(k == kind for k, _, _ in base) for kind in range(OTHER)]
                    rows.append((i, *counts, _named(base), _named(base + added_spans(words, model))))
                yield pd.DataFrame(rows, columns=["id", *(f"n_{k}" for k in KINDS), "base", "spans"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    shape = f"id {kind}, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base string, spans string"
    return texts.mapInPandas(run, shape).withColumnRenamed("id", id_col)

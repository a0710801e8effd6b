"""Byte-pair encoding of documents, and decoding, in constant memory per word.

The tokenizer file is a JSON file of the ``tokenizers`` library with a BPE model
over byte-level symbols and an end-of-word suffix: texts are brought to NFC and
lower-cased, split by the file's pattern, and each piece is merged by rank.

Encoding works as a transducer with bounded lookahead.  From the merge list
follows how many symbols beyond a token can still change it (``lookahead``); a
token further than that from the end of the window is stable and is emitted.
So a word of any length needs a window of fixed size.  Results of short words
are remembered in a table of bounded size.

Decoding maps ids to bytes and bytes to text with an incremental UTF-8 decoder,
which holds back the bytes of a character that is not complete yet.

A NULL text counts as empty and has no tokens.  Strings of special tokens in a
text become those tokens, as in the library.
"""

from __future__ import annotations

import codecs
import json
import re
import unicodedata
from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from rentlens.llm.tables import slices_by_size

REMEMBERED = 300_000
_LONG_WORD = 200
_SLICE_CHARS = 1 << 20
#: Control characters that ``str.split`` takes for white space and the split pattern does not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Letters and numbers of recent Unicode versions that the library takes for other signs.
_OTHER_LETTERS = (
    "558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959 "
    "10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA "
    "18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 "
    "1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E "
    "2CEA2-2CEAD 323B0-33479 3D000-3FC3F "
)
_OTHER_NUMBERS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"
#: First and last capital of recent Unicode versions that the library lower-cases, and the first small letter.
_NEW_CAPITALS = (
    (0x1C89, 0x1C89, 0x1C8A), (0xA7CB, 0xA7CB, 0x264), (0xA7CC, 0xA7CC, 0xA7CD), (0xA7CE, 0xA7CE, 0xA7CF), (0xA7D2, 0xA7D2, 0xA7D3),
    (0xA7D4, 0xA7D4, 0xA7D5), (0xA7DA, 0xA7DA, 0xA7DB), (0xA7DC, 0xA7DC, 0x19B), (0x10D50, 0x10D65, 0x10D70), (0x16EA0, 0x16EB8, 0x16EBB),
)
# A capital sigma never becomes a final one, as each character is lower-cased by itself.
_SMALL = {c: small + c - first for first, last, small in _NEW_CAPITALS for c in range(first, last + 1)} | {ord("Σ"): ord("σ")}
_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in printable)
    table = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
    return [table[b] for b in range(256)]


def split_pattern(pattern: str) -> regex.Pattern:
    """The file's split pattern, with letters and numbers as the library knows them."""
    for kind, others in ((r"\p{L}", _OTHER_LETTERS), (r"\p{N}", _OTHER_NUMBERS)):
        left_out = "".join("-".join(rf"\U{int(code, 16):08X}" for code in part.split("-")) for part in others.split())
        pattern = pattern.replace(kind, f"[{kind}--[{left_out}]]")
    return regex.compile(pattern, regex.VERSION1)


def lookahead(merges: list[tuple[str, str]]) -> int:
    """How many bytes to the right of a token can decide whether it is final.

    A merge (x, y) fails if y, or a part at y's left edge, is taken first by a
    symbol further right, which needs a merge of lower rank; that merge can fail
    in the same way.  Such a chain has falling ranks, so its longest reach is
    found in one pass over the merges in order of rank.
    """
    made = {a + b: (rank, b) for rank, (a, b) in reversed(list(enumerate(merges)))}
    size = lambda s: len(s.removesuffix("</w>"))
    ranks, reaches = defaultdict(list), defaultdict(list)  # by left part; reaches are running maxima
    longest = 0
    for rank, (a, b) in enumerate(merges):
        reach, part, taken = 0, b, rank
        while True:
            known = bisect_left(ranks[part], taken)
            if known:
                reach = max(reach, reaches[part][known - 1])
            if part not in made:
                break
            taken, part = made[part]
        reach += size(b)
        ranks[a].append(rank)
        reaches[a].append(max(reach, reaches[a][-1] if reaches[a] else 0))
        longest = max(longest, reach, size(a + b))
    return longest


class Encoder:
    """Turns texts into token ids, as arrays of unsigned 32-bit integers."""

    def __init__(self, definition: str | bytes):
        file = json.loads(definition)
        model, self.vocab = file["model"], file["model"]["vocab"]
        kinds = [n["type"] for n in file["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or set(kinds) != {"NFC", "Replace", "Lowercase"}:
            raise ValueError("a lower-casing BPE tokenizer with an end-of-word suffix is expected")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.suffix = model["end_of_word_suffix"]
        self.pieces = split_pattern(file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.merged = {(self.vocab[a] << 32) | self.vocab[b]: (rank << 32) | self.vocab[a + b] for rank, (a, b) in enumerate(merges)}
        symbols = byte_symbols()
        self.inner = [self.vocab.get(s) for s in symbols]
        self.final = [self.vocab.get(s + self.suffix) for s in symbols]
        self.lookahead = lookahead(merges)
        self.lengths = {i: max(1, len(t.removesuffix(self.suffix))) for t, i in self.vocab.items()}
        self.words: dict[str, bytes] = {}
        self.known_pieces: dict[str, bytes] = {}

    def merge(self, ids: list[int]) -> list[int]:
        """Apply the merges to a list of symbols: lowest rank first, then leftmost."""
        merged, none = self.merged.get, 1 << 63
        ranks = [merged((a << 32) | b, none) for a, b in zip(ids, ids[1:])]
        while ranks:
            best = min(ranks)
            if best == none:
                break
            i = ranks.index(best)
            ids[i : i + 2] = [best & 0xFFFFFFFF]
            del ranks[i]
            if i:
                ranks[i - 1] = merged((ids[i - 1] << 32) | ids[i], none)
            if i < len(ranks):
                ranks[i] = merged((ids[i] << 32) | ids[i + 1], none)
        return ids

    def stable_tokens(self, symbols: Iterable[int]) -> Iterator[list[int]]:
        """Merge a stream of symbols, giving tokens as soon as nothing further can change them."""
        window: list[int] = []
        for symbol in symbols:
            window.append(symbol)
            if len(window) >= 4 * self.lookahead:
                tokens, used, n = self.merge(window[:]), 0, 0
                while used + self.lengths[tokens[n]] <= len(window) - self.lookahead:
                    used += self.lengths[tokens[n]]
                    n += 1
                yield tokens[:n]
                del window[:used]
        yield self.merge(window)

    def _piece(self, piece: str) -> bytes:
        data = piece.encode()
        inner, out = self.inner, array("I")
        if len(data) < 4 * self.lookahead:
            ids = [inner[b] for b in data]
            ids[-1] = self.final[data[-1]]
            out.extend(self.merge(ids))
        else:
            last = len(data) - 1
            for tokens in self.stable_tokens(self.final[b] if i == last else inner[b] for i, b in enumerate(data)):
                out.extend(tokens)
        return out.tobytes()

    def _remember(self, table: dict[str, bytes], key: str, value: bytes) -> bytes:
        if len(key) <= _LONG_WORD:
            if len(table) >= REMEMBERED:
                table.clear()
            table[key] = value
        return value

    def _word(self, word: str) -> bytes:
        """Tokens of a text without white space."""
        normal = word.lower() if word.isascii() else unicodedata.normalize("NFC", word).translate(_SMALL).lower()
        known = self.known_pieces
        return b"".join([known.get(p) or self._remember(known, p, self._piece(p)) for p in self.pieces.findall(normal)])

    def _plain(self, text: str) -> Iterator[bytes]:
        words = self.words
        for word in _SPACE.split(text) if any(c in text for c in _SEPARATORS) else text.split():
            known = words.get(word)
            if known is None:
                known = self._remember(words, word, self._word(word))
            yield known

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if not (self.special_pattern and self.special_pattern.search(text)):
            return b"".join(self._plain(text))
        parts = self.special_pattern.split(text)
        return b"".join(
            self.special[p].to_bytes(4, "little") if i % 2 else b"".join(self._plain(p)) for i, p in enumerate(parts)
        )


class Decoder:
    """Turns a stream of token ids into text, piece by piece.

    The text shows the tokens with blanks between them, as the library does for
    tokenizer files without a decoder.  With ``readable`` it is the normalised
    text instead, each word (or run of signs) followed by a blank.
    """

    def __init__(self, definition: str | bytes, readable: bool = False):
        file = json.loads(definition)
        suffix = file["model"]["end_of_word_suffix"]
        tokens = file["model"]["vocab"] | {t["content"]: t["id"] for t in file["added_tokens"]}
        self.bytes_of = [b""] * (max(tokens.values()) + 1)
        values = {s: b for b, s in enumerate(byte_symbols())}
        for token, i in tokens.items():
            self.bytes_of[i] = token.encode()
        self.joint = b"" if readable else b" "
        if readable:
            for token, i in file["model"]["vocab"].items():
                word_end = token.endswith(suffix)
                self.bytes_of[i] = bytes(values[c] for c in token.removesuffix(suffix)) + b" " * word_end
        self.restart()

    def restart(self) -> None:
        self.begun = False
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: bytes, last: bool = False) -> str:
        """The text that these further ids complete."""
        table = self.bytes_of
        data = self.joint.join([table[i] for i in array("I", ids)])
        if self.begun and ids:
            data = self.joint + data
        self.begun |= bool(ids)
        return self.state.decode(data, last)

    def decode(self, ids: bytes, step: int = 1 << 18) -> str:
        self.restart()
        return "".join([self.feed(ids[i : i + step], i + step >= len(ids)) for i in range(0, len(ids), step)])


def tokenize(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text: the id, ``n_tokens``, ``tokens`` and ``decoded``.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers.
    ``tokenizer`` is the path of the tokenizer file on the machine that starts
    the job, which sends its content to the others.
    """
    with open(tokenizer, "rb") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = Encoder(definition.value), Decoder(definition.value)
        for batch in batches:
            sizes = [n or 0 for n in pa.compute.utf8_length(batch.column(1)).to_pylist()]
            for a, b in slices_by_size(sizes, _SLICE_CHARS):
                part = batch.slice(a, b - a)
                tokens = [encoder.encode(t or "") for t in part.column(1).to_pylist()]
                decoded = pa.array([decoder.decode(t) for t in tokens], pa.string())
                counts = pa.array([len(t) // 4 for t in tokens], pa.int64())
                yield pa.record_batch([part.column(0), counts, pa.array(tokens, pa.binary()), decoded], names=["id", "n_tokens", "tokens", "decoded"])

    texts = docs.select(docs[id_col], docs[text_col].cast("string"))
    shape = [StructField(id_col, texts.schema[0].dataType), StructField("n_tokens", LongType())]
    return texts.mapInArrow(run, StructType([*shape, StructField("tokens", BinaryType()), StructField("decoded", StringType())]))

"""Byte-level BPE encoding and decoding with exact ids.

Each pre-token is encoded by dynamic programming over its prefixes.  The
tokens that end at a position come from an Aho-Corasick automaton over the
vocabulary.  Exactly one of them can end the encoding of that prefix: the one
that is compatible with the last token of the prefix before it.  Following
these last tokens backwards gives the ids that merging in rank order gives.

Splitting text into pre-tokens, finding the distinct ones of a batch and
writing out their ids are array operations, so the program above runs once
for each distinct pre-token.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewell.llm.ragged import STEP_CHARS, hash_runs, mix, offsets_of, steps, take_runs

#: Places for remembered pre-tokens (a power of two), and ids kept for them before a worker starts afresh.
PLACES = 1 << 21
REMEMBERED = 12_000_000
#: Places for remembered pairs of tokens; a power of two.
PAIRS = 1 << 20
#: Stands between pre-tokens; no token has it, as tokens are bytes.
BETWEEN = "\u0100"

SPACE, LETTER, NUMBER, OTHER = range(4)
#: Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]
_CUT = re.compile(r"(?<=\S)(?= \S)")


@lru_cache(1)
def _classes() -> np.ndarray:
    table = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))[0]
        if kind == "L":
            table[code] = LETTER
        elif kind == "N":
            table[code] = NUMBER
    table[WHITE_SPACE] = SPACE
    return table


def pretoken_starts(codes: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Where pre-tokens start in concatenated texts.

    ``breaks`` marks the first character of every text.  The rules are those
    of byte-level BPE: runs of letters, numbers or other signs take one blank
    before them along; the English contractions stand alone; white space
    before a word is one pre-token without its last character.
    """
    n = len(codes)
    kind = _classes()[codes]
    first = breaks.copy()
    first[1:] |= kind[1:] != kind[:-1]
    blank_before = np.zeros(n, bool)
    blank_before[1:] = (codes[:-1] == 32) & ~breaks[1:]
    white = kind == SPACE
    mark = first & (white | ~blank_before)
    before_word = np.zeros(n, bool)
    before_word[:-1] = white[:-1] & ~white[1:] & ~breaks[1:]
    mark |= before_word

    def same_text(at: np.ndarray, ahead: int) -> np.ndarray:
        fits = at + ahead < n
        for k in range(1, ahead + 1):
            fits &= ~breaks[np.minimum(at + k, n - 1)]
        return fits

    quotes = np.flatnonzero((codes == 39) & first & ~blank_before)
    if len(quotes):
        one = codes[np.minimum(quotes + 1, n - 1)]
        two = codes[np.minimum(quotes + 2, n - 1)]
        short = np.isin(one, [ord(c) for c in "stmd"]) & same_text(quotes, 1)
        pairs = [(ord("r"), ord("e")), (ord("v"), ord("e")), (ord("l"), ord("l"))]
        long = np.logical_or.reduce([(one == a) & (two == b) for a, b in pairs]) & same_text(quotes, 2)
        for at, size in ((quotes[short], 2), (quotes[long], 3)):
            mark[at + 1] = False
            rest = at[same_text(at, size)] + size
            mark[rest[kind[rest] == LETTER]] = True
    return np.flatnonzero(mark)


class Vocabulary:
    """Tokens, merges and special strings of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in set(shown)]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        to_bytes = lambda text: bytes(byte_of[c] for c in text)
        vocab = {text: i for text, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.bytes: list[bytes] = [b""] * size
        for text, i in vocab.items():
            if text not in self.special:
                self.bytes[i] = to_bytes(text)
        self.merge: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b, whole = vocab[left], vocab[right], vocab[left + right]
            self.merge[a, b] = rank
            self.halves.setdefault(whole, (a, b, rank))
        self.automaton = ahocorasick.Automaton()
        for i, token in enumerate(self.bytes):
            if token:
                self.automaton.add_word(token.decode("latin-1"), i)
        self.automaton.make_automaton()
        for text, i in self.special.items():
            self.bytes[i] = text.encode()
        self.lengths = np.array([len(b) for b in self.bytes], np.int64)
        self.starts = offsets_of(self.lengths)[:-1]
        self.flat = np.frombuffer(b"".join(self.bytes), np.uint8)
        self._edges: dict[tuple[int, int], list[tuple[int, float]]] = {}
        self._whole: dict[int, bool] = {}
        self.alone = np.array([bool(b) and self.whole(i) for i, b in enumerate(self.bytes)])
        self.pairs = np.full(PAIRS, -1, np.int64)
        self.pair_fits = np.zeros(PAIRS, bool)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Parts of a token that touch its left (0) or right (1) end, each with the rank that consumes it."""
        found = self._edges.get((token, side))
        if found is None:
            found, part, until = [], token, float("inf")
            while True:
                found.append((part, until))
                if part not in self.halves:
                    break
                *pair, until = self.halves[part]
                part = pair[side]
            self._edges[token, side] = found
        return found

    def _crosses(self, a: int, b: int, but: tuple[int, int] | None = None) -> bool:
        for x, x_until in self._edge(a, 1):
            for y, y_until in self._edge(b, 0):
                rank = self.merge.get((x, y))
                if rank is not None and rank < x_until and rank <= y_until and (x, y) != but:
                    return True
        return False

    def fits(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Whether merging the bytes of two tokens leaves exactly these two, for many pairs."""
        keys = before.astype(np.int64) << 32 | token
        slots = (mix(keys.view(np.uint64)) & np.uint64(PAIRS - 1)).astype(np.int64)
        found = self.pair_fits[slots]
        new = np.flatnonzero(self.pairs[slots] != keys)
        if len(new):
            made, where = np.unique(keys[new], return_inverse=True)
            fit = np.array([not self._crosses(k >> 32, k & 0xFFFFFFFF) for k in made.tolist()])
            found[new] = fit[where]
            # Of new pairs that share a slot, one stays: the same for both arrays.
            self.pairs[slots[new]] = keys[new]
            kept = new[self.pairs[slots[new]] == keys[new]]
            self.pair_fits[slots[kept]] = found[kept]
        return found

    def whole(self, token: int) -> bool:
        """Whether merging the bytes of a token gives that token."""
        found = self._whole.get(token)
        if found is None:
            if token in self.halves:
                a, b, _ = self.halves[token]
                found = self.whole(a) and self.whole(b) and not self._crosses(a, b, (a, b))
            else:
                found = True
            self._whole[token] = found
        return found

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pre-tokens, end to end, and the number of ids of each.

        All prefixes of one length are solved together.
        """
        raw = [p.encode().decode("latin-1") for p in pieces]
        sizes = np.array([len(p) for p in raw], np.int64)
        firsts = offsets_of(sizes + 1)[:-1]  # a place before each piece stands for its empty prefix
        found = self.automaton.iter(BETWEEN + BETWEEN.join(raw))
        ends, tokens = np.fromiter(chain.from_iterable(found), np.int64).reshape(-1, 2).T
        total = int(sizes.sum()) + len(sizes)
        first_of = np.repeat(firsts, sizes + 1)
        depth = ends - first_of[ends]
        order = np.argsort(depth, kind="stable")
        ends, tokens = ends[order], tokens[order]
        levels = np.searchsorted(depth[order], np.arange(1, int(sizes.max()) + 2))
        last, count = np.full(total, -1, np.int64), np.zeros(total, np.int64)
        for a, b in zip(levels[:-1], levels[1:]):
            end, token = ends[a:b], tokens[a:b]
            start = end - self.lengths[token]
            opens = start == first_of[end]
            fit = np.where(opens, self.alone[token], last[start] >= 0)
            inner = np.flatnonzero(fit & ~opens)
            fit[inner] = self.fits(last[start[inner]], token[inner])
            end, token, start = end[fit], token[fit], start[fit]
            last[end], count[end] = token, count[start] + 1
        at = firsts + sizes
        counts = count[at]
        base = offsets_of(counts)[:-1]
        ids = np.empty(int(counts.sum()), np.int32)
        at, base = at[counts > 0], base[counts > 0]
        while len(at):
            ids[base + count[at] - 1] = last[at]
            at = at - self.lengths[last[at]]
            going = count[at] > 0
            at, base = at[going], base[going]
        return ids, counts


class Encoder:
    """Encodes batches of texts; remembers the ids of pre-tokens it has met."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        self.special = re.compile("|".join(map(re.escape, self.vocabulary.special))) if self.vocabulary.special else None
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(PLACES, np.uint64)
        self.start = np.zeros(PLACES, np.int64)
        self.length = np.zeros(PLACES, np.int32)
        self.flat = np.zeros(1 << 20, np.int32)
        self.used = 0

    def _add(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Store ids of new pre-tokens; where those of each start."""
        while self.used + len(ids) > len(self.flat):
            self.flat = np.resize(self.flat, 2 * len(self.flat))
        self.flat[self.used : self.used + len(ids)] = ids
        starts = self.used + offsets_of(counts)[:-1]
        self.used += len(ids)
        return starts

    def _parts(self, text: str) -> Iterator[str]:
        """Pieces of a text whose encodings, one after the other, are that of the text."""
        at = 0
        for found in self.special.finditer(text) if self.special else ():
            yield from self._cut(text[at : found.start()])
            yield found[0]
            at = found.end()
        yield from self._cut(text[at:] if at else text)

    @staticmethod
    def _cut(text: str) -> Iterator[str]:
        while len(text) > STEP_CHARS:
            found = _CUT.search(text, STEP_CHARS // 2)
            if not found:
                break
            yield text[: found.start()]
            text = text[found.start() :]
        if text:
            yield text

    def encode(self, texts: Sequence[str | None], lengths_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, end to end, and the number of ids of each text."""
        parts, owner = [], []
        for row, text in enumerate(texts):
            for part in self._parts(text) if text else ():
                parts.append(part)
                owner.append(row)
        ids, counts = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
        sizes = [len(p) for p in parts]
        for a, b in steps(sizes):
            got, per_part = self._encode_parts(parts[a:b], np.array(sizes[a:b]), lengths_only)
            ids.append(got)
            np.add.at(counts, owner[a:b], per_part)
        return np.concatenate(ids), counts

    def _encode_parts(self, parts: list[str], sizes: np.ndarray, lengths_only: bool) -> tuple[np.ndarray, np.ndarray]:
        text = "".join(parts)
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        bounds = offsets_of(sizes)
        breaks = np.zeros(len(codes), bool)
        breaks[bounds[:-1]] = True
        starts = pretoken_starts(codes, breaks)
        special = [i for i, p in enumerate(parts) if p in self.vocabulary.special]
        if special:
            inside = np.zeros(len(codes), bool)
            for i in special:
                inside[bounds[i] + 1 : bounds[i + 1]] = True
            starts = starts[~inside[starts]]
        lengths = np.diff(np.append(starts, len(codes)))
        keys, where, inverse = np.unique(hash_runs(codes, starts, lengths), return_index=True, return_inverse=True)
        if self.used > REMEMBERED:
            self._forget()
        slots = (keys & np.uint64(PLACES - 1)).astype(np.int64)
        start, n_ids = self.start[slots], self.length[slots]
        new = np.flatnonzero(self.keys[slots] != keys)
        if len(new):
            at = starts[where[new]]
            pieces = [text[a:b] for a, b in zip(at.tolist(), (at + lengths[where[new]]).tolist())]
            ids, counts = self.vocabulary.encode_pieces(["" if p in self.vocabulary.special else p for p in pieces])
            known = np.array([self.vocabulary.special.get(p, -1) for p in pieces])
            if (known >= 0).any():
                ids = np.insert(ids, offsets_of(counts)[:-1][known >= 0], known[known >= 0])
                counts[known >= 0] = 1
            start[new], n_ids[new] = self._add(ids, counts), counts
            # Of new pre-tokens that share a place, one stays.
            self.keys[slots[new]] = keys[new]
            kept = new[self.keys[slots[new]] == keys[new]]
            self.start[slots[kept]], self.length[slots[kept]] = start[kept], n_ids[kept]
        n_ids = n_ids[inverse].astype(np.int64)
        per_part = np.diff(offsets_of(n_ids)[np.searchsorted(starts, bounds)])
        return np.zeros(0, np.int32) if lengths_only else take_runs(self.flat, start[inverse], n_ids), per_part


@lru_cache(2)
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, made once in each Python worker."""
    return Encoder(path)


def encode_text(df: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of ``text`` as an array of integers.

    Null texts get an empty array.  An existing column named like the result
    is replaced; all other columns stay as they are.
    """
    rest = df.drop(ids) if ids != text else df
    schema = T.StructType([*(f for f in rest.schema.fields), T.StructField(ids, T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file).encode
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            for a, b in batch_steps(column):
                flat, counts = encode(column.slice(a, b - a).to_pylist())
                made = pa.ListArray.from_arrays(pa.array(offsets_of(counts).astype(np.int32)), pa.array(flat))
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*part.columns, made], names=[*part.schema.names, ids])

    return rest.mapInArrow(run, schema)


def batch_steps(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column that hold a few million bytes each."""
    import pyarrow.compute as pc

    return steps(pc.fill_null(pc.binary_length(column), 0).to_pylist(), 4 * STEP_CHARS)


def decode_ids(df: DataFrame, tokenizer_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that an array of token ids stands for.

    Special tokens are written out; bytes that are no valid UTF-8 become the
    replacement character.  Null arrays give an empty text.
    """
    rest = df.drop(text) if ids != text else df
    schema = T.StructType([*rest.schema.fields, T.StructField(text, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = encoder(tokenizer_file).vocabulary
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index(ids))
            texts = []
            for i in range(len(lists)):
                row = lists[i].values
                row = np.zeros(0, np.int64) if row is None else row.to_numpy(zero_copy_only=False)
                texts.append(take_runs(vocabulary.flat, vocabulary.starts[row], vocabulary.lengths[row]).tobytes().decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, text])

    return rest.mapInArrow(run, schema)


def token_round_trip(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    encoded = encode_text(documents.select("doc_id", "text"), tokenizer_file).drop("text")
    return decode_ids(encoded, tokenizer_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

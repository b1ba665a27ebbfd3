"""Remove passages that appear earlier, in another document or in the same one.

A window is a run of words.  A count-min sketch tells which windows may occur
twice: each partition sketches its text, and the partial sketches are merged.
Counts are only ever too high, so no repeated window is missed.  The second
pass groups the remaining windows by 128 bits and keeps where each occurs first;
tasks send a window once, however often they meet it, so a passage that a
third of all documents share is no burden to any task.  Every other occurrence
is removed.

A window is counted by its anchor, the least of the shorter runs inside it.
Equal windows have equal anchors at equal places, and neighbouring windows
mostly share theirs, so the sketch holds a sixth of the entries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewell.llm.ragged import mix, offsets_of, random_words
from tidewell.llm.words import Words, column_steps, find_words

#: Places in each row of the sketch (a power of two); a bit of each is sent to all executors.
PLACES = 1 << 27
ROWS = 2
#: Parts in which the sketch is merged.
PARTS = 64

_WEIGHTS = random_words(5, 4096)
#: For the second half of a window's 128 bits.
_MORE_WEIGHTS = random_words(6, 4096)


def window_hashes(words: np.ndarray, size: int, weights: np.ndarray = _WEIGHTS) -> np.ndarray:
    """Hash of each run of ``size`` words, from a hash per word."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += words[k : k + n] * weights[k]
    return mix(total)


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of all windows that lie in one text, their anchors, and which windows bring a new one."""
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    n = max(0, len(text) - size + 1)
    inside = text[:n] == text[size - 1 :]
    part = (size + 1) // 2
    grams = window_hashes(words.hashes, part)
    anchors = grams[:n].copy()
    for k in range(1, size - part + 1):
        np.minimum(anchors, grams[k : k + n], out=anchors)
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (text[1:n] != text[: n - 1]) | (anchors[1:] != anchors[:-1]) | (grams[: n - 1] == anchors[:-1]) if n else False
    at = np.flatnonzero(inside)
    return at, anchors[at], new[at]


def _places(anchors: np.ndarray, places: int) -> list[np.ndarray]:
    return [(mix(anchors + np.uint64(row)) & np.uint64(places - 1)).astype(np.int64) for row in range(ROWS)]


def sketch_windows(texts: DataFrame, size: int, places: int = PLACES) -> np.ndarray:
    """Bits of the places whose count is two or more, a row of the sketch each."""
    part = places // PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros(0, np.uint64)]
        for batch in batches:
            for a, b in column_steps(batch.column(0)):
                _, anchors, new = _windows(find_words(batch.column(0).slice(a, b - a)), size)
                found.append(anchors[new])
        pack = zstandard.ZstdCompressor(level=1).compress
        for row, at in enumerate(_places(np.concatenate(found), places)):
            at, n = np.unique(at, return_counts=True)
            cuts = np.searchsorted(at, np.arange(PARTS + 1) * part)
            keys, data = [], []
            for k in np.flatnonzero(np.diff(cuts)):
                here = slice(cuts[k], cuts[k + 1])
                gaps = np.diff(at[here], prepend=k * part).astype(np.uint32)
                keys.append(row * PARTS + int(k))
                data.append(pack(np.stack([gaps, np.minimum(n[here], 2).astype(np.uint32)]).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int32()), pa.array(data, pa.binary())], names=["part", "data"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        key, counts = None, np.zeros(part, np.uint8)

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([key], pa.int32()), pa.array([np.packbits(counts > 1).tobytes()], pa.binary())], names=["part", "data"])

        for batch in batches:
            for k, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                if k != key:
                    if key is not None:
                        yield done()
                    key = k
                    counts[:] = 0
                gaps, n = np.frombuffer(unpack(data.as_py()), np.uint32).reshape(2, -1)
                at = np.cumsum(gaps, dtype=np.int64)
                counts[at] = np.minimum(counts[at] + n, 2)
        if key is not None:
            yield done()

    partial = texts.select("text").mapInArrow(count, "part int, data binary")
    merged = partial.repartition("part").sortWithinPartitions("part").mapInArrow(merge, "part int, data binary")
    bits = np.zeros((ROWS * PARTS, part // 8), np.uint8)
    for row in merged.toLocalIterator():  # the sketch has a fixed size
        bits[row.part] = np.frombuffer(row.data, np.uint8)
    return bits.reshape(ROWS, -1)


def _repeated(words: Words, size: int, sketch: np.ndarray) -> np.ndarray:
    """First words of the windows that may occur twice."""
    at, anchors, _ = _windows(words, size)
    often = np.ones(len(at), bool)
    for bits, place in zip(sketch, _places(anchors, 8 * sketch.shape[1])):
        often &= (bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1) == 1
    return at[often]


def _first_places(texts: DataFrame, size: int, sketch: Broadcast) -> DataFrame:
    """Per document, the windows that occur there first, of those that may occur twice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in column_steps(batch.column(0)):
                words = find_words(batch.column(0).slice(a, b - a))
                at = _repeated(words, size, sketch.value)
                text = np.repeat(np.arange(len(words.counts)), words.counts)[at]
                start = at - offsets_of(words.counts)[text]
                hashes, more = (window_hashes(words.hashes, size, w)[at] for w in (_WEIGHTS, _MORE_WEIGHTS))
                ids, keys = (batch.column(k).slice(a, b - a) for k in (1, 2))
                # Of equal windows, the one in the first document stays.
                rank = np.lexsort((keys.to_numpy(), ids.fill_null(-(1 << 63)).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False)))
                place = np.empty(len(rank), np.int64)
                place[rank] = np.arange(len(rank))
                order = np.argsort(place[text], kind="stable")
                order = order[np.argsort(hashes[order], kind="stable")]
                new = np.ones(len(order), bool)
                new[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (more[order[1:]] != more[order[:-1]])
                kept = order[new]
                rows = pa.array(text[kept])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[kept].view(np.int64)), pa.array(more[kept].view(np.int64)), ids.take(rows), pa.array(keys.to_numpy()[text[kept]] << 32 | start[kept])],
                    names=["window", "more", "doc_id", "place"],
                )

    found = texts.select("text", "doc_id", "text_key").mapInArrow(run, "window long, more long, doc_id long, place long")
    firsts = found.repartition("window").groupBy("window", "more").agg(F.min(F.struct("doc_id", "place")).alias("first")).select("first.*")
    key, start = F.shiftright("place", 32), F.col("place").bitwiseAND((1 << 32) - 1).cast("int")
    return firsts.groupBy("doc_id", key.alias("text_key")).agg(F.collect_list(start).alias("firsts"))


def remove_repeated_passages(documents: DataFrame, size: int = 20, places: int = PLACES) -> DataFrame:
    """Remove each word that lies in a window which also starts earlier.

    Earlier means in a document with a smaller ``doc_id`` (null is smallest)
    or further up in the same one.  Rows equal in id and text count as one
    document and stay alike.  Returns the documents with what is left in
    ``text``, its spacing unchanged, and adds ``n_words`` (before) and
    ``n_removed``.  A null text stays null and has no words.
    """
    spark = documents.sparkSession
    rest = [c for c in documents.columns if c not in ("text", "doc_id", "n_words", "n_removed", "text_key", "firsts")]
    key = F.xxhash64(F.coalesce("text", F.lit(""))).bitwiseAND((1 << 31) - 1)
    texts = documents.select("text", F.col("doc_id").cast("long"), key.alias("text_key"), *rest)
    sketch = spark.sparkContext.broadcast(sketch_windows(texts, size, places))
    firsts = _first_places(texts, size, sketch).withColumnsRenamed({"doc_id": "_doc_id", "text_key": "_text_key"})
    same = (F.col("text_key") == F.col("_text_key")) & F.col("doc_id").eqNullSafe(F.col("_doc_id"))
    joined = texts.join(firsts, same, "left").select("text", "doc_id", *rest, "firsts")
    kept = [joined.schema[c] for c in ("doc_id", *rest)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in column_steps(batch.column(0)):
                part = batch.slice(a, b - a)
                column = part.column(0)
                words = find_words(column)
                bounds = offsets_of(words.counts)
                repeated = np.zeros(len(words.starts) + 1, bool)
                repeated[_repeated(words, size, sketch.value)] = True
                lists = part.column(part.num_columns - 1)
                n_firsts = np.diff(lists.offsets.to_numpy())
                repeated[np.repeat(bounds[:-1], n_firsts) + lists.flatten().to_numpy()] = False
                change = np.zeros(len(repeated) + size, np.int64)
                at = np.flatnonzero(repeated)
                np.add.at(change, at, 1)
                np.add.at(change, at + size, -1)
                gone = np.cumsum(change)[: len(words.starts)] > 0
                removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[bounds])
                out = column.to_pylist()
                ends = np.append(words.starts[1:], len(words.data))
                for row in np.flatnonzero(removed):
                    own = slice(bounds[row], bounds[row + 1])
                    stay = ~gone[own]
                    last = words.starts[own][-1] + words.lengths[own][-1]
                    spans = zip(words.starts[own][stay].tolist(), np.minimum(ends[own], last)[stay].tolist())
                    out[row] = b"".join(words.data[x:y].tobytes() for x, y in spans).decode()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out, pa.string()), *part.columns[1:-1], pa.array(words.counts), pa.array(removed)],
                    names=["text", *(f.name for f in kept), "n_words", "n_removed"],
                )

    schema = T.StructType([T.StructField("text", T.StringType()), *kept, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    columns = [*documents.columns, *(c for c in ("n_words", "n_removed") if c not in documents.columns)]
    return joined.mapInArrow(run, schema).select(*(c for c in columns if c not in ("text_key", "firsts")))


def unique_words(documents: DataFrame, size: int = 20) -> DataFrame:
    """Words per document, how many of them repeat earlier passages, and a digest of the others."""
    cleaned = remove_repeated_passages(documents.select("doc_id", "text"), size)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))

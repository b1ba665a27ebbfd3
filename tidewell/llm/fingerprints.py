"""Document fingerprints that follow edit distance (Order MinHash).

Runs of words are numbered by occurrence, so that a repeated run counts as
often as it stands there.  For each of many hash functions, the least of them
are selected, put back into text order and hashed together.  Two texts agree in
such a value if they share these runs in the same order; the share of equal
values is their likeness.

Scripts without blanks between words (Chinese, Japanese, Thai and others) count
each character as a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.ragged import STEP_CHARS, mix, offsets_of, random_words, steps
from tidewell.llm.similar_texts import text_grams
from tidewell.llm.words import find_words

#: Words of a run, values of a fingerprint.
RUN, VALUES = 3, 64
_FACTORS = random_words(53, VALUES)
#: Characters of Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")


def _spaced(text: str) -> str:
    """The text with blanks around each character of a script that has none between words."""
    return text if text.isascii() else _UNSPACED.sub(r" \g<0> ", text)


def fingerprints(texts: list[str], run: int = RUN) -> np.ndarray:
    """A row of 16-bit values for each text; texts without words have zeros."""
    words = find_words(pa.array([_spaced(t) for t in texts], pa.large_string()))
    grams, counts = text_grams(words, run)
    out = np.zeros((len(texts), VALUES), "<u2")
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    text = np.repeat(np.arange(len(full)), counts[full])
    starts = offsets_of(counts[full])[:-1]
    own = mix(grams + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own, kind="stable")
    first = np.flatnonzero(np.diff(own[order], prepend=own[order[0]] + np.uint64(1)))
    occurrence = np.empty(len(own), np.uint64)
    occurrence[order] = np.arange(len(own)) - np.repeat(first, np.diff(np.append(first, len(own))))
    numbered = mix(grams + occurrence * np.uint64(0xD1B54A32D192ED03))
    # The low bits of a key give the place, the high bits decide.
    bits = max(1, int(len(own) - 1).bit_length())
    low, place = np.uint64((1 << bits) - 1), np.arange(len(own), dtype=np.uint64)
    for k, factor in enumerate(_FACTORS):
        keys = (numbered * factor & ~low) | place
        a = (np.minimum.reduceat(keys, starts) & low).astype(np.int64)
        keys[a] = ~np.uint64(0)
        b = np.minimum.reduceat(keys, starts)
        b = np.where(b == ~np.uint64(0), a, (b & low).astype(np.int64))
        out[full, k] = mix(numbered[np.minimum(a, b)] * np.uint64(3) + numbered[np.maximum(a, b)]) >> np.uint64(48)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal values, row by row."""
    return (a == b).mean(1)


def _neighbours(documents: DataFrame) -> DataFrame:
    """Deal documents into ranges of falling ids; each range also gets the document that follows it."""
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lowest = -(1 << 63)
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)).alias("order"), F.col("doc_id").isNull().alias("no_id"), "text")
    cuts = np.unique(np.array(rows.select("order").stat.approxQuantile("order", [k / parts for k in range(1, parts)], 0.1 / parts), np.int64))
    kind = "part int, follows boolean, order long, no_id boolean, text string"

    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            part = np.searchsorted(cuts, ids, "right").astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(part), batch.column(0)], names=["part", "order"])

    # One row per range.
    found = rows.select("order").mapInArrow(tops, "part int, order long").groupBy("part").agg(F.max("order").alias("top")).orderBy("part").collect()
    above = {r.top: up.part for r, up in zip(found, found[1:] + found[:1])}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["part", "follows", "order", "no_id", "text"]
        tops = np.array(sorted(above), np.int64)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            part = np.searchsorted(cuts, ids, "right").astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(np.zeros(len(ids), bool)), *batch.columns], names=names)
            at = np.flatnonzero(np.isin(ids, tops))
            if len(at):
                up = pa.array([above[x] for x in ids[at].tolist()], pa.int32())
                yield pa.RecordBatch.from_arrays([up, pa.array(np.ones(len(at), bool)), *(c.take(pa.array(at)) for c in batch.columns)], names=names)

    dealt = rows.mapInArrow(deal, kind)
    return dealt.repartitionById(len(cuts) + 1, "part").sortWithinPartitions("follows", F.desc("order"), "no_id", "text")


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited version of it, and compare them.

    The edited text has its last ``floor(n / 2)`` code points replaced by the
    first as many of the next document (all, if it has fewer), in order of
    falling ids; the first document follows the last.  Null texts are empty,
    documents without an id come last, and rows with one id follow each other
    in order of their texts.
    """
    ordered = _neighbours(documents)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int | None, str]] = []
        ended = False

        def done(rows: list[tuple[int | None, str]]) -> pa.RecordBatch:
            """Results of all rows but the last."""
            texts = [t for _, t in rows]
            edited = [t[: len(t) - len(t) // 2] + after[: len(t) // 2] for t, after in zip(texts, texts[1:])]
            prints, other = fingerprints(texts), fingerprints(edited)
            own = prints[:-1]
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([i for i, _ in rows[:-1]], pa.int64()),
                    pa.array([len(t) for t in texts[:-1]], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                    pa.array([p.tobytes().hex() for p in own]),
                    pa.array([p.tobytes().hex() for p in other]),
                    pa.array(likeness(own, other)),
                    pa.array(likeness(own, prints[1:])),
                ],
                names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

        for batch in batches:
            if ended:
                continue
            _, follows, order, no_id, text = (c.to_pylist() for c in batch.columns)
            sizes = [len(t or "") for t in text]
            for a, b in steps(sizes, STEP_CHARS):
                for k in range(a, b):
                    if not ended:
                        held.append((None if no_id[k] else order[k], text[k] or ""))
                        ended = follows[k]
                if len(held) > 1:
                    yield done(held)
                    held = held[-1:]

    return ordered.mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )

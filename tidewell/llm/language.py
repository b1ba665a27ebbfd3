"""Identify languages with Bloom filters that answer for all languages at once.

Each place of the filter holds a bit per language.  The bits that an n-gram
finds in all of its places name every language that contains it.  Counting
them over a text, and taking off what false positives add, gives the share of
its n-grams that each language knows; the largest share decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewell.llm.ragged import mix
from tidewell.llm.toxicity import held_out
from tidewell.llm.words import SIGNS, byte_table, column_steps, text_bytes

#: Bytes of an n-gram.
GRAM = 4
#: Documents of each language to learn from, about.
SAMPLE = 1500
#: Most n-grams that a language's filter holds, and the share of its documents that must have one.
GRAMS, COMMON = 20_000, 0.02
#: Places of the filter (a power of two) and places per n-gram.
PLACES, HASHES = 1 << 18, 3

_FOLD = np.where(byte_table(SIGNS + b"0123456789"), 32, [b + 32 if 65 <= b <= 90 else b for b in range(256)]).astype(np.uint32)


def text_grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of all texts as integers, and the number per text.

    Texts are folded to lower case; signs, digits and both ends are blanks.
    N-grams with two blanks in a row are left out.
    """
    data, offsets = text_bytes(column)
    folded = np.insert(_FOLD[data], offsets, 32) if len(offsets) else np.zeros(0, np.uint32)
    n = max(0, len(folded) - GRAM + 1)
    grams, good = np.zeros(n, np.uint32), np.ones(n, bool)
    double = (folded[:-1] == 32) & (folded[1:] == 32)
    for k in range(GRAM):
        grams |= folded[k : k + n] << np.uint32(8 * k)
        if k < GRAM - 1:
            good &= ~double[k : k + n]
    firsts = offsets + np.arange(len(offsets))
    # A text's last n-gram ends with the blank after it.
    for k in range(1, GRAM - 1):
        ends = firsts[1:] - k
        good[ends[(ends >= firsts[:-1]) & (ends < n)]] = False
    at = np.flatnonzero(good)
    return grams[at], np.diff(np.searchsorted(at, firsts))


def _places(grams: np.ndarray) -> list[np.ndarray]:
    h = mix(grams.astype(np.uint64) + np.uint64(1))
    return [((h >> np.uint64(20 * k)) & np.uint64(PLACES - 1)).astype(np.int64) for k in range(HASHES)]


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, their share of the examples, and slices of the filter with a bit each for some of them."""

    languages: list[str]
    shares: np.ndarray
    slices: list[np.ndarray]

    def known(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per text and language, the share of n-grams that the language contains; and the n-grams per text."""
        grams, counts = text_grams(column)
        places = _places(grams)
        out = np.zeros((len(counts), len(self.languages)))
        ends = np.cumsum(counts)
        full = counts > 0
        for k, bits in enumerate(self.slices):
            found = bits[places[0]]
            for at in places[1:]:
                found &= bits[at]
            width = 8 * bits.itemsize
            for bit in range(min(width, len(self.languages) - k * width)):
                one = bits.dtype.type(1 << bit)
                false = ((bits & one) != 0).mean() ** HASHES
                hits = np.add.reduceat((found & one) != 0, (ends - counts)[full], dtype=np.int64) if full.any() else 0
                n = counts[full]
                out[full, k * width + bit] = np.clip((hits - n * false) / (n * max(1 - false, 1e-9)), 0, 1)
        return out, counts


def fit_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn the n-grams of each language from rows of (text, lang).

    About ``sample`` texts of each language are used, picked by a hash of the
    text.  Rows without text or language don't count.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    number = {lang: k for k, lang in enumerate(languages)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in column_steps(batch.column(0)):
                grams, counts = text_grams(batch.column(0).slice(a, b - a))
                lang = np.array([number[x] for x in batch.column(1).slice(a, b - a).to_pylist()])
                texts = np.repeat(np.arange(len(counts)), counts)
                once = np.unique(texts.astype(np.uint64) << np.uint64(32) | grams)
                keys = lang[(once >> np.uint64(32)).astype(np.int64)].astype(np.uint64) << np.uint64(32) | (once & np.uint64(0xFFFFFFFF))
                keys, n = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

    if not languages:
        return LanguageModel([], np.zeros(0), [])
    fractions = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, sample / n)))
    picked = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30) < fractions[F.col("lang")])
    least = {lang: max(2, COMMON * min(n, sample)) if n >= 20 else 1 for lang, n in sizes.items()}
    limits = F.array(*(F.lit(float(least[lang])) for lang in languages))
    counts = picked.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    lang = F.shiftright("key", 32).cast("int")
    counts = counts.select(lang.alias("lang"), F.col("key").bitwiseAND((1 << 32) - 1).alias("gram"), "n").where(F.col("n") >= F.get(limits, F.col("lang")))
    # Bounded: there are GRAMS rows at most of each language.
    rank = F.expr("row_number() over (partition by lang order by n desc, gram)")
    kept = counts.withColumn("rank", rank).where(F.col("rank") <= GRAMS).select("lang", "gram").toPandas()
    kind = next((np.dtype(f"u{w}") for w in (1, 2, 4) if len(languages) <= 8 * w), np.dtype("u8"))
    width = 8 * kind.itemsize
    slices = [np.zeros(PLACES, kind) for _ in range(0, len(languages), width)]
    for k, grams in kept.groupby("lang")["gram"]:
        for at in _places(grams.to_numpy()):
            slices[k // width][at] |= kind.type(1 << k % width)
    total = sum(sizes.values())
    return LanguageModel(languages, np.array([sizes[lang] / total for lang in languages]), slices)


def identify_language(df: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` by ``lang_pred``, ``score`` and ``n_grams``.

    The score is the share of the text's n-grams that the language contains.
    A null text and one without a letter are ``und`` with score 0, and so is
    every text if no language was learned.  Of equal languages, the more
    frequent one is taken.
    """
    rest = [c for c in df.columns if c not in ("text", "lang_pred", "score", "n_grams")]
    # Shares of languages decide nothing but ties.
    nudge = model.shares * 1e-9

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in column_steps(batch.column(0)):
                part = batch.slice(a, b - a)
                if model.languages:
                    known, counts = model.known(part.column(0))
                    best = (known + nudge).argmax(1)
                    lettered = part.column(1).to_numpy(zero_copy_only=False)
                    names = [model.languages[k] if ok else "und" for k, ok in zip(best, lettered)]
                    scores = np.where(lettered, known[np.arange(len(best)), best], 0.0)
                else:
                    names, scores, counts = ["und"] * len(part), np.zeros(len(part)), text_grams(part.column(0))[1]
                found = [pa.array(names, pa.string()), pa.array(scores), pa.array(counts, pa.int64())]
                yield pa.RecordBatch.from_arrays([*found, *part.columns[2:]], names=["lang_pred", "score", "n_grams", *rest])

    picked = df.select("text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_lettered"), *rest)
    found = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("n_grams", T.LongType())]
    return picked.mapInArrow(run, T.StructType([*found, *picked.schema.fields[2:]]))


def predicted_languages(documents: DataFrame) -> DataFrame:
    """Identify the language of all documents, learning from those that aren't held out."""
    model = fit_languages(documents.where(~held_out()))
    return identify_language(documents.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")

"""Find toxic documents by how well two zstandard dictionaries compress them.

One dictionary holds what sets toxic text apart from ordinary text, the other
the reverse.  Text is compressed as a series of word codes, so that a match is
a word or the beginning of one and never a chance run of letters.  A window
that the toxic dictionary shortens by more than a calibrated number of bytes
makes its document toxic.

What sets a class apart is counted by distinct neighbours: a word that stands
in copies of one passage counts once, however many copies there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewell.llm.ragged import mix, offsets_of, random_words
from tidewell.llm.words import SIGNS, column_steps, find_words

#: Words compressed at a time.
WINDOW = 32
#: Labelled documents of each class to learn from, about.
SAMPLE = 3000
#: Most terms of a dictionary: 16 bytes each, 128 kB in all.
TERMS = 8192
#: A term belongs to a class if its rate there is this many times that in the other, and the log-likelihood ratio says it isn't chance.
TIMES, SURE = 4.0, 20.0
#: Bytes at the start of a word that form a term of their own.
PREFIX = 5


def term_codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words and of their beginnings, a row each, and the number of words per text."""
    words = find_words(column, SIGNS, lower=True)
    start = np.zeros(len(words.starts), np.uint64)
    for k in range(PREFIX):
        at = np.minimum(words.starts + k, len(words.data) - 1)
        letter = words.data[at].astype(np.uint64) if len(at) else start
        letter = np.where((letter >= 65) & (letter <= 90), letter + np.uint64(32), letter)
        start |= np.where(words.lengths > k, letter, np.uint64(0)) << np.uint64(8 * k)
    return np.stack([words.hashes, mix(start + np.uint64(1))], 1), words.counts


@dataclass(frozen=True)
class ToxicityModel:
    """Terms of both dictionaries, the gain in bytes from which a window is toxic, and the share of toxic examples."""

    toxic: bytes
    ordinary: bytes
    threshold: float = math.inf
    spread: float = 4.0


@lru_cache(4)
def _compressors(toxic: bytes, ordinary: bytes) -> list[zstandard.ZstdCompressor]:
    made = []
    for content in (toxic, ordinary):
        # A dictionary has eight bytes at least; these match nothing.
        terms = zstandard.ZstdCompressionDict(content + random_words(99, 2).tobytes(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        settings = zstandard.ZstdCompressionParameters.from_level(
            3, source_size=16 * WINDOW, dict_size=len(terms), min_match=6, strategy=zstandard.STRATEGY_LAZY, write_content_size=False, write_dict_id=False
        )
        made.append(zstandard.ZstdCompressor(dict_data=terms, compression_params=settings))
    return made


def best_gains(column: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Per text, the most bytes that the toxic dictionary saves over the other one in a window."""
    toxic, ordinary = _compressors(model.toxic, model.ordinary)
    codes, counts = term_codes(column)
    data = memoryview(codes.tobytes())
    bounds = 16 * offsets_of(counts)
    gains = np.zeros(len(counts), np.int64)
    for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        windows = (data[i : min(b, i + 16 * WINDOW)] for i in range(a, b, 16 * WINDOW))
        gains[row] = max((len(ordinary.compress(w)) - len(toxic.compress(w)) for w in windows), default=0)
    return gains


def _term_counts(texts: DataFrame) -> DataFrame:
    """Of each term, the number of distinct neighbours in toxic and in ordinary text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in column_steps(batch.column(0)):
                codes, counts = term_codes(batch.column(0).slice(a, b - a))
                before, after = np.roll(codes[:, 0], 1), np.roll(codes[:, 0], -1)
                near = mix(before + mix(after))
                toxic = np.repeat(batch.column(1).slice(a, b - a).to_numpy(), counts)
                for column in (0, 1):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(codes[:, column].view(np.int64)), pa.array(near.view(np.int64)), pa.array(toxic)], names=["term", "near", "toxic"]
                    )

    found = texts.select("text", "toxic").mapInArrow(run, "term long, near long, toxic int").distinct()
    return found.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))


def fit_toxicity(labelled: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn both dictionaries and the threshold from rows of (text, toxic 0/1).

    About ``sample`` rows of each class are used, picked by a hash of the
    text.  Rows without text or label don't count.  With one class alone, the
    model finds nothing toxic.
    """
    labelled = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("text is not null and toxic in (0, 1)")
    sizes = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(b"", b"")
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    share = F.when(F.col("toxic") == 1, sample / sizes[1]).otherwise(sample / sizes[0])
    texts = labelled.where(draw < share).cache()
    counts = _term_counts(texts).cache()
    totals = counts.agg(F.sum("toxic"), F.sum("ordinary")).first()
    contents = []
    for own, other, n_own, n_other in (("toxic", "ordinary", totals[0], totals[1]), ("ordinary", "toxic", totals[1], totals[0])):
        n_own, n_other = max(n_own or 0, 1), max(n_other or 0, 1)
        x, y = F.col(own), F.col(other)
        rate = (x + y) / (n_own + n_other)
        ratio = 2 * (x * F.log(x / (rate * n_own)) + F.when(y > 0, y * F.log(y / (rate * n_other))).otherwise(0.0))
        sure = counts.where((x > 0) & (x / n_own >= TIMES * y / n_other)).select("term", ratio.alias("ratio")).where(F.col("ratio") >= SURE)
        best = sure.orderBy(F.desc("ratio"), "term").limit(TERMS).collect()
        # A code stands alone: what lies between two of them matches no text.
        gaps = random_words(7, len(best))
        contents.append(b"".join(np.array([r.term for r in best], np.int64)[i : i + 1].tobytes() + gaps[i : i + 1].tobytes() for i in range(len(best))))
    model = ToxicityModel(*contents)
    gains = _gains(texts, model).groupBy("gain").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary")).orderBy("gain").collect()
    counts.unpersist()
    texts.unpersist()
    n_toxic, n_ordinary = sum(r.toxic for r in gains), sum(r.ordinary for r in gains)
    best, below_toxic, below_ordinary = (0.0, math.inf), 0, 0
    for low, high in zip(gains, gains[1:]):
        below_toxic += low.toxic
        below_ordinary += low.ordinary
        right = below_ordinary / max(n_ordinary, 1) - below_toxic / max(n_toxic, 1)
        if right > best[0]:
            best = right, (low.gain + high.gain) / 2
    return ToxicityModel(*contents, threshold=best[1])


def _gains(df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace ``text`` by ``gain``."""
    rest = [c for c in df.columns if c not in ("text", "gain")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in column_steps(batch.column(0)):
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([pa.array(best_gains(part.column(0), model)), *part.columns[1:]], names=["gain", *rest])

    picked = df.select("text", *rest)
    return picked.mapInArrow(run, T.StructType([T.StructField("gain", T.LongType()), *picked.schema.fields[1:]]))


def score_toxicity(df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace ``text`` by ``score``: 0 to 1, at least 0.5 where a window passes the threshold.

    Null and empty texts have no window and so a gain of 0.
    """
    if math.isinf(model.threshold):
        score = F.lit(0.0)
    else:
        score = 1 / (1 + F.exp((F.lit(model.threshold) - F.col("gain")) / model.spread))
    return _gains(df, model).withColumn("score", score).drop("gain")


def held_out(doc_id: str = "doc_id"):
    """Rows never learned from: a fifth, by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents with a model learned from the labelled ones that aren't held out."""
    known = documents.select("doc_id", "text").join(labels.where(~held_out()).select("doc_id", "toxic").where("toxic is not null"), "doc_id")
    scores = score_toxicity(documents.select("doc_id", "text"), fit_toxicity(known))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

"""Join texts whose word 5-grams have a Jaccard similarity of 0.8 or more.

Copies of a text are counted and then stand as one.  MinHash signatures bring
texts that may be alike into families: texts that share a band of values, and
so on along the chain.  Families are compared in blocks of bounded size.  For
each pair, values are compared a few at a time, and the pair is dropped as
soon as the posterior probability that its similarity reaches the threshold is
below a tolerance (BayesLSH).  The rest is verified on the n-grams themselves.
A block returns links per text and a spanning forest, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewell.llm.passages import window_hashes
from tidewell.llm.ragged import hash_runs, mix, offsets_of, random_words
from tidewell.llm.words import Words, column_steps, find_words
from tidewell.operators.graph import connected_components
from tidewell.session import cut_lineage, run_folder

#: Values of a signature, and values of a band: texts at the threshold miss each other in all bands once in 20,000.
VALUES, BAND = 128, 5
#: Values compared before the next look at the posterior.
STEP = 32
#: Texts and n-grams that a block holds, about.
BLOCK_TEXTS, BLOCK_GRAMS = 512, 1_000_000

_FACTORS = (random_words(31, VALUES) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def text_grams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Word n-gram hashes of all texts and their number per text; a shorter text is one n-gram."""
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    grams = window_hashes(words.hashes, size)
    at = np.flatnonzero(text[: len(grams)] == text[size - 1 :])
    counts = np.maximum(words.counts - size + 1, 0)
    short = np.flatnonzero((words.counts > 0) & (counts == 0))
    if not len(short):
        return grams[at], counts
    firsts = offsets_of(words.counts)[:-1]
    whole = [hash_runs(words.hashes[firsts[i] : firsts[i] + words.counts[i]], np.zeros(1, np.int64), words.counts[i : i + 1])[0] for i in short]
    places = offsets_of(counts)[short]
    counts[short] = 1
    return np.insert(grams[at], places, np.array(whole, np.uint64)), counts


def signatures(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Low 16 bits of the MinHash values of each text, a row per text that has n-grams."""
    full = counts[counts > 0]
    out = np.empty((len(full), VALUES), np.uint16)
    if len(full):
        low, starts = (grams >> np.uint64(32)).astype(np.uint32), offsets_of(full)[:-1]
        for k, factor in enumerate(_FACTORS):
            out[:, k] = np.minimum.reduceat(low * factor, starts).astype(np.uint16)
    return out


def least_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """For each number of values compared, the matches below which a pair is dropped.

    With a uniform prior, the similarity reaches t after m matches of n with
    the probability that a binomial variable of n + 1 trials at t is m or less.
    """
    least = {}
    for n in range(STEP, VALUES + 1, STEP):
        below = 0.0
        for m in range(n + 1):
            below += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            if below >= tolerance:
                break
        least[n] = m
    return least


def likely_pairs(left: np.ndarray, right: np.ndarray, least: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that no look at the posterior drops."""
    matches = np.zeros((len(left), len(right)), np.uint8)
    for k in range(STEP):
        matches += left[:, k, None] == right[None, :, k]
    i, j = np.nonzero(matches >= least[STEP])
    count = matches[i, j].astype(np.int64)
    for n in range(2 * STEP, VALUES + 1, STEP):
        step = slice(n - STEP, n)
        for a in range(0, len(i), 1 << 16):
            some = slice(a, a + (1 << 16))
            count[some] += (left[i[some], step] == right[j[some], step]).sum(1)
        alive = count >= least[n]
        i, j, count = i[alive], j[alive], count[alive]
    return i, j


def text_keys(words: Words) -> np.ndarray:
    """A hash of all words of each text; 0 if it has none."""
    full = np.flatnonzero(words.counts)
    keys = np.zeros(len(words.counts), np.int64)
    keys[full] = hash_runs(words.hashes, offsets_of(words.counts)[full], words.counts[full]).view(np.int64)
    return keys


def _sign(documents: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in column_steps(batch.column(0)):
                words = find_words(batch.column(0).slice(a, b - a))
                grams, counts = text_grams(words, size)
                full = np.flatnonzero(words.counts)
                keys = text_keys(words)
                rows = np.zeros(len(counts), np.int64)
                rows[full] = np.arange(len(full))
                signed = signatures(grams, counts)
                none = counts == 0
                data = [None if empty else signed[row].tobytes() for row, empty in zip(rows, none)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(a, b - a), pa.array(keys, mask=none), pa.array(counts), pa.array(data, pa.binary())],
                    names=["doc_id", "text_key", "n_grams", "signature"],
                )

    return documents.select("text", F.col("doc_id").cast("long")).mapInArrow(run, "doc_id long, text_key long, n_grams long, signature binary")


def _chained(texts: DataFrame) -> DataFrame:
    """Edges (a, b) that tie all texts which share a band of values."""

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = random_words(77, BAND)
        for batch in batches:
            if len(batch):
                signed = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, VALUES).astype(np.uint64)
                for band in range(VALUES // BAND):
                    values = signed[:, band * BAND : (band + 1) * BAND] + np.uint64(1)
                    key = mix((values * weights).sum(1, dtype=np.uint64) + np.uint64(band))
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column(0)], names=["band", "text_key"])

    rows = texts.select("text_key", "signature").mapInArrow(bands, "band long, text_key long")
    least = rows.groupBy("band").agg(F.min("text_key").alias("a"), F.max("text_key").alias("most")).where("a < most").select("band", "a")
    return rows.join(least, "band").where("text_key > a").select("a", F.col("text_key").alias("b")).distinct()


def _with_grams(documents: DataFrame, size: int) -> DataFrame:
    """Replace ``text`` by its sorted n-grams, where the text is the one that ``text_key`` means."""
    rest = documents.drop("text")
    names = ["grams", *rest.columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in column_steps(batch.column(0)):
                part = batch.slice(a, b - a)
                words = find_words(part.column(0))
                grams, counts = text_grams(words, size)
                rows = np.flatnonzero((text_keys(words) == part.column(1).to_numpy()) & (counts > 0))
                bounds = offsets_of(counts)
                sets = [np.unique(grams[bounds[i] : bounds[i + 1]]).tobytes() for i in rows]
                columns = [column.take(pa.array(rows)) for column in part.columns[1:]]
                yield pa.RecordBatch.from_arrays([pa.array(sets, pa.binary()), *columns], names=names)

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rest.schema.fields)
    return documents.select("text", *rest.columns).mapInArrow(run, f"grams binary, {kinds}")


def compare_block(table: pa.Table, threshold: float, least: dict[int, int]) -> pa.Table:
    """Links of each text of a pair of blocks, and the least text that it hangs together with.

    Both blocks are the same one where ``low`` equals ``high``.
    """
    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    keys, where = np.unique(table["text_key"].to_numpy(), return_index=True)
    table = table.take(pa.array(where))
    block, copies = table["block"].to_numpy(), table["copies"].to_numpy()
    signed = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(-1, VALUES)
    sets = [np.frombuffer(g, np.uint64) for g in table["grams"].to_pylist()]
    sizes = np.array([len(g) for g in sets])
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    i, j = likely_pairs(signed[left], signed[right], least)
    i, j = left[i], right[j]
    if low == high:
        i, j = i[i < j], j[i < j]
    links, root = np.zeros(len(keys), np.int64), list(range(len(keys)))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    cuts = np.flatnonzero(np.diff(i, prepend=-1))
    for a, b in zip(cuts, np.append(cuts[1:], len(i))):
        one, others = i[a], j[a:b]
        grams = np.concatenate([sets[k] for k in others])
        at = np.minimum(np.searchsorted(sets[one], grams), sizes[one] - 1)
        common = np.add.reduceat(sets[one][at] == grams, offsets_of(sizes[others])[:-1], dtype=np.int64)
        others = others[common >= threshold * (sizes[one] + sizes[others] - common) - 1e-9]
        links[one] += copies[others].sum()
        links[others] += copies[one]
        for k in others.tolist():
            x, y = top(one), top(k)
            root[max(x, y)] = min(x, y)
    tops = keys[[top(x) for x in range(len(keys))]]
    return pa.table({"text_key": keys, "root": tops, "n_links": links})


def _classify(documents: DataFrame, threshold: float, size: int, tolerance: float) -> tuple[DataFrame, DataFrame]:
    """Text key of each document, and class (``component``), smallest id, copies and links of each text."""
    spark = documents.sparkSession
    folder = run_folder(spark, "similar_texts")
    _sign(documents, size).write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    known = signed.where("text_key is not null")
    known.groupBy("text_key").agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("doc_id"), F.min("n_grams").alias("n_grams"), F.min("signature").alias("signature")
    ).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    edges = cut_lineage(_chained(texts))
    chained = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    members = connected_components(edges, chained).select(F.col("node").alias("text_key"), F.col("component").alias("family")).join(texts, "text_key")
    members = cut_lineage(members)
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("n_grams") / BLOCK_GRAMS)).cast("int")
    members = members.join(members.groupBy("family").agg(blocks.alias("blocks")), "family")
    members = members.withColumn("block", F.pmod(F.xxhash64("text_key"), F.col("blocks")).cast("int")).drop("n_grams")

    own = documents.select("text", F.col("doc_id").cast("long").alias("_doc_id"))
    found = own.join(members, F.col("_doc_id").eqNullSafe(F.col("doc_id"))).drop("_doc_id", "doc_id").select("text", "text_key", "copies", "signature", "family", "block", "blocks")
    met = _with_grams(found, size).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "blocks")
    least = least_matches(threshold, tolerance)
    compared = cut_lineage(met.groupBy("family", "low", "high").applyInArrow(lambda t: compare_block(t, threshold, least), "text_key long, root long, n_links long"))

    links = compared.groupBy("text_key").agg(F.sum("n_links").alias("n_links"))
    tied = compared.where("root < text_key").select(F.col("root").alias("a"), F.col("text_key").alias("b")).distinct()
    owner = connected_components(tied, texts.select(F.col("text_key").alias("node"))).withColumnRenamed("node", "text_key")
    return signed, owner.join(texts.select("text_key", "doc_id", "copies"), "text_key").join(links, "text_key", "left")


def similar_classes(documents: DataFrame, threshold: float = 0.8, size: int = 5, tolerance: float = 1e-5) -> DataFrame:
    """Class and number of links of each document: (doc_id, class_id, n_links).

    A link is another document whose n-grams have a similarity of at least
    ``threshold``; copies count each.  Documents that links tie together are a
    class, named by its smallest ``doc_id``.  Words are parted by white space
    and unchanged.  A document without words (a null text, too) has no links
    and is a class of its own.
    """
    signed, ranked = _classify(documents, threshold, size, tolerance)
    first = ranked.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    result = ranked.join(first, "component").select("text_key", "class_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("doc_id", "text_key").join(result, "text_key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def first_of_classes(documents: DataFrame, threshold: float = 0.8, size: int = 5, tolerance: float = 1e-5) -> DataFrame:
    """One document of each class of ``similar_classes``: that with the smallest id.

    Different texts under one id are told apart.  Documents without words stay,
    each id once, and so do all documents without an id.
    """
    signed, ranked = _classify(documents, threshold, size, tolerance)
    first = F.min(F.struct("doc_id", "text_key")).alias("first")
    kept = ranked.where("doc_id is not null").groupBy("component").agg(first).select("first.*")
    kept = kept.union(signed.where("text_key is null and doc_id is not null").select("doc_id", "text_key").distinct())
    kept = kept.select(F.col("doc_id").alias("_first_id"), F.col("text_key").alias("_first_key"))

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in column_steps(batch.column(0)):
                part = batch.slice(a, b - a)
                words = find_words(part.column(0))
                keys = pa.array(text_keys(words), mask=words.counts == 0)
                yield pa.RecordBatch.from_arrays([keys, *part.columns], names=["_key", *part.schema.names])

    named = documents.where("doc_id is not null").select("text", *(c for c in documents.columns if c != "text"))
    keyed = T.StructType([T.StructField("_key", T.LongType()), *named.schema.fields])
    same = (F.col("doc_id").cast("long") == F.col("_first_id")) & F.col("_key").eqNullSafe(F.col("_first_key"))
    found = named.mapInArrow(key, keyed).join(kept, same, "left_semi").dropDuplicates(["doc_id", "_key"])
    return found.select(*documents.columns).union(documents.where("doc_id is null"))

"""Find benchmark passages in documents by winnowed fingerprints.

A window is a run of consecutive words of a benchmark item.  Of the word
n-grams in a window, the one with the smallest hash stands for it, so a
document window and an item window with the same words have the same
fingerprint, and neighbouring windows mostly share one.  Documents are
searched for fingerprints of the benchmark first; where one is found, it is
extended to the windows that it stands for, and these are compared word by
word.  No shared window can be missed.

All steps are Spark SQL functions.  Only hashes of benchmark fingerprints are
broadcast, in blocks of bounded size; the documents are read once per block.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.session import run_folder

#: Words of a window.
WINDOW = 10
#: Fingerprints that are broadcast at a time: some 200 MB on an executor.
BLOCK = 4_000_000

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def lower_ascii(word: Column) -> Column:
    """A-Z in lower case; all other letters stay as they are."""
    return F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(
        F.translate(word, _CAPITALS, _CAPITALS.lower()))


def words_of(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII signs, A-Z in lower case; none for a null."""
    runs = F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN_WORDS), "")
    return F.transform(runs, lower_ascii)


def _over_runs(values: Column, length: int, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` over each run of ``length`` values, by joining shorter runs that may overlap."""

    def longer(step: int) -> Callable[[Column], Column]:
        return lambda v: F.zip_with(F.slice(v, 1, F.size(v) - step), F.slice(v, step + 1, F.size(v)), combine)

    done = 1
    while done < length:
        step = min(done, length - done)
        values = _let(values, longer(step))
        done += step
    return values


def fingerprints(words: Column, size: int) -> Column:
    """For each window of ``size`` words, the smallest hash of its n-grams of half that size."""
    gram = -(-size // 2)
    grams = _over_runs(F.transform(words, lambda w: F.xxhash64(w)), gram, lambda a, b: F.xxhash64(a, b))
    return F.when(F.size(words) >= size, _over_runs(grams, size - gram + 1, lambda a, b: F.least(a, b))).otherwise(F.array().cast("array<bigint>"))


def _runs(words: Column, size: int) -> Column:
    """Neighbouring windows with the same fingerprint: its hash, the first and the last of them, from 1."""

    def runs(marks: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.size(marks)), lambda i: (i == 1) | (marks[i - 1] != F.get(marks, i - 2)))
        return _let(starts, lambda s: F.transform(s, lambda first, k: F.struct(
            F.lit(size).alias("size"), marks[first - 1].alias("mark"), first.alias("first"),
            (F.coalesce(F.get(s, k + 1), F.size(marks) + 1) - 1).alias("last"))))

    return _let(fingerprints(words, size), lambda marks: F.when(F.size(marks) > 0, runs(marks)))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each different window of the benchmark: its words, number of words, fingerprint and items.

    An item of fewer than ``window`` words is one window; one without words has none.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    size = F.least(F.lit(window), F.size("words"))
    marks = F.coalesce(*[F.when(size == n, fingerprints(F.col("words"), n)) for n in range(1, window + 1)])
    marked = items.select("item_id", "words", size.alias("size"), F.posexplode(marks).alias("at", "mark"))
    text = F.array_join(F.slice("words", F.col("at") + 1, F.col("size")), " ")
    return marked.groupBy(text.alias("window"), "size", "mark").agg(F.collect_set("item_id").alias("items"))


def _found(documents: DataFrame, marks: DataFrame, sizes: list[int], first_block: bool) -> DataFrame:
    """Document windows whose fingerprint is in ``marks``; the first block also has a row per document (start 0)."""
    whole = F.array(F.struct(F.lit(0).alias("size"), F.lit(0).cast("long").alias("mark"), F.lit(0).alias("first"), F.lit(0).alias("last")))
    parts = [F.coalesce(_runs(F.col("words"), n), F.array().cast("array<struct<size:int,mark:bigint,first:int,last:int>>")) for n in sizes]
    worded = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.explode(F.array(words_of(F.col("text")))).alias("words"))
    runs = worded.select("doc_id", "text_key", "words", F.size("words").alias("n_words"), F.inline(F.concat(whole, *parts) if first_block else F.concat(*parts)))
    known = runs.join(F.broadcast(marks.withColumn("known", F.lit(True))), "mark", "left").where(F.col("known") | (F.col("size") == 0))
    starts = known.select("doc_id", "text_key", "n_words", "size", "words", F.explode(F.sequence("first", "last")).alias("start"))
    text = F.when(F.col("size") > 0, F.array_join(F.slice("words", F.greatest("start", F.lit(1)), F.col("size")), " "))
    return starts.select("doc_id", "text_key", "n_words", "start", "size", text.alias("window"))


def _covered(spans: Column) -> Column:
    """Number of words in a union of spans (start, end), the end not included."""
    none = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))
    return F.aggregate(F.array_sort(spans), none, lambda a, s: F.struct(
        F.greatest(a["end"], s["end"]).alias("end"),
        (a["words"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["start"]))).alias("words")), lambda a: a["words"])


def contaminated_words(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, block: int = BLOCK) -> DataFrame:
    """How much of each document stands in the benchmark: doc_id, n_words, n_hit and the ``items`` found.

    A word is hit if it lies in a run of ``window`` words (or a whole shorter
    item) that also stands in an item.  ``documents`` has doc_id and text,
    ``benchmark`` has item_id and text; other columns don't matter.  A null
    or empty text has no words.  Repeated rows give a row each.  An item
    without an id counts for ``n_hit``, but not among ``items``.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "contamination")
    benchmark_windows(benchmark, window).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    sizes = sorted(r.size for r in windows.select(F.col("size").alias("size")).distinct().collect())
    marks = windows.select("mark").distinct()
    n_blocks = max(1, -(-marks.count() // block))
    blocks = [marks.where(F.pmod("mark", F.lit(n_blocks)) == k) for k in range(n_blocks)]
    found = reduce(DataFrame.unionByName, [_found(documents.select("doc_id", "text"), b, sizes, k == 0) for k, b in enumerate(blocks)])
    found.write.parquet(f"{folder}/found")
    stored = spark.read.parquet(f"{folder}/found")
    hits = stored.where("size > 0").join(windows.select("window", "items"), "window")
    wholes = stored.where("size = 0").withColumn("items", F.lit(None).cast(windows.schema["items"].dataType))
    rows = hits.select(*wholes.columns).unionByName(wholes)
    span = F.when(F.col("size") > 0, F.struct(F.col("start"), (F.col("start") + F.col("size")).alias("end")))
    per_text = rows.groupBy("doc_id", "text_key").agg(
        F.max("n_words").cast("long").alias("n_words"), F.count_if(F.col("size") == 0).alias("copies"),
        F.collect_set(span).alias("spans"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    one_each = per_text.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return one_each.select("doc_id", "n_words", _covered(F.col("spans")).alias("n_hit"), "items")


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, those that stand in the benchmark, and the items found, as a digest."""
    found = contaminated_words(documents, benchmark)
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names.cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))

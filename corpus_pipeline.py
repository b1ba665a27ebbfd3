"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, data_dir) and
returns the documents that it keeps; the last returns their places in
training sequences.  ``run`` writes each result as Parquet and reads it again
for the next step, so a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm import language, packing, passages, similar_texts, toxicity
from tidewell.llm.jobs import tokenizer_file
from tidewell.session import read_table, run_folder

#: A text of which no language knows this share of n-grams is none, if it has enough n-grams to judge.
LEAST_LANGUAGE, ENOUGH_GRAMS = 0.2, 30


def _row(docs: DataFrame, *but: str) -> Column:
    """All columns of a document in one, so that none can clash with what an operator adds."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in but]).alias("_row")


def _columns(docs: DataFrame, **changed: Column) -> list[Column]:
    """The columns of ``docs`` from ``_row``, but for those that a stage has changed."""
    return [changed.get(c, F.col(f"_row.`{c}`")).alias(c) for c in docs.columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects; it learns from the labelled ones.

    Null and empty texts hold nothing toxic, so they stay.
    """
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").where("toxic is not null")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.score_toxicity(docs.select("text", _row(docs)), model).where("score < 0.5").select(*_columns(docs))


def drop_unknown_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and those in no language that the corpus has.

    Null and empty texts go.  A text of a few words can miss a language's
    common n-grams by chance, so it stays.
    """
    named = language.identify_language(docs.select("text", _row(docs)), language.fit_languages(docs))
    spoken = (F.col("score") >= LEAST_LANGUAGE) | (F.col("n_grams") < ENOUGH_GRAMS)
    return named.where((F.col("lang_pred") != "und") & spoken).select(*_columns(docs))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class.

    Documents without words (null and empty texts, too) are similar to none.
    """
    kept = similar_texts.first_of_classes(docs.select("doc_id", "text", _row(docs, "text")))
    return kept.select(*_columns(docs, text=F.col("text")))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that appear earlier, and drop documents of which nothing is left.

    Documents without words go, too.
    """
    cleaned = passages.remove_repeated_passages(docs.select("doc_id", "text", _row(docs, "text"))).where("n_words > n_removed")
    return cleaned.select(*_columns(docs, text=F.col("text"), n_chars=F.length("text").cast("long")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; a null or empty text is its end sign alone."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

"""Text-data jobs over a folder of tables, one function each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidewell.llm import bpe, contamination, fingerprints, graph_search, language, packing, passages, similar_texts, toxicity, web_archive, whitening
from tidewell.llm import training_order as order
from tidewell.session import read_table


def tokenizer_file() -> str:
    """The byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffled training shards of all documents: one row per sequence."""
    return order.training_order(read_table(spark, data_dir, "documents"), tokenizer_file())


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of each document."""
    return similar_texts.similar_classes(read_table(spark, data_dir, "documents"))


def edited_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document, compared with an edited version and the next document."""
    return fingerprints.edited_fingerprints(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all web pages and read them back through the capture index."""
    return web_archive.archived_pages(read_table(spark, data_dir, "pages"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of each document and the text they decode to, as digests."""
    return bpe.token_round_trip(read_table(spark, data_dir, "documents"), tokenizer_file())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document."""
    return language.predicted_languages(read_table(spark, data_dir, "documents"))


def unique_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that appear earlier."""
    return passages.unique_words(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return graph_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document."""
    return toxicity.toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file())


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their first eight principal components, whitened."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in the benchmark, and in which items."""
    return contamination.contamination_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

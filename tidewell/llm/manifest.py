"""A Merkle manifest of documents: proof that a copy of the data is the same, document by document.

Each document is a leaf.  The leaves of a source, in order of their ids, form
a tree in which every node stands for ``FANOUT`` neighbouring ones; the roots
of the sources form another such tree, whose root stands for all documents.

Nodes are labelled with the interval of leaf ranks that they cover.  A node's
parent is the node one level up whose interval contains its own, found in the
bucket of ranks that both lie in, and its siblings are what is left of the
parent's interval without its own.  So a tree is a table, a level is one
aggregate, and paths are found by joins that get ``FANOUT`` times smaller with
each level, however unevenly documents are spread over sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.operators.ranking import null_safe_join, rank_within
from tidewell.session import cut_lineage, run_folder

#: Nodes that one parent covers.
FANOUT = 16

_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """Hexadecimal SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(text: str = "text") -> Column:
    """Digest of a document: length and value of each field, or ``-`` for a null."""
    values = [F.col(text if name == "text" else name).cast("string") for name in _FIELDS]
    return digest(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """Group nodes of each tree into intervals of ``width`` leaf ranks.

    ``nodes`` has tree, size (leaves of the tree), low, high, digest, and
    ``extra`` to carry along.  A tree's only leaf is its root as it is.
    """
    members = F.array_sort(F.collect_list(F.struct("low", "high", "digest", "extra")))
    grouped = nodes.groupBy("tree", F.floor(F.col("low") / width).alias("bucket")).agg(F.max("size").alias("size"), members.alias("members"))
    joined = F.sha2(F.array_join(F.col("members.digest"), "").cast("binary"), 256)
    return grouped.select(
        "tree", "size", "members", F.col("members")[0]["low"].alias("low"), F.element_at("members", -1)["high"].alias("high"),
        F.when(F.col("size") == 1, F.col("members")[0]["digest"]).otherwise(joined).alias("digest"))


def _beside(member: Column) -> Column:
    """The siblings of ``member``, joined: those before it and those after it."""
    before = F.filter("members", lambda m: m["high"] <= member["low"])
    after = F.filter("members", lambda m: m["low"] >= member["high"])
    return F.struct(F.array_join(F.transform(before, lambda m: m["digest"]), "").alias("before"),
                    F.array_join(F.transform(after, lambda m: m["digest"]), "").alias("after"))


_NO_PATH = "array<struct<before:string,after:string>>"


def tree_blocks(leaves: DataFrame) -> DataFrame:
    """Build all trees of ``leaves`` (tree, size, rank, digest, extra).

    Returns the lowest inner nodes: tree, size, their members, the root's
    digest and ``above``, the siblings of the node and of each ancestor.
    """
    nodes = leaves.select("tree", "size", F.col("rank").alias("low"), (F.col("rank") + 1).alias("high"), "digest", "extra")
    levels = [cut_lineage(_parents(nodes, FANOUT))]
    largest = levels[0].agg(F.max("size")).first()[0] or 0
    width = FANOUT
    while width < largest:
        width *= FANOUT
        below = levels[-1].where(F.col("size") > width // FANOUT).withColumn("extra", F.lit(None).cast("int"))
        levels.append(cut_lineage(_parents(below, width)))
    paths = None
    for number in range(len(levels) - 1, -1, -1):
        width = FANOUT ** (number + 1)
        roots = levels[number].where(F.col("size") <= width).withColumn("root", F.col("digest")).withColumn("above", F.array().cast(_NO_PATH))
        if paths is not None:
            up = paths.select("tree", F.floor(F.col("low") / (width * FANOUT)).alias("bucket"), F.col("low").alias("from"), F.col("high").alias("to"),
                              F.col("members").alias("around"), "root", F.col("above").alias("higher"))
            inner = levels[number].where(F.col("size") > width).withColumn("bucket", F.floor(F.col("low") / (width * FANOUT)))
            held = null_safe_join(inner, up, ["tree", "bucket"]).where((F.col("low") >= F.col("from")) & (F.col("high") <= F.col("to")))
            own = held.withColumn("own", F.col("members")).withColumn("members", F.col("around"))
            beside = own.withColumn("above", F.concat(F.array(_beside(F.struct("low", "high"))), "higher")).withColumn("members", F.col("own"))
            roots = roots.unionByName(beside.select(*roots.columns))
        paths = roots
    return paths


def _fold(start: Column, path: Column) -> Column:
    """The root that follows from a digest and the siblings on its path."""
    return F.aggregate(path, start, lambda d, s: F.sha2(F.concat(s["before"], d, s["after"]).cast("binary"), 256))


def verify_documents(documents: DataFrame, received: str = "text") -> DataFrame:
    """Build the manifest of ``documents`` and check the text in column ``received`` against it.

    Returns a row per document: doc_id, leaf, subroot (root of its source),
    root, proof_sha256 (digest of all siblings on its path, lowest level
    first), folded_root (the root that follows from the received text and
    those siblings) and verified, whether both roots are equal.

    A null in any field is a value of its own, unlike an empty text.  Nulls
    come first in the order of sources and of ids; documents of a source with
    equal ids are ordered by their digests, so repeated rows are neighbouring
    leaves.  Other columns don't count.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "manifest")
    # Texts are read once; from here on, digests stand for them.
    documents.select("doc_id", F.col("source").cast("string").alias("tree"), leaf_digest().alias("digest"), leaf_digest(received).alias("received")) \
        .write.parquet(f"{folder}/leaves")
    ranked = rank_within(spark.read.parquet(f"{folder}/leaves"), ["tree"], ["doc_id", "digest", "received"], rank_col="rank", size_col="size")
    blocks = cut_lineage(tree_blocks(ranked.withColumn("extra", F.struct("doc_id", "received"))))
    sources = rank_within(blocks.groupBy("tree").agg(F.first("root").alias("digest")), [], ["tree"], rank_col="rank", size_col="size")
    top = tree_blocks(sources.select(F.lit(0).alias("tree"), "size", "rank", "digest", F.struct("tree").alias("extra")))
    subroots = top.select("root", "size", "members", "above", F.explode("members").alias("member")).select(
        F.col("member.extra.tree").alias("tree"), F.col("root").alias("whole"),
        F.when(F.col("size") > 1, F.concat(F.array(_beside(F.col("member"))), "above")).otherwise(F.col("above")).alias("beyond"))
    placed = null_safe_join(blocks, subroots, ["tree"]).select(
        "size", "members", F.col("root").alias("subroot"), F.col("whole").alias("root"), F.concat("above", "beyond").alias("above"))
    leaves = placed.select("*", F.explode("members").alias("member"))
    paths = leaves.select("member", "subroot", "root", F.when(F.col("size") > 1, F.concat(F.array(_beside(F.col("member"))), "above")).otherwise(F.col("above")).alias("path"))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    return paths.select(
        F.col("member.extra.doc_id").alias("doc_id"), F.col("member.digest").alias("leaf"), "subroot", "root",
        F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"), _fold(F.col("member.extra.received"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))

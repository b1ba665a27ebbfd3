"""Bridges and components of small made-up graphs against plain searches."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tidewell.operators import graph
from tidewell.session import cut_step


def reach(start, links):
    """All nodes that ``links`` connect with ``start``."""
    near = {}
    for a, b in links:
        near.setdefault(a, []).append(b)
        near.setdefault(b, []).append(a)
    seen, todo = {start}, [start]
    while todo:
        new = [n for n in near.get(todo.pop(), []) if n not in seen]
        seen.update(new)
        todo += new
    return seen


def search(links):
    """Remove each link in turn and see what is still connected."""
    for a, b in links:
        rest = links - {(a, b)}
        if b not in (part := reach(a, rest)):
            yield a, b, min(len(part), len(reach(b, rest)))


def shapes():
    rng = random.Random(6)
    yield "random", {tuple(sorted(rng.sample(range(60), 2))) for _ in range(55)}
    star = {(0, i) for i in range(1, 80)}
    yield "star, ring and chain", star | {(i, i + 1) for i in range(100, 140)} | {(100, 140), (5, 120)} | {(i, i + 1) for i in range(200, 290)} | {(1, 2)}
    yield "dense", {(j, i) for i in range(9) for j in range(i)}
    yield "none", set()


def test_components_around_a_hub(spark, monkeypatch):
    """A third of all nodes hang on one node, whose links are more than a task should hold."""
    monkeypatch.setattr(graph, "TASK_ROWS", 20)
    links = {(7, i) for i in range(8, 60)} | {(i, i + 1) for i in range(100, 160)} | {(0, 7)}
    edges = spark.createDataFrame(sorted(links), "a long, b long").repartition(4)
    got = {r.node: r.component for r in graph.connected_components(edges, graph.nodes_of(edges, "a", "b")).collect()}
    assert got == {n: min(reach(n, links)) for link in links for n in link}


@pytest.mark.parametrize("name,links", list(shapes()), ids=[n for n, _ in shapes()])
def test_bridges(spark, name, links):
    edges = spark.createDataFrame(sorted(links), "a long, b long").repartition(3)
    assert sorted(map(tuple, graph.bridges(edges).collect())) == sorted(search(links))


def test_frequent_keys_are_joined_where_they_are(spark, monkeypatch):
    """A key with a third of all rows isn't shuffled, and no row is lost or doubled."""
    monkeypatch.setattr(graph, "TASK_ROWS", 50)
    rows = spark.createDataFrame([(0 if i % 3 == 0 else i, i) for i in range(300)], "k long, v long")
    facts = rows.groupBy("k").count().withColumnRenamed("count", "n")
    joined = graph.spread_join(rows, facts, "k", "n", 300)
    assert sorted((r.k, r.v, r.n) for r in joined.collect()) == sorted((0 if i % 3 == 0 else i, i, 100 if i % 3 == 0 else 1) for i in range(300))


def test_stored_rounds_have_the_size_they_take(spark, capsys):
    """Joins and unions of stored rounds neither inflate the size that Spark plans with nor add up partitions."""
    rows = spark.range(100).select("id", F.col("id").alias("v"))
    for _ in range(6):
        rows = cut_step(rows.join(rows.select("id", F.col("v").alias("w")), "id").select("id", "v"))
        rows = cut_step(rows.where("id < 50").unionByName(rows.where("id >= 50")))
    rows.explain(mode="cost")
    size, unit = re.search(r"sizeInBytes=(\S+) (\w+)", capsys.readouterr().out).groups()
    assert unit in ("B", "KiB") and float(size) < 1e4
    assert rows.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert rows.count() == 100


def test_small_facts_are_not_broadcast(spark, capsys):
    """A loop may join them hundreds of times; each broadcast would pass through Spark's driver."""
    rows = spark.range(300).select(F.col("id").alias("k"))
    graph.spread_join(rows, rows.groupBy("k").agg(F.count("k").alias("n")), "k", "n", 300).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan

"""Nearest neighbours by inner product with a small-world graph per shard.

Vectors are dealt into shards of bounded size.  A shard's index is a hierarchy
of graphs, thinner towards the top, each stored as one flat array of
neighbours.  Every node has a neighbour that rises to the next level or rises
itself, so each tight group of vectors is known there, and risen nodes keep the
links between groups that they get there.  A search enters at the top and keeps
the best vectors found so far at each level; many queries walk in step, so that
a step is one array operation.  The results of all shards are
merged.

Equal vectors stand as one node with their smallest ids, as many as a result
can need.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewell.llm.ragged import mix
from tidewell.session import run_folder

#: Vectors of a shard, and queries that a task answers with one copy of its index, about.
SHARD, BLOCK = 16_384, 16_384
#: Queries that walk in step.
QUERIES = 1024
#: Neighbours chosen for a node; others may choose it, too, up to twice as many in all.
NEIGHBOURS = 24
#: Vectors that a search keeps in view, at the bottom and at the levels above.
VIEW, VIEW_ABOVE = 256, 8
#: Nodes whose neighbours a query looks at in one step.
AT_ONCE = 4


def _level_graph(points: np.ndarray) -> np.ndarray:
    """Neighbours of each point (-1: none), chosen so that they lie in different directions."""
    n = len(points)
    out = np.full((n, 2 * NEIGHBOURS), -1, np.int32)
    near = min(n - 1, 3 * NEIGHBOURS)
    if near < 1:
        return out
    for a in range(0, n, 512):
        own = points[a : a + 512]
        rows = np.arange(len(own))[:, None]
        like = own @ points.T
        like[rows[:, 0], a + rows[:, 0]] = -np.inf
        close = np.argpartition(-like, near - 1, axis=1)[:, :near]
        close = close[rows, np.argsort(-like[rows, close], axis=1)]
        own_like = like[rows, close]
        among = points[close] @ points[close].transpose(0, 2, 1)
        kept = np.zeros(close.shape, bool)
        for k in range(near):
            kept[:, k] = ~(kept & (among[:, k] > own_like[:, k, None])).any(1) & (kept.sum(1) < NEIGHBOURS)
        # Room that is left goes to the nearest of the others.
        order = np.argsort(~kept, axis=1, kind="stable")[:, :NEIGHBOURS]
        out[a : a + 512, : order.shape[1]] = close[rows, order]
    source, target = np.repeat(np.arange(n), NEIGHBOURS), out[:, :NEIGHBOURS].ravel()
    source, target = source[target >= 0], target[target >= 0]
    mutual = (out[target, :NEIGHBOURS] == source[:, None]).any(1)
    source, target = source[~mutual], target[~mutual]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    fits = place < NEIGHBOURS
    out[target[fits], NEIGHBOURS + place[fits]] = source[fits]
    return out


def _risers(near: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Points that rise, in ascending order: each point rises or is a neighbour of one that does."""
    known, out = np.zeros(len(near) + 1, bool), []
    for point in order.tolist():
        if not known[point]:
            out.append(point)
            known[near[point]] = True
    return np.sort(np.array(out, np.int64))


def build_graph(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels from the bottom up: the nodes of each, and their neighbours as node numbers."""
    norms = (vectors.astype(float) ** 2).sum(1)
    # One more component makes all lengths equal: near by angle is then near by inner product.
    points = np.column_stack([vectors, np.sqrt(np.maximum(norms.max() - norms, 0))]).astype(np.float32)
    height = mix(np.arange(len(vectors), dtype=np.uint64) + np.uint64(1))
    nodes, levels = np.arange(len(vectors)), []
    while True:
        near = _level_graph(points[nodes])
        full = np.full((len(vectors), near.shape[1]), -1, np.int32)
        full[nodes] = np.where(near >= 0, nodes[near], -1)
        levels.append((nodes.astype(np.int32), full))
        nodes = nodes[_risers(near, np.argsort(height[nodes]))]
        if len(nodes) < 2:
            break
    return [(nodes, _with_links(near, above)) for (nodes, near), (_, above) in zip(levels, levels[1:])] + levels[-1:]


def _with_links(near: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Neighbours at one level, and those that risen nodes have at the next one, each once."""
    risen = np.flatnonzero((above >= 0).any(1))
    more = np.full_like(above, -1)
    more[risen] = np.where((above[risen, :, None] == near[risen, None]).any(2), -1, above[risen])
    return np.hstack([near, more])


def walk(vectors: np.ndarray, near: np.ndarray, queries: np.ndarray, entry: np.ndarray, view: int) -> tuple[np.ndarray, np.ndarray]:
    """Best nodes that each query finds from its entry nodes, with their inner products."""
    n_queries, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n_queries, len(vectors) + 1), bool)
    seen[:, -1] = True  # number -1: no neighbour
    seen[rows, entry] = True
    best = np.full((n_queries, view), -1, np.int64)
    best[:, : entry.shape[1]] = entry[:, :view]
    score = np.where(best >= 0, np.einsum("qd,qkd->qk", queries, vectors[best]), -np.inf)
    open_ = best >= 0
    active, last = np.arange(n_queries), np.empty((n_queries, len(vectors)), np.int32)
    at_once = min(AT_ONCE, view)
    while len(active):
        waiting = np.where(open_[active], score[active], -np.inf)
        choice = np.argpartition(-waiting, at_once - 1, axis=1)[:, :at_once]
        going = np.take_along_axis(waiting, choice, 1) > -np.inf
        some = going.any(1)
        active, choice, going = active[some], choice[some], going[some]
        if not len(active):
            break
        open_[active[:, None], choice] = False
        found = np.where(going[:, :, None], near[best[active[:, None], choice]], -1).reshape(len(active), -1)
        row, at = np.nonzero(~seen[active[:, None], found])
        node = found[row, at]
        # Nodes that several of the chosen ones name count once.
        last[active[row], node] = np.arange(len(row))
        once = last[active[row], node] == np.arange(len(row))
        row, node = row[once], node[once]
        seen[active[row], node] = True
        new = np.einsum("nd,nd->n", queries[active[row]], vectors[node])
        better = new > score[active].min(1)[row]
        row, node, new = row[better], node[better], new[better]
        if not len(row):
            continue
        changed, first, count = np.unique(row, return_index=True, return_counts=True)
        own, place = np.repeat(np.arange(len(changed)), count), np.arange(len(row)) - np.repeat(first, count)
        active_in = active[changed]
        nodes = np.hstack([best[active_in], np.full((len(changed), count.max()), -1)])
        scores = np.hstack([score[active_in], np.full((len(changed), count.max()), -np.inf, score.dtype)])
        opens = np.hstack([open_[active_in], np.zeros((len(changed), count.max()), bool)])
        nodes[own, view + place], scores[own, view + place], opens[own, view + place] = node, new, True
        top = np.argpartition(-scores, view - 1, axis=1)[:, :view]
        best[active_in], score[active_in], open_[active_in] = (np.take_along_axis(x, top, 1) for x in (nodes, scores, opens))
    return best, score


def search_graph(vectors: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray, view: int) -> np.ndarray:
    """Nodes near each query, -1 where there are fewer than ``view``."""
    entry = np.repeat(levels[-1][0][:1].astype(np.int64)[None], len(queries), 0)
    for _, near in levels[:0:-1]:
        found, score = walk(vectors, near, queries, entry, VIEW_ABOVE)
        entry = np.take_along_axis(found, np.argsort(-score, axis=1, kind="stable"), 1)
    found, score = walk(vectors, levels[0][1], queries, entry, view)
    return np.where(score > -np.inf, found, -1)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy()
    return flat.reshape(len(column), -1)


def usable(vector: str):
    """Whether a vector has components, all finite and not all zero."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, view: int = VIEW) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each query.

    Both tables have (vec_id, embedding).  Returns query_id, rank (from 1),
    vec_id and the score in double precision; equal scores rank by vec_id.  A
    row doesn't find its own id.  Vectors that are null, zero or hold null or
    non-finite components take no part, and only vectors of equal length meet.
    Repeated rows count once.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "graph_search")
    kind = T.ArrayType(T.FloatType())
    rows = vectors.select("vec_id", F.col("embedding").cast(kind).alias("embedding")).where(usable("embedding")).distinct()
    few = rows.withColumn("n", F.expr("row_number() over (partition by embedding order by vec_id)")).where(F.col("n") <= k + 1)
    nodes = few.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    nodes.withColumn("size", F.size("embedding")).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    # One row per length of vector.
    shards = [(r["size"], -(-r["count"] // SHARD)) for r in nodes.groupBy("size").count().collect()]
    if not shards:
        shards = [(0, 1)]
    n_shards = F.create_map(*(F.lit(x) for pair in shards for x in pair))[F.col("size")]
    nodes = nodes.withColumn("shard", F.pmod(F.xxhash64("embedding"), n_shards).cast("int"))

    def build(table: pa.Table) -> pa.Table:
        own = _matrix(table["embedding"])
        levels = build_graph(own)
        return pa.table(
            {
                "size": pa.array([own.shape[1]], pa.int32()),
                "shard": pa.array([table["shard"][0].as_py()], pa.int32()),
                "vectors": [own.tobytes()],
                "ids": [table["ids"].to_pylist()],
                "levels": [[near.tobytes() for _, near in levels]],
                "members": [[members.tobytes() for members, _ in levels]],
            }
        )

    nodes.groupBy("size", "shard").applyInArrow(
        build, "size int, shard int, vectors binary, ids array<array<long>>, levels array<binary>, members array<binary>"
    ).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")

    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("embedding").cast(kind).alias("query")).where(usable("query")).distinct().withColumn("size", F.size("query"))
    blocks = max(1, -(-asked.count() // BLOCK))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id", "query"), F.lit(blocks)).cast("int"))
    asked = asked.where(n_shards.isNotNull()).withColumn("shard", F.explode(F.sequence(F.lit(0), (n_shards - 1).cast("int"))))
    placed = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    kinds = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def search(asked: pa.Table, index: pa.Table) -> pa.Table:
        if not len(asked) or not len(index):
            return kinds.empty_table()
        row = {c: index[c][0].as_py() for c in index.column_names}
        own = np.frombuffer(row["vectors"], np.float32).reshape(-1, asked["size"][0].as_py())
        levels = [(np.frombuffer(m, np.int32), np.frombuffer(near, np.int32).reshape(len(own), -1)) for m, near in zip(row["members"], row["levels"])]
        return pa.concat_tables([answer(asked.slice(a, QUERIES), own, levels, row["ids"]) for a in range(0, len(asked), QUERIES)])

    def answer(asked: pa.Table, own: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]], ids_of: list[list[int]]) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        wanted = _matrix(asked["query"])
        near = search_graph(own, levels, wanted, max(view, k + 1))
        exact = np.einsum("qd,qkd->qk", wanted.astype(float), own[near].astype(float))
        exact[near < 0] = -np.inf
        for query, nodes, scores in zip(asked["query_id"].to_pylist(), near, exact):
            left = k
            order = np.argsort(-scores, kind="stable")
            last = -np.inf
            for at in order.tolist():
                if scores[at] == -np.inf or left <= 0 and scores[at] < last:
                    break
                ids = [i for i in ids_of[nodes[at]] if i != query][:k]
                found.extend((query, i, float(scores[at])) for i in ids)
                left -= len(ids)
                last = scores[at]
        return pa.table([pa.array([f[c] for f in found], field.type) for c, field in enumerate(kinds)], schema=kinds)

    keys = ("size", "shard", "block")
    found = asked.groupBy(*keys).cogroup(placed.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.expr("row_number() over (partition by query_id order by score desc, vec_id)")
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

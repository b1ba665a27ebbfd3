"""Random forests whose trees grow until their leaves are pure, on tables of any size.

Such trees have about as many leaves as rows, so they are never gathered in
one place.  While a node has many rows, its split is found from sums over the
whole table.  Below that, the rows of each node go to a task that grows the
rest of the tree there.  Rows to predict take the same way, with no weight.

Splits minimise the squared error.  For labels 0 and 1 that is half the Gini
impurity, so the same trees classify; a leaf then holds the share of label 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from tidewell.session import cut_lineage

#: Values of a feature are told apart by this many ranges with equally many rows.
BINS = 32
#: A node with at most this many sampled rows is grown to the end in one task.
NODE_ROWS = 250_000
#: Copies of rows, one for each tree, that a task gets on average at most.
TASK_COPIES = 10_000_000

# How likely a row is drawn at most 0, 1, 2, ... times.
_TIMES = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 17)]))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit hashes of 64-bit numbers."""
    with np.errstate(over="ignore"):
        x = (x + np.uint64(0x9E3779B97F4A7C15)).astype(np.uint64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Top:
    """The nodes of one tree that were split over the whole table, and the nodes below them."""

    node: list[int] = field(default_factory=lambda: [1])  # the children of i are 2 i and 2 i + 1
    value: list[float] = field(default_factory=lambda: [0.0])
    child: list[int] = field(default_factory=lambda: [0])  # place of the first child, 0 if there is none
    feature: list[int] = field(default_factory=lambda: [0])
    cut: list[int] = field(default_factory=lambda: [0])
    gain: list[float] = field(default_factory=lambda: [0.0])
    open: list[int] = field(default_factory=lambda: [0])  # places of nodes that are still too large
    leaves: set[int] = field(default_factory=set)

    def split(self, at: int, feature: int, cut: int, gain: float, values: tuple[float, float]) -> int:
        self.child[at], self.feature[at], self.cut[at], self.gain[at] = len(self.node), feature, cut, gain
        for side in (0, 1):
            self.node.append(2 * self.node[at] + side)
            self.value.append(values[side])
            for names in (self.child, self.feature, self.cut, self.gain):
                names.append(0)
        return self.child[at]

    def places(self, codes: np.ndarray) -> np.ndarray:
        """Where each row ends among these nodes."""
        child, feature, cut = np.array(self.child), np.array(self.feature), np.array(self.cut)
        at, row = np.zeros(len(codes), np.int64), np.arange(len(codes))
        while (down := child[at] > 0).any():
            at = np.where(down, child[at] + (codes[row, feature[at]] > cut[at]), at)
        return at


@dataclass
class Forest:
    """How the trees grow.  With ``folds``, each fold has ``trees`` of its own, which don't learn from its rows."""

    features: list[str]
    trees: int
    depths: list[int]
    tried: int
    seed: int
    folds: int = 1
    cuts: list[np.ndarray] = field(default_factory=list)
    least: float = 0.0  # smaller gains are errors of rounding

    def codes(self, rows: pd.DataFrame) -> np.ndarray:
        return np.column_stack([np.searchsorted(c, rows[f].to_numpy()) for c, f in zip(self.cuts, self.features)]).astype(np.uint8)

    def times(self, rows: pd.DataFrame, tree: int) -> np.ndarray:
        """How often the sample of a tree has each row."""
        salt = _mixed(np.array([self.seed * 1_000_003 + tree], np.uint64))
        drawn = _mixed(rows["__draw"].to_numpy().view(np.uint64) ^ salt) / 2.0**64
        return np.where(rows["__held"].to_numpy() == tree // self.trees, 0, np.searchsorted(_TIMES, drawn, "right"))

    def choice(self, tree: int, nodes: np.ndarray) -> np.ndarray:
        """The features that each node tries."""
        keys = nodes.astype(np.uint64)[:, None] * np.uint64(64) + np.arange(len(self.features), dtype=np.uint64)
        order = np.argsort(_mixed(keys ^ _mixed(np.array([self.seed * 999_983 + tree], np.uint64))), axis=1)
        return np.sort(order[:, :self.tried], axis=1)


def best_splits(codes: np.ndarray, node: np.ndarray, w: np.ndarray, wy: np.ndarray, choice: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each node 0, 1, ..., by how much its best split lowers the squared error, its feature and the last code on its left."""
    n, row = len(choice), np.arange(len(node))
    weight, total = np.bincount(node, w, n), np.bincount(node, wy, n)
    gain, feature, cut = np.zeros(n), np.zeros(n, np.int64), np.zeros(n, np.int64)
    for tried in choice.T:
        cell = node * BINS + codes[row, tried[node]]
        order = np.sort(cell << 32 | row)
        cell, at = order >> 32, order & 0xFFFFFFFF
        last = np.flatnonzero(np.append(cell[1:] != cell[:-1], True))
        of, code = np.divmod(cell[last], BINS)
        left_w = np.cumsum(w[at])[last] - (np.cumsum(weight) - weight)[of]
        left = np.cumsum(wy[at])[last] - (np.cumsum(total) - total)[of]
        ends = np.append(of[1:] != of[:-1], True)
        right_w = np.where(ends, 1, weight[of] - left_w)
        # In single precision equal gains are equal, in whichever order rows were summed.
        apart = left / left_w - (total[of] - left) / right_w
        lower = np.where(ends, 0, apart * apart * left_w * right_w / weight[of]).astype(np.float32)
        most = np.maximum.reduceat(lower, np.append(0, np.flatnonzero(ends)[:-1] + 1))
        hit = np.flatnonzero(lower == most[of])[::-1]
        place = np.zeros(n, np.int64)
        place[of[hit]] = hit
        better = most > gain
        gain, feature, cut = np.where(better, most, gain), np.where(better, tried, feature), np.where(better, code[place], cut)
    return gain, feature, cut


def grow(forest: Forest, tree: int, root: int, train: np.ndarray, held: np.ndarray, values: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Grow a tree from node ``root`` down; yields (node, value, gain, feature, cut) of each level, a gain of 0 for leaves.

    ``values`` gets what each held row is predicted if the tree ends at each of the forest's depths.
    """
    codes, w, y = train["codes"], train["times"].astype(np.float64), train["y"]
    wy, level, ids = w * y, root.bit_length() - 1, np.array([root])
    node, held_codes = np.zeros(len(train), np.int64), held["codes"]
    held_row, held_node = np.arange(len(held)), np.zeros(len(held), np.int64)
    depths = np.array(forest.depths)
    while len(ids):
        value = np.bincount(node, wy) / np.bincount(node, w)
        values[np.ix_(held_row, depths >= level)] = value[held_node][:, None]
        gain, feature, cut = best_splits(codes, node, w, wy, forest.choice(tree, ids)) if level < max(depths) else np.zeros((3, len(ids)), np.int64)
        split = gain > forest.least
        yield ids, value, np.where(split, gain, 0.0), feature, cut
        below = 2 * (np.cumsum(split) - 1)
        stay = split[node]
        codes, w, wy, node = codes[stay], w[stay], wy[stay], node[stay]
        node = below[node] + (codes[np.arange(len(node)), feature[node]] > cut[node])
        stay = split[held_node]
        held_codes, held_row, held_node = held_codes[stay], held_row[stay], held_node[stay]
        held_node = below[held_node] + (held_codes[np.arange(len(held_node)), feature[held_node]] > cut[held_node])
        ids, level = (2 * ids[split][:, None] + [0, 1]).ravel(), level + 1


def _split_large(forest: Forest, rows: DataFrame, tops: list[Top], limit: int) -> None:
    """Split the open nodes of all trees once, by sums over all rows."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = {}
        for part in batches:
            codes, y = forest.codes(part), part["__y"].to_numpy()
            for tree, top in enumerate(tops):
                if not top.open:
                    continue
                slots = np.full(len(top.node), -1)
                slots[top.open] = np.arange(len(top.open))
                w, slot = forest.times(part, tree), slots[top.places(codes)]
                on = np.flatnonzero((w > 0) & (slot >= 0))
                choice, size = forest.choice(tree, np.array(top.node)[top.open]), len(top.open) * BINS
                cells = found.setdefault(tree, np.zeros((2, forest.tried, size)))
                for k in range(forest.tried):
                    cell = slot[on] * BINS + codes[on, choice[slot[on], k]]
                    cells[0, k] += np.bincount(cell, w[on], size)
                    cells[1, k] += np.bincount(cell, w[on] * y[on], size)
        for tree, (w, s) in found.items():
            choice = forest.choice(tree, np.array(tops[tree].node)[tops[tree].open])
            k, cell = np.nonzero(w)
            yield pd.DataFrame({"tree": tree, "at": np.array(tops[tree].open)[cell // BINS], "feature": choice[cell // BINS, k], "code": cell % BINS, "w": w[k, cell], "s": s[k, cell]})

    cells = rows.mapInPandas(sums, "tree int, at int, feature int, code int, w double, s double") \
        .groupBy("tree", "at", "feature", "code").agg(F.sum("w").alias("w"), F.sum("s").alias("s"))
    one = Window.partitionBy("tree", "at", "feature")
    cells = cells.select("tree", "at", "feature", "code", F.sum("w").over(one).alias("w"), F.sum("s").over(one).alias("s"),
                         F.sum("w").over(one.orderBy("code")).alias("lw"), F.sum("s").over(one.orderBy("code")).alias("ls"))
    right = F.nullif(F.col("w") - F.col("lw"), F.lit(0.0))
    apart = F.col("ls") / F.col("lw") - (F.col("s") - F.col("ls")) / right
    gain = F.coalesce(apart * apart * F.col("lw") * right / F.col("w"), F.lit(0.0)).cast("float")
    best = cells.groupBy("tree", "at").agg(F.min(F.struct((-gain).alias("loss"), "feature", "code", "lw", "ls", "w", "s")).alias("best"))
    # One row per node with more rows than a task should have.
    found = best.select("tree", "at", "best.*").collect()
    for top in tops:
        top.open = []
    for r in found:
        top = tops[r["tree"]]
        top.value[r["at"]] = r["s"] / r["w"]
        if -r["loss"] <= forest.least or top.node[r["at"]].bit_length() > max(forest.depths):
            top.leaves.add(r["at"])
            continue
        rest_w, rest = r["w"] - r["lw"], r["s"] - r["ls"]
        first = top.split(r["at"], r["feature"], r["code"], -r["loss"], (r["ls"] / r["lw"], rest / rest_w))
        top.open += [first + side for side, w in enumerate((r["lw"], rest_w)) if w > limit]


def _grown(forest: Forest, rows: DataFrame, schema: str, result, limit: int) -> tuple[DataFrame, list[Top]]:
    """Grow all trees; ``result`` makes a table of ``schema`` from each part that a task has grown."""
    n = rows.count()
    tops = [Top() for _ in range(forest.trees * forest.folds)]
    if n > limit:
        while any(top.open for top in tops):
            _split_large(forest, rows, tops, limit)
    k = len(forest.features)
    kinds = {"train": np.dtype([("codes", np.uint8, k), ("times", np.uint8), ("y", np.float64)]), "held": np.dtype([("codes", np.uint8, k), ("row", np.int64)])}

    def copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            codes, fold = forest.codes(part), part["__held"].to_numpy()
            full = {name: np.zeros(len(part), kind) for name, kind in kinds.items()}
            full["train"]["codes"] = full["held"]["codes"] = codes
            full["train"]["y"], full["held"]["row"] = part["__y"], part["__row"]
            for tree, top in enumerate(tops):
                full["train"]["times"] = times = forest.times(part, tree)
                at = top.places(codes)
                is_held = fold == tree // forest.trees
                used = is_held | (times > 0) & ~np.isin(at, list(top.leaves))
                order = np.flatnonzero(used)
                order = order[np.argsort(at[order], kind="stable")]
                groups = np.split(order, np.flatnonzero(np.diff(at[order])) + 1) if len(order) else []
                yield pd.DataFrame({"tree": tree, "at": [at[g[0]] for g in groups], "train": [full["train"][g[~is_held[g]]].tobytes() for g in groups],
                                    "held": [full["held"][g[is_held[g]]].tobytes() for g in groups]})

    def finish(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        tree, at = int(key[0]), int(key[1])
        train, held = (np.frombuffer(b"".join(parts[name]), kind) for name, kind in kinds.items())
        top, root = tops[tree], tops[tree].node[at]
        values = np.full((len(held), len(forest.depths)), top.value[at])
        above = dict(zip(top.node, top.value))
        for i, depth in enumerate(forest.depths):
            if depth < root.bit_length() - 1:
                values[:, i] = above[root >> (root.bit_length() - 1 - depth)]
        levels = list(grow(forest, tree, root, train, held, values)) if len(train) else []
        return result(tree, held["row"], values, levels)

    groups = sum(top.child.count(0) for top in tops)
    tasks = min(groups, max(3 * rows.sparkSession.sparkContext.defaultParallelism, n * len(tops) // TASK_COPIES))
    sent = rows.mapInPandas(copies, "tree int, at int, train binary, held binary").repartition(tasks, "tree", "at")
    return sent.groupBy("tree", "at").applyInPandas(finish, schema), tops


def _prepared(forest: Forest, rows: DataFrame, label: str, held: Column) -> tuple[DataFrame, float]:
    """Rows with ``__row``, ``__draw``, ``__held`` and ``__y``, the label less a whole number near its mean, which is returned too.

    Sets what the forest knows of the whole table.
    """
    stored = cut_lineage(rows.withColumns({"__row": F.monotonically_increasing_id(), "__held": held.cast("int"), "__draw": F.xxhash64(*rows.columns)}))
    shares = [i / BINS for i in range(1, BINS)]
    found = stored.agg(F.avg(label).alias("mean"), F.var_pop(label).alias("spread"), *[F.percentile_approx(F.col(f).cast("double"), shares).alias(f) for f in forest.features]).first()
    forest.cuts = [np.unique(found[f] or []) for f in forest.features]
    forest.least = 1e-9 * (found["spread"] or 0.0)
    centre = float(round(found["mean"] or 0.0))
    return stored.withColumn("__y", F.col(label).cast("double") - centre), centre


def _needed(forest: Forest, rows: DataFrame) -> DataFrame:
    return rows.select("__row", "__held", "__draw", "__y", *[F.col(f).cast("double").alias(f) for f in forest.features])


def forest_predictions(rows: DataFrame, features: list[str], label: str, held: Column, sizes: list[int], depths: list[int],
                       tried: int, seed: int, folds: int = 1, node_rows: int = NODE_ROWS) -> DataFrame:
    """The rows that a fold holds out, with ``p_<trees>_<depth>``: the mean prediction of the trees that didn't learn from its fold.

    ``held`` is the number of the fold, from 0, or -1 for rows that are only learnt from.  The trees of a smaller
    forest are the first of the largest one, and a flatter tree is the top of the deepest, so all are grown at once.
    """
    forest = Forest(features, max(sizes), depths, tried, seed, folds)
    stored, centre = _prepared(forest, rows, label, held)

    def result(tree: int, row: np.ndarray, values: np.ndarray, levels: list) -> pd.DataFrame:
        return pd.DataFrame({"__row": row, "tree": np.int32(tree % forest.trees)} | {f"v{d}": values[:, i] for i, d in enumerate(depths)})

    found, _ = _grown(forest, _needed(forest, stored), "__row long, tree int, " + ", ".join(f"v{d} double" for d in depths), result, node_rows)
    means = found.groupBy("__row").agg(*[(F.sum(F.when(F.col("tree") < n, F.col(f"v{d}"))) / n + centre).alias(f"p_{n}_{d}") for n in sizes for d in depths])
    return stored.where(F.col("__held") >= 0).join(means, "__row").drop("__row", "__held", "__draw", "__y")


def forest_nodes(rows: DataFrame, features: list[str], label: str, trees: int, depth: int, tried: int, seed: int, node_rows: int = NODE_ROWS) -> DataFrame:
    """A forest as a table: per tree and node the ``value`` there and, unless it is a leaf, its split.

    Rows whose ``feature`` is at most ``threshold`` go on to node 2 i, others to 2 i + 1; the root is 1.
    ``gain`` is by how much the split lowers the squared error of the tree's sample.
    """
    forest = Forest(features, trees, [depth], tried, seed)
    stored, centre = _prepared(forest, rows, label, F.lit(-1))

    limits = np.full((len(features), BINS), np.nan)
    for i, cuts in enumerate(forest.cuts):
        limits[i, :len(cuts)] = cuts

    def table(tree: int, node: np.ndarray, value: np.ndarray, gain: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> pd.DataFrame:
        inner = gain > 0
        return pd.DataFrame({"tree": np.int32(tree), "node": node, "value": value + centre, "gain": gain.astype(np.float64),
                             "feature": np.where(inner, np.array(features, object)[feature], None), "threshold": np.where(inner, limits[feature, cut], np.nan)})

    def result(tree: int, row: np.ndarray, values: np.ndarray, levels: list) -> pd.DataFrame:
        return table(tree, *(np.concatenate(x) for x in zip(*levels))) if levels else table(tree, *np.zeros((5, 0), np.int64))

    schema = "tree int, node long, value double, gain double, feature string, threshold double"
    found, tops = _grown(forest, _needed(forest, stored), schema, result, node_rows)
    upper = [table(t, *(np.array(x)[at] for x in (top.node, top.value, top.gain, top.feature, top.cut))) for t, top in enumerate(tops)
             if len(at := [i for i, c in enumerate(top.child) if c or i in top.leaves])]
    return found.unionByName(rows.sparkSession.createDataFrame(pd.concat(upper), schema)) if upper else found

"""Forests grown over the whole table, in tasks, and by hand."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidewell.operators import forests

ROWS = 3000


@pytest.fixture(scope="module")
def rows(spark):
    """Made up for the test: a step, a slope and a column that tells nothing."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(ROWS, 3)).round(3)
    y = 4.0 * (x[:, 0] > 0.3) + x[:, 1] + rng.normal(0, 0.05, ROWS) + 100
    y = (y * 64).round() / 64  # sums are exact, so equal splits stay equal
    df = spark.createDataFrame(pd.DataFrame(x, columns=["step", "slope", "idle"]).assign(i=range(ROWS), y=y))
    return df.withColumn("fold", (F.col("i") % 3).cast("int"))


def predicted(rows, node_rows):
    got = forests.forest_predictions(rows, ["step", "slope", "idle"], "y", F.col("fold"), [2, 5], [3, 30], 2, 7, folds=3, node_rows=node_rows)
    return got.toPandas().set_index("i").sort_index()


def test_large_nodes_are_split_as_small_ones_are(rows):
    """Trees don't depend on how much of them grows in one task."""
    whole, parts = predicted(rows, 10**9), predicted(rows, 100)
    assert len(whole) == len(parts) == ROWS
    names = [c for c in whole if c.startswith("p_")]
    assert len(names) == 4 and np.allclose(whole[names], parts[names], rtol=1e-9)
    assert ((whole["p_5_30"] - whole["y"]) ** 2).mean() < 0.1 * whole["y"].var()


def test_no_task_gets_a_whole_large_tree(rows, monkeypatch):
    taken = []
    real = forests._grown
    monkeypatch.setattr(forests, "_grown", lambda *a: taken.append(found := real(*a)) or found)
    nodes = forests.forest_nodes(rows, ["step", "slope", "idle"], "y", 3, 30, 3, 7, node_rows=100).toPandas()
    for tree, top in enumerate(taken[0][1]):
        assert len(top.node) > ROWS // 100 and not top.open
        own = nodes[nodes["tree"] == tree]
        assert own["node"].is_unique and set(own["node"]) >= {1, 2, 3}
        inner = own.loc[own["feature"].notna(), "node"]
        assert set(own["node"]) == {1} | set(2 * inner) | set(2 * inner + 1)


def test_stored_trees_predict_their_sample(rows):
    """A pure leaf has the label of its rows; following the splits leads there."""
    nodes = forests.forest_nodes(rows, ["step", "slope", "idle"], "y", 4, 30, 3, 7).toPandas()
    data, total = rows.toPandas(), np.zeros(ROWS)
    for _, tree in nodes.groupby("tree"):
        at = {r.node: r for r in tree.itertuples()}
        for i, row in enumerate(data.to_dict("records")):
            node = at[1]
            while isinstance(node.feature, str):
                node = at[2 * node.node + (row[node.feature] > node.threshold)]
            total[i] += node.value / 4
    assert ((total - data["y"]) ** 2).mean() < 0.05 * data["y"].var()


def test_best_split_is_the_one_that_trying_all_finds():
    rng = np.random.default_rng(3)
    codes, y, w = rng.integers(0, 6, (40, 2)).astype(np.uint8), rng.normal(size=40), rng.integers(1, 4, 40).astype(float)
    node = np.repeat([0, 1], 20)
    gain, feature, cut = forests.best_splits(codes, node, w, w * y, np.array([[0, 1], [0, 1]]))

    def error(on):
        return (w[on] * (y[on] - np.average(y[on], weights=w[on])) ** 2).sum() if on.any() else 0.0

    for k in (0, 1):
        own = node == k
        tries = {(f, c): error(own) - error(own & (codes[:, f] <= c)) - error(own & (codes[:, f] > c)) for f in (0, 1) for c in range(5)}
        assert np.isclose(gain[k], max(tries.values())) and np.isclose(tries[feature[k], cut[k]], gain[k])

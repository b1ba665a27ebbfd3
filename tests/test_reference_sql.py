"""Jobs against their DuckDB reference SQL on the sf0.01 tables."""

import pytest
from tidewell.plans import orders, risk


def test_dbscan_risk_against_brute_force(spark, sf001):
    import os

    import numpy as np
    import pyarrow.parquet as pq

    from tidewell.plans import risk
    pdf = pq.read_table(os.path.join(sf001, "risk_factors.parquet"), columns=["obs_id", "debt_ratio", "volatility"]) \
        .to_pandas().dropna()
    ids = pdf["obs_id"].to_numpy()
    pts = pdf[["debt_ratio", "volatility"]].to_numpy()
    d2 = ((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1)
    near = d2 <= 0.01 ** 2
    core = near.sum(1) >= 5
    # Cluster cores by connected components of the core-core neighbour graph.
    label = {}
    for start in np.flatnonzero(core):
        if ids[start] in label:
            continue
        stack, members = [start], []
        seen = {start}
        while stack:
            i = stack.pop()
            members.append(i)
            for j in np.flatnonzero(near[i] & core):
                if j not in seen:
                    seen.add(j)
                    stack.append(j)
        lab = min(ids[m] for m in members)
        for m in members:
            label[ids[m]] = lab
    want = {}
    for i in range(len(ids)):
        if core[i]:
            want[ids[i]] = (label[ids[i]], True)
        else:
            labs = [label[ids[j]] for j in np.flatnonzero(near[i] & core)]
            want[ids[i]] = (min(labs) if labs else -1, False)
    got = {r.obs_id: (r.label, r.core) for r in risk.dbscan_risk(spark, sf001).collect()}
    assert got == want


def _risk_frame(sf001):
    import os
    import pyarrow.parquet as pq
    return pq.read_table(os.path.join(sf001, "risk_factors.parquet")).to_pandas()


def test_cross_validate_risk_against_numpy(spark, sf001):
    import numpy as np
    from tidewell.plans import risk
    pdf = _risk_frame(sf001).dropna(subset=["volatility", "debt_ratio", "inflation"]).sort_values("obs_id")
    x = np.column_stack([np.ones(len(pdf)), pdf[["volatility", "debt_ratio", "inflation"]].to_numpy()])
    y = pdf["risk_score"].to_numpy()
    n = len(y)
    sizes = [n // 5 + (1 if k < n % 5 else 0) for k in range(5)]
    bounds = np.cumsum([0] + sizes)
    want = {}
    for k in range(5):
        test = np.zeros(n, bool)
        test[bounds[k]:bounds[k + 1]] = True
        w = np.linalg.pinv(x[~test]) @ y[~test]
        want[k] = (sizes[k], -np.mean((y[test] - x[test] @ w) ** 2))
    got = {r.fold: (r.rows, r.neg_mse) for r in risk.cross_validate_risk(spark, sf001).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == want[k][0] and np.isclose(got[k][1], want[k][1], rtol=1e-6)


def test_pca_and_split_on_risk(spark, sf001):
    import math
    import numpy as np
    from tidewell.plans import risk
    pdf = _risk_frame(sf001).dropna(subset=risk.FEATURES).sort_values("obs_id")
    x = pdf[risk.FEATURES].to_numpy()
    xc = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(xc.T, bias=True))
    v = vecs[:, np.argsort(vals)[::-1][:2]]
    for j in range(2):
        if v[np.argmax(np.abs(v[:, j])), j] < 0:
            v[:, j] *= -1
    got = risk.pca_risk(spark, sf001).toPandas().sort_values("obs_id")[["pc1", "pc2"]].to_numpy()
    assert np.allclose(got, xc @ v, atol=1e-6)
    split = risk.train_test_split(spark, sf001)
    assert split.where("split = 'test'").count() == math.ceil(0.2 * len(pdf))
    assert split.count() == len(pdf)

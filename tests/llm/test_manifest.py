"""The manifest of documents against trees that are built in plain Python; all rows are made up."""

import hashlib

import pytest

from tidewell.llm.manifest import verify_documents

KIND = "doc_id long, source string, lang string, n_chars long, text string, received string, leaf string, rank int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)])


def tree(digests):
    """The root, and for each leaf what stands before and after it on each level."""
    nodes, covered, paths = list(digests), [[i] for i in range(len(digests))], [[] for _ in digests]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for one in covered[i]:
                    paths[one].append(("".join(nodes[run[0] : i]), "".join(nodes[i + 1 : run[-1] + 1])))
        nodes, covered = [digest(*[nodes[i] for i in run]) for run in runs], [[one for i in run for one in covered[i]] for run in runs]
    return nodes[0], paths


def manifest(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    for s in names:
        sources[s].sort(key=lambda r: (r[0] is not None, r[0], leaf(r, r[4]), leaf(r, r[5])))
    trees = {s: tree([leaf(r, r[4]) for r in sources[s]]) for s in names}
    root, above = tree([trees[s][0] for s in names])
    for s, up in zip(names, above):
        for row, path in zip(sources[s], trees[s][1]):
            folded = leaf(row, row[5])
            for before, after in path + up:
                folded = digest(before, folded, after)
            yield row[0], leaf(row, row[4]), trees[s][0], root, digest(*[side for step in path + up for side in step]), folded, folded == root


def check(spark, rows):
    got = verify_documents(spark.createDataFrame([(*r, "x", 1) for r in rows], KIND).repartition(3), "received")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(manifest(rows), key=str)


def test_trees_of_all_heights(spark):
    """Sources of 1, 2, 16, 17, 257 and 600 documents; every third one arrives changed."""
    rows = []
    for number, size in enumerate([1, 2, 16, 17, 257, 600]):
        rows += [(1000 * number + i, f"s{number}", "en", i, f"text {i}", f"text {i}" + "!" * (i % 3 == 0)) for i in range(size)]
    check(spark, rows)


def test_many_sources(spark):
    check(spark, [(i, f"s{i}", "en", i, "Same", "Same") for i in range(40)])


def test_odd_rows(spark):
    rows = [(1, "a", "en", 3, "one", "one")] * 20 + [(None, None, None, None, None, None), (2, None, "x", 0, "", None), (3, "é", "en", 2, "漢字", "漢字"),
                                                      (4, "é", None, 0, None, None), (4, "é", None, 0, "y" * 2_000_000, "y"), (5, "", "en", 1, "a", "a")]
    check(spark, rows)


@pytest.mark.parametrize("rows", [[], [(7, "a", "en", 1, "t", "t")]])
def test_no_document_and_one(spark, rows):
    check_rows = verify_documents(spark.createDataFrame([(*r, "x", 1) for r in rows], KIND), "received").collect()
    assert [tuple(r) for r in check_rows] == (list(manifest(rows)) if rows else [])

"""Benchmark passages in documents against a brute-force search; all texts are made up."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tidewell.llm.contamination import contaminated_words, contamination_report

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def search(docs, items, window=10):
    """Rows of (doc_id, words, hit words, items) by comparing every window."""
    known = defaultdict(set)
    for item, text in items:
        found = words(text)
        n = min(window, len(found))
        for i in range(len(found) - n + 1 if n else 0):
            known[tuple(found[i : i + n])].add(item)
    for doc, text in docs:
        found, hit, ids = words(text), set(), set()
        for n in {len(k) for k in known}:
            for i in range(len(found) - n + 1):
                if tuple(found[i : i + n]) in known:
                    hit |= set(range(i, i + n))
                    ids |= known[tuple(found[i : i + n])]
        yield doc, len(found), len(hit), ids - {None}


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(5)

    def text(n, letters="abc"):
        return " ".join("".join(rng.choices(letters, k=rng.randint(1, 3))) for _ in range(n))

    items = [(i, text(n, "abcdefgh")) for i, n in enumerate([25, 12, 10, 9, 5, 2, 1, 40])]
    items += [(0, items[0][1]), (20, items[1][1]), (21, ""), (22, None), (None, text(15, "xyz")), (23, "ÉCOLE Été " * 6)]
    quoted = [t for _, t in items if t]
    docs = [(i, f"{text(rng.randint(0, 30))}. {rng.choice(quoted).upper()}! {text(4)}") for i in range(60)]
    docs += [(100 + i, " ".join(quoted[0].split()[i : i + 9 + i % 3])) for i in range(12)]
    docs += [(200, None), (201, ""), (202, "... !"), (203, "a " * 30000 + quoted[7]), (204, "école été " * 6), (205, "École Été " * 6)]
    docs += [docs[0]] * 3 + [(None, quoted[0]), (None, None), (1, quoted[2])]
    frame = spark.createDataFrame([(d, t, 5, "w") for d, t in docs], "doc_id long, text string, n_words int, window string").repartition(3)
    return docs, items, frame, spark.createDataFrame(items, "item_id long, text string")


def rows_of(df):
    return sorted(((r.doc_id, r.n_words, r.n_hit, sorted(r["items"])) for r in df.collect()), key=str)


@pytest.mark.parametrize("window,block", [(10, 1000), (10, 7), (4, 1000)])
def test_every_shared_window_is_found(tables, window, block):
    """Also when the benchmark is searched for in several blocks."""
    docs, items, frame, benchmark = tables
    want = sorted(((d, n, hit, sorted(ids)) for d, n, hit, ids in search(docs, items, window)), key=str)
    assert rows_of(contaminated_words(frame, benchmark, window, block)) == want


def test_report_lists_items_as_text(spark):
    text = "one two three four five six seven eight nine ten"
    items = spark.createDataFrame([(9, text), (10, text), (3, "other")], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"So: {text}, eleven"), (2, "nothing")], "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in contamination_report(docs, items).collect()}
    assert got == {1: (12, 10, 2, hashlib.sha256(b"10,9").hexdigest(), True), 2: (1, 0, 0, hashlib.sha256(b"").hexdigest(), False)}


def test_empty_tables(tables):
    docs, _, frame, benchmark = tables
    assert rows_of(contaminated_words(frame.limit(0), benchmark)) == []
    assert rows_of(contaminated_words(frame, benchmark.limit(0))) == sorted(((d, len(words(t)), 0, []) for d, t in docs), key=str)

"""Text-data operators against brute force, round trips and held-out rows, on small invented texts."""

import base64
import hashlib
import json
import os
import random
import re
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidewell.llm import bpe, fingerprints, graph_search, language, packing, passages, similar_texts, toxicity, training_order, web_archive
from tidewell.llm.jobs import tokenizer_file

KIND = "doc_id long, text string, lang string, source string, n_chars long, score double"


def sentence(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts with copies, near copies, shared passages, odd signs and empty rows."""
    rng = random.Random(3)
    base = [sentence(rng, rng.choice([1, 4, 5, 30, 80, 200])) for _ in range(60)]
    near = []
    for text in base[:20]:
        words = text.split()
        words[len(words) // 2] = "changed"
        near.append(" ".join(words))
    shared = sentence(rng, 45)
    odd = [None, "", "   ", " ", "it's we'll\r\n\n x", "漢字 ½ Ⅷ 😀 <|endoftext|> end", "a" * 5000, "...!!!", "x y " * 3000]
    rows = base + near + base[:15] + [shared + " " + t for t in base[:6]] + odd
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), 0.5) for i, t in texts]
    return spark.createDataFrame(rows, KIND).repartition(5)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Repeated rows, null ids and a repeated id with another text; all made up."""
    rows = [(1, "one two", "en", "a", 7, 0.0)] * 3 + [(None, "no id here", None, None, None, None), (None, None, None, None, None, None), (2, "x", "en", "a", 1, 0.0), (2, "other text", "en", "a", 1, 0.0)]
    return spark.createDataFrame(rows, KIND)


def test_ids_equal_those_of_the_tokenizers_library(docs, texts):
    library = Tokenizer.from_file(tokenizer_file())
    got = {r.doc_id: r for r in bpe.decode_ids(bpe.encode_text(docs, tokenizer_file()), tokenizer_file()).collect()}
    for i, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_packing_loses_no_token(docs, texts):
    library = Tokenizer.from_file(tokenizer_file())
    rows = packing.pack_documents(docs, tokenizer_file(), capacity=64).collect()
    found, filled = defaultdict(dict), defaultdict(list)
    for r in rows:
        found[r.doc_id][r.piece] = r
        filled[r.sequence_id].append((r.offset, r.length))
    total = 0
    for i, text in texts:
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        total += len(ids)
        at = 0
        for piece in range(len(found[i])):
            r = found[i][piece]
            assert (r.start, r.ids_crc32) == (at, zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for pieces in filled.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    assert len(filled) <= -(-total // 64) + 3


def test_local_search_empties_a_bin():
    lengths = np.array([6, 5, 4, 3, 6, 4, 2])
    bins = packing.empty_bins([[0, 3], [1, 2], [4], [5], [6]], lengths, 10)
    assert len(bins) == 3
    assert sorted(i for b in bins for i in b) == list(range(7))
    assert all(lengths[b].sum() <= 10 for b in bins)


def test_permutation_hits_every_slot_once():
    for size in (1, 2, 7, 1000, 4097):
        got = training_order.permute(np.arange(size), size, key=5)
        assert sorted(got.tolist()) == list(range(size))
    assert (training_order.permute(np.arange(1000), 1000, 5) != training_order.permute(np.arange(1000), 1000, 6)).any()


def test_training_shards_hold_all_tokens_and_resume(spark, docs, tmp_path):
    listed = training_order.write_training_order(docs, tokenizer_file(), f"file://{tmp_path}/order", length=32, shards=3).collect()
    assert sorted(r.slot for r in listed) == list(range(len(listed)))
    read = dict(training_order.read_training_order(spark, f"file://{tmp_path}/order"))
    assert {r.slot: r.ids_crc32 for r in listed} == {slot: zlib.crc32(ids.tobytes()) for slot, ids in read.items()}
    tail = dict(training_order.read_training_order(spark, f"file://{tmp_path}/order", first=len(listed) - 4, count=2))
    assert [tail[s].tolist() for s in sorted(tail)] == [read[len(listed) - 4].tolist(), read[len(listed) - 3].tolist()]
    encoded = bpe.encode_text(docs, tokenizer_file()).select(F.size("ids").alias("n")).collect()
    assert sum(r.n_tokens for r in listed) == sum(r.n + 1 for r in encoded)


def test_fingerprints_estimate_order_sensitive_likeness():
    """The share of equal values comes near the chance that random orders pick the same two runs in the same order."""
    rng = random.Random(11)

    def runs(text):
        words, seen = text.split(), defaultdict(int)
        for k in range(len(words) - 2):
            run = tuple(words[k : k + 3])
            seen[run] += 1
            yield run, seen[run]

    def chance(a, b, trials=1500):
        a, b = list(runs(a)), list(runs(b))
        both = sorted({*a, *b})
        same = 0
        for _ in range(trials):
            rank = dict(zip(both, rng.sample(range(len(both)), len(both))))
            picked = [[x for x in text if rank[x] in sorted(rank[y] for y in text)[:2]] for text in (a, b)]
            same += picked[0] == picked[1]
        return same / trials

    pairs = []
    for n in range(24):
        words = sentence(rng, 40).split()
        swapped = words[20:] + words[:20]
        changed = words[: 30 - n] + sentence(rng, 10 + n).split()
        pairs.append((" ".join(words), " ".join(changed if n % 3 else swapped)))
    got = fingerprints.likeness(*(fingerprints.fingerprints(list(side)) for side in zip(*pairs)))
    want = np.array([chance(a, b) for a, b in pairs])
    assert np.abs(got - want).max() < 0.25 and abs((got - want).mean()) < 0.04 and np.ptp(want) > 0.3


def test_training_shards_of_a_large_vocabulary(spark, tmp_path):
    """Above 65,536 tokens an id takes four bytes; the tokens added here are made up and match no text."""
    with open(tokenizer_file()) as file:
        tokenizer = json.load(file)
    tokenizer["model"]["vocab"] |= {f"unused{i}": i for i in range(50257, 70000)}
    (tmp_path / "large.json").write_text(json.dumps(tokenizer))
    docs = spark.createDataFrame([(0, "some words in a short text")], "doc_id long, text string")
    training_order.write_training_order(docs, str(tmp_path / "large.json"), f"file://{tmp_path}/order", length=8, shards=1)
    read = [i for _, ids in training_order.read_training_order(spark, f"file://{tmp_path}/order") for i in ids.tolist()]
    ids = Tokenizer.from_file(tokenizer_file()).encode("some words in a short text").ids
    assert len(read) > len(ids) and read == ids + [0] * (len(read) - len(ids))


def test_repeated_passages_against_brute_force(docs, texts):
    seen, want = set(), {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        want[i] = (len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in passages.unique_words(docs).collect()}
    assert got == want


def test_similar_classes_against_brute_force(docs, texts):
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links, owner = defaultdict(int), {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and both >= 0.8 * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                low, high = sorted((owner[i], owner[j]))
                owner = {k: low if o == high else o for k, o in owner.items()}
    got = {r.doc_id: (r.class_id, r.n_links) for r in similar_texts.similar_classes(docs).collect()}
    assert got == {i: (owner[i], links[i]) for i in sets}


def test_fingerprints_compare_with_the_edited_text(docs, texts):
    got = {r.doc_id: r for r in fingerprints.edited_fingerprints(docs).collect()}
    order = [t or "" for _, t in reversed(texts)]
    for k, (i, text) in enumerate(reversed(texts)):
        text, after = text or "", order[(k + 1) % len(order)]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    long = [r for i, r in got.items() if len((texts[i][1] or "").split()) == 200]
    assert np.mean([r.near_edited for r in long]) > np.mean([r.near_next for r in long]) + 0.05
    prints = defaultdict(set)
    for i, text in texts:
        prints[text or ""].add(got[i].fingerprint)
    assert all(len(p) == 1 for p in prints.values())


@pytest.mark.parametrize("first", ["\u4e00", "\u3041", "\u0e01"])
def test_fingerprints_of_scripts_without_blanks(first):
    rng = random.Random(3)
    text, other = ("".join(chr(ord(first) + rng.randrange(40)) for _ in range(400)) for _ in range(2))
    own, edited, strange = fingerprints.fingerprints([text, text[:300] + other[:100], other])
    near, far = (fingerprints.likeness(own[None], x[None])[0] for x in (edited, strange))
    assert near > 0.2 and far < 0.1


def test_archived_pages_come_back(spark):
    html = ["<p>one</p>", "<p>two</p>", None, "", "é" * 4000]
    urls = ["http://a.example.com/x", "https://user@B.example.com:8080/?q=1 2", None, "not a url", "http://a.example.com/x"]
    rows = [(i, urls[i % 5], html[i * 7 % 5]) for i in range(40)] + [(3, urls[3], html[1])] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    first, want = {}, []
    for page, _, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((page, len(data), digest, "revisit" if digest in first else "response", first.get(digest)))
        first.setdefault(digest, page)
    got = [tuple(r) for r in web_archive.archived_pages(pages).collect()]
    key = lambda r: tuple(map(str, r))
    assert sorted(got, key=key) == sorted(want, key=key)


def test_graph_search_answers_more_queries_than_walk_in_step(spark):
    """Unit vectors around a circle: the nearest ones are the two next to each."""
    n = graph_search.QUERIES + 300
    turn = np.arange(n) * 2 * np.pi / n
    df = spark.createDataFrame(list(enumerate(np.column_stack([np.cos(turn), np.sin(turn)]).tolist())), "vec_id long, embedding array<double>")
    found = defaultdict(set)
    for r in graph_search.nearest_vectors(df, df, k=2).collect():
        found[r.query_id].add(r.vec_id)
    assert np.mean([found[i] == {(i - 1) % n, (i + 1) % n} for i in range(n)]) > 0.95


def test_graph_search_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:400] = vectors[100]  # more equal vectors than a result holds
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16)]
    df = spark.createDataFrame(rows + bad + rows[:5], "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in graph_search.nearest_vectors(df, df.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    hits, exact = 0, vectors.astype(float)
    for q in range(0, 3000, 100):
        score = exact @ exact[q]
        score[q] = -np.inf
        want = np.lexsort((np.arange(3000), -np.round(score, 9)))[:20]
        hits += len(set(want) & {i for i, _ in got[q]})
    assert len(got) == 30 and hits >= 0.9 * 600
    assert [i for i, _ in got[100]] == list(range(101, 121))


@pytest.mark.parametrize("size", [80, 120, 200])
def test_graph_search_finds_neighbours_in_tight_groups(size):
    rng = np.random.default_rng(size)
    centres = rng.normal(size=(-(-6000 // size), 32))
    centres /= np.linalg.norm(centres, axis=1)[:, None]
    vectors = (np.repeat(centres, size, 0) + 0.02 * rng.normal(size=(len(centres) * size, 32))).astype(np.float32)
    vectors = rng.permutation(vectors)
    queries = vectors[::20]
    found = graph_search.search_graph(vectors, graph_search.build_graph(vectors), queries, graph_search.VIEW)
    want = np.argsort(-(queries @ vectors.T), axis=1)[:, :20]
    assert (want[:, :, None] == found[:, None]).any(2).mean() >= 0.99


def test_toxicity_and_language_on_held_out_texts(spark):
    """Two invented languages, and invented insults that mark toxic texts."""
    rng = random.Random(5)
    rows = []
    for i in range(400):
        lang = "xx" if i % 2 else "yy"
        words = sentence(rng, 60, "abcdefg" if i % 2 else "mnopqrs").split()
        toxic = int(i % 5 == 0)
        for _ in range(3 * toxic):
            words[rng.randrange(60)] = rng.choice(["zuzzik", "wuwwak"])
        rows.append((i, " ".join(words), lang, toxic))
    rows += [(900, None, None, None), (901, "", None, None), (902, "12 !!", "xx", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    scores = {r.doc_id: r for r in toxicity.toxicity_scores(df.drop("toxic"), df.select("doc_id", "toxic")).collect()}
    named = {r.doc_id: r for r in language.predicted_languages(df).collect()}
    assert len(scores) == len(named) == len(rows)
    held = [r for r in rows[:400] if scores[r[0]].held_out]
    assert len(held) > 40
    assert np.mean([scores[i].predicted == toxic for i, _, _, toxic in held]) > 0.95
    assert all(named[i].lang_pred == lang for i, _, lang, _ in held)
    assert [named[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in [*scores.values(), *named.values()])


def test_empty_and_odd_tables(spark, odd_docs, tmp_path):
    labels = spark.createDataFrame([(1, None), (2, 1), (2, 0)], "doc_id long, toxic int")
    jobs = [
        lambda d: bpe.token_round_trip(d, tokenizer_file()),
        lambda d: similar_texts.similar_classes(d),
        lambda d: fingerprints.edited_fingerprints(d),
        lambda d: language.predicted_languages(d),
        lambda d: passages.remove_repeated_passages(d),
        lambda d: toxicity.toxicity_scores(d, labels),
        lambda d: packing.pack_documents(d, tokenizer_file()),
    ]
    for job in jobs:
        assert job(odd_docs).count() == 7
        assert job(odd_docs.limit(0)).count() == 0
    assert training_order.training_order(odd_docs.limit(0), tokenizer_file()).count() == 0
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert graph_search.nearest_vectors(none, none).count() == 0
    assert web_archive.archived_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_pipeline_keeps_clean_documents(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert set(range(60)) <= ids
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()} == ids


def test_pipeline_leaves_extra_columns_alone(spark, tmp_path):
    """Columns named like those that the operators add, and one with a blank, come through all stages."""
    rng = random.Random(10)
    names = ["score", "gain", "text_key", "n_words", "n_removed", "lang_pred", "firsts", "_key", "component", "my note", "toxic"]
    rows = [(i, sentence(rng, 60), "xx", *[f"{name} {i}" for name in names]) for i in range(50)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", *names])
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == rows


@pytest.mark.parametrize("lengths", [[10], [100], [200], [400], [300, 700], [0, 3000, 5]])
def test_packing_of_equal_lengths_ends_soon(lengths):
    """Thousands of pieces of a few lengths: each is packed once, and no sequence is too long."""
    sizes = np.resize(lengths, 8192)
    start = time.monotonic()
    first = packing.best_fit(sizes, 2048)
    bins = packing.empty_bins(first, sizes, 2048)
    assert time.monotonic() - start < 10 and len(bins) <= len(first)
    assert sorted(i for b in bins for i in b) == list(range(8192))
    assert max(sum(min(sizes[i], 2048) for i in b) for b in bins) <= 2048


def test_pipeline_keeps_different_texts_under_one_id(spark):
    rng = random.Random(8)
    a, b, c = (sentence(rng, 80) for _ in range(3))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (3, b + " end"), (None, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (2, b), (3, c), (None, c)], key=str)


def test_pipeline_keeps_short_texts_with_a_letter(spark):
    rng = random.Random(9)
    rows = [(i, sentence(rng, 60), "xx") for i in range(40)]
    rows += [(100, "A.", "xx"), (101, "Quz vowy.", "xx"), (102, "12 !!", None), (103, sentence(rng, 60, "qrstuvwxyz"), None), (104, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.drop_unknown_language(spark, docs, "").collect()}
    assert kept == {*range(40), 100, 101}

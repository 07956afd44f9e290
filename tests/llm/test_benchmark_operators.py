"""Hard negatives, lexical search and benchmark passages against brute force, on the
stored tables and on odd rows made up for the tests."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest

from quarry.llm import decontamination, hard_negatives, lexical_search, queries


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def passages(docs, items):
    """For every (id, text): words, hit words, and the items found."""
    windows: dict = {}
    for key, text in items:
        words = terms(text)
        size = min(len(words), 10)
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(key)
    sizes, out = {len(w) for w in windows}, []
    for doc, text in docs:
        words, hit, found = terms(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if own := windows.get(tuple(words[i : i + size])):
                    hit |= set(range(i, i + size))
                    found |= own
        out.append((doc, len(words), len(hit), sorted(str(i) for i in found if i is not None)))
    return out


def ranking(docs, items, k):
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    spread = Counter(t for _, own in counts for t in own)
    n, total, out = sum(bool(own) for _, own in counts), sum(own.total() for _, own in counts), []
    for key, text in items:
        scores = []
        for doc, own in counts:
            shared = own.keys() & set(terms(text))
            length = 50 + (50 * own.total() * n) // total if total else 0
            weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * spread[t] + 1))) for t in shared}
            score = sum(weight[t] * (10**9 * own[t] // (1000 * own[t] + 20 * length)) for t in shared)
            scores += [(-score, doc)] if score > 0 and doc is not None else []
        out += [(key, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:k])]
    return out


def negatives(rows, anchors):
    """The first 3 rows in the window of each of the first 5 rows of an anchor's label."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors, out = np.array([r[2] for r in rows], np.int64), []
    for a in np.flatnonzero([i in anchors for i in ids]):
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            out += [(ids[a], ids[p], rank + 1, ids[i], scores[p], scores[i]) for rank, i in enumerate(fits[:3])]
    return sorted(tuple(map(int, r)) for r in out)


@pytest.fixture(scope="module")
def odd_rows():
    """Repeated, short, empty and null items; texts that hold them whole or in part."""
    items = [(1, "The quick, brown fox jumps over the lazy dog and then SLEEPS"), (2, "one two"), (3, None), (4, "..."), (10, "Ünïcode É word"), (None, "nobody owns this"), (2, "one two")]
    long = " ".join(f"w{i % 977}" for i in range(40_000))
    texts = [
        "the QUICK brown-fox jumps over the lazy dog and THEN sleeps. one  two! one two two", "brown fox jumps over the lazy dog and then", "", None, " \n",
        "ünïcode É word", "Ünïcode É word, nobody owns this", f"{long} one two {long}", "one", "two one two one two", "one two",
    ]
    return [*enumerate(texts), (9, "one two"), (None, "one two three")], items


@pytest.fixture(scope="module")
def odd_frames(spark, odd_rows):
    docs = spark.createDataFrame([(i, t, "s", 1, "x") for i, t in odd_rows[0]], "doc_id long, text string, spans string, n_words int, document string")
    return docs.repartition(3), spark.createDataFrame(odd_rows[1], "item_id long, text string")


@pytest.mark.parametrize("portion", [30, 1 << 20])
def test_odd_texts_are_searched_like_brute_force(odd_rows, odd_frames, portion):
    found = decontamination.find_passages(*odd_frames, portion=portion).collect()
    key = lambda r: (r[0] is None, r)
    assert sorted(((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in found), key=key) == sorted(passages(*odd_rows), key=key)
    for k in (2, 50):
        ranked = lexical_search.search_documents(*odd_frames, k=k, portion=portion).collect()
        assert Counter(map(tuple, ranked)) == Counter(ranking(*odd_rows, k))


def test_passages_are_cut_or_their_documents_dropped(odd_rows, odd_frames):
    docs, items = odd_frames
    clean = decontamination.keep_clean(docs, items)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == {d for d, _, hit, _ in passages(*odd_rows) if not hit}
    cut = decontamination.cut_passages(docs, items)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    texts = {r["doc_id"]: r["text"] for r in cut.collect()}
    assert (texts[0], texts[3], texts[6], texts[8]) == (" two", None, "", "one")


def test_empty_tables_give_no_rows(spark, odd_frames):
    docs, items = odd_frames
    none = spark.createDataFrame([], "vec_id long, label int, embedding array<double>")
    assert hard_negatives.mine_negatives(none, none["vec_id"] % 2 == 0).isEmpty()
    assert lexical_search.search_documents(docs.limit(0), items).isEmpty() and lexical_search.search_documents(docs, items.limit(0)).isEmpty()
    assert decontamination.find_passages(docs.limit(0), items).isEmpty()
    assert decontamination.find_passages(docs, items.limit(0)).filter("n_hit > 0 or n_words > 0 and spans is null").isEmpty()


def test_hard_negatives_match_brute_force(spark):
    """Clusters with ties, repeated points, lone labels; vectors that take no part."""
    random = np.random.default_rng(2)
    centres = random.integers(-60, 60, (12, 6))
    rows = [(i, int(random.integers(4)), (centres[i % 12] + random.integers(-6, 7, 6)).tolist()) for i in range(900)]
    rows += [(900 + i, 1, rows[3][2]) for i in range(40)] + [(2000, 77, [1] * 6), (2010, 2, [0] * 6)]
    odd = [(3000, None, [1.0] * 6), (3010, 1, None), (3020, 1, [float("nan")] * 6), (3030, 1, [1.0, None] * 3), (3040, 1, []), (None, 1, [1.0] * 6), (3050, 1, [1.0, 2.0]), (0, 99, [1.0] * 6)]
    made = [(i, l, [float(x) for x in v]) for i, l, v in rows] + odd
    vectors = spark.createDataFrame(made, "vec_id long, label int, embedding array<double>").repartition(4)
    found = hard_negatives.mine_negatives(vectors, vectors["vec_id"] % 10 == 0, block=300).collect()
    assert sorted(map(tuple, found)) == negatives(rows, set(range(0, 3000, 10)))


@pytest.mark.parametrize("clusters", [1, 40])
def test_vectors_far_apart_share_a_leaf(clusters):
    """A tree has few nodes for spread vectors.  For these and for clusters, it holds each
    vector once and finds the best."""
    random = np.random.default_rng(7)
    vectors = (random.integers(-90, 90, (clusters, 48))[np.arange(2000) % clusters] * (clusters > 1) + random.integers(-20, 20, (2000, 48))).astype(float)
    ids = np.arange(2000)
    tree = hard_negatives.CoverTree.grow(ids, ids % 5, vectors)
    leaves = tree.children == 0
    assert sorted(ids[hard_negatives.ranges(tree.start[leaves], tree.count[leaves])]) == ids.tolist()
    if clusters == 1:
        assert len(tree.radius) < len(ids) / 4
    for anchor in (0, 77, 1999):
        allowed = tree.labels != anchor % 5
        scores = vectors @ vectors[anchor]
        for top in (np.inf, float(np.median(scores))):
            [(found, own)] = tree.search(vectors[anchor], allowed, np.array([-np.inf]), np.array([top]), 6)
            want = [i for i in np.lexsort((ids, -scores)) if i % 5 != anchor % 5 and scores[i] <= top][:6]
            assert tree.ids[found].tolist() == want and own.tolist() == scores[want].tolist()


@pytest.mark.parametrize("which", ["odd_dir", "mid_dir"])
def test_stored_tables_match_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{base}/{name}.parquet").select(*columns).collect()]
    docs, items = read("documents", "doc_id", "text"), read("benchmark", "item_id", "text")
    found = {tuple(r) for r in queries.benchmark_passages(spark, base).collect()}
    assert found == {(d, n, hit, len(own), hashlib.sha256(",".join(own).encode()).hexdigest(), hit > 0) for d, n, hit, own in passages(docs, items)}
    assert sorted(map(tuple, queries.ranked_documents(spark, base).collect())) == sorted(ranking(docs, items, 50))
    vectors = []
    for i, label, vector in read("embeddings", "vec_id", "label", "embedding"):
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            vectors.append((i, (label + 1) % 10 if i % 7 == 0 else label, [math.floor(256 * x) for x in vector]))
    assert sorted(map(tuple, queries.hard_negative_rows(spark, base).collect())) == negatives(vectors, set(range(0, 10**6, 50)))

"""The corpus operators on small rows made up for the tests, odd ones included."""

import base64
import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import attention, byte_pairs, language_model, near_duplicates, neighbours, packing, quality_classifier, quality_rules, token_counts, url_filter, warc

TOKENIZERS = os.environ["TOKENIZER_DIR"]
JSON, RANKS = f"{TOKENIZERS}/byte_bpe_50k.json", f"{TOKENIZERS}/byte_bpe_50k.tiktoken"
SCHEMA = "doc_id long, text string, lang string, source string, row string, n_words int"
WORDS = "the of and stone river window carry under green letter seven music paper cloud winter bridge".split()


def prose(seed: int, size: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, size).tolist())


@pytest.fixture(scope="module")
def docs(spark):
    """Prose, copies, near copies, and texts that are null, empty, blank or very
    long; repeated and null ids; columns that clash with names the operators use."""
    texts = [prose(i, 60 + i) for i in range(40)]
    odd = [None, "", " \n\t", "it's  'start\n\n x<|endoftext|>y", "x" * 5000, "日本 é 12 !!", prose(99, 20_000), texts[0], texts[1].replace("river", "rivers", 1)]
    rows = [(i, t, "en" if i % 2 else None, "a" if i % 3 else None, "r", 1) for i, t in enumerate(texts + odd)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id here", "en", "a", None, None)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_tokens_match_the_libraries(docs, none):
    import tiktoken
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(JSON)
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ranked = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=byte_pairs.read_ranks(RANKS), special_tokens={})
    rows = [(r["doc_id"], r["text"] or "") for r in docs.collect()]
    ids = {t: library.encode(t, add_special_tokens=False).ids for _, t in rows}
    counted = Counter((d, len(t.encode()), len(ids[t]), len(ids[t]) > 1024) for d, t in rows)
    for size in (token_counts.BUCKET_BYTES, 1000):
        assert Counter(map(tuple, token_counts.count_tokens(docs, JSON, bucket_bytes=size).collect())) == counted

    trips = Counter()
    for d, t in rows:
        own = ranked.encode_ordinary(t)
        trips[d, len(own), hashlib.sha256(" ".join(map(str, own)).encode()).hexdigest(), hashlib.sha256(t.encode()).hexdigest()] += 1
    assert Counter(map(tuple, byte_pairs.round_trip_digests(docs, RANKS).collect())) == trips

    pieces = Counter()
    for d, t in rows:
        own, at = [*ids[t], packing.END_ID], 0
        while at < len(own):
            size = min(2048, 1 << (len(own) - at).bit_length() - 1)
            pieces[d, at, size, zlib.crc32(np.array(own[at : at + size], "<u4").tobytes()), len(own)] += 1
            at += size
    packed = packing.pack_documents(docs, JSON).collect()
    assert Counter(tuple(p)[:5] for p in packed) == pieces
    assert len({p["sequence_id"] for p in packed}) == len(packed) and all(len(p["ids"]) == p["length"] for p in packed)
    assert token_counts.count_tokens(none, JSON).isEmpty() and packing.pack_documents(none, JSON).isEmpty()


def test_urls_follow_the_longest_rule_and_then_the_model(spark):
    rules = {"com/": "allow", "shop.com/en/": "block", "www.shop.com/en/": "allow"}
    urls = ["http://A.com/x?y", "https://m.shop.com/en/1#t", "http://www.shop.com/en/", "http://a.com", "nothing", None, "ftp://é.org/a b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = spark.createDataFrame([(f"http://{n}{i}.org/", n == "casino") for i in range(40) for n in ("casino", "museum")], "url string, blocked boolean")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages, rules, labelled).collect()}
    assert [found[i]["rule"] for i in range(7)] == ["com/", "shop.com/en/", "www.shop.com/en/", None, None, None, None]
    assert [found[i]["verdict"] for i in range(3)] == ["allow", "block", "allow"]
    assert (found[0]["host"], found[0]["path"], found[5]["host"], found[6]["path"]) == ("a.com", "/x", "", "/a b")
    unseen = spark.createDataFrame([(1, "http://casino777.org/"), (2, "http://museum777.org/")], "page_id long, url string")
    assert [r["verdict"] for r in url_filter.judge_urls(unseen, rules, labelled).orderBy("page_id").collect()] == ["block", "allow"]


def test_archives_give_back_payloads_that_hold_records(spark, tmp_path):
    inner = f"{warc.MAGIC}WARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 23\r\n\r\nHTTP/1.1 200 OK\r\n\r\nabcd\r\n\r\n"
    html = ["<p>é</p>", None, "", warc.MAGIC, f"a{inner}b", inner * 2, "same", "same", f"{warc.MAGIC}Content-Length: 99999\r\n\r\n{inner}"]
    pages = spark.createDataFrame([(i, "u\r\nv" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), f"{tmp_path}/archives")
    last = {h or "": i for i, h in enumerate(html)}
    expected = set()
    for i, h in enumerate(h or "" for h in html):
        digest = base64.b32encode(hashlib.sha1(h.encode()).digest()).decode()
        expected.add((i, len(h.encode()), digest, "response" if last[h] == i else "revisit", None if last[h] == i else last[h]))
    records = warc.read_archives(spark, f"{tmp_path}/archives").drop("archive", "offset").collect()
    assert {tuple(r) for r in records} == expected and len(records) == len(html)


def test_near_duplicates_match_brute_force(docs, none):
    found = {(r["doc_id"], r["group_id"]) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    group = dict(found)
    assert group[47] == 0 and group[48] == 1 and group[41] == 40 and group[2] == 2 and group[None] is None
    kept = near_duplicates.keep_first(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group.values()))
    assert near_duplicates.near_duplicate_groups(none).isEmpty()


def test_groups_of_many_alike_texts_match_brute_force(spark, monkeypatch):
    """Texts around the limit of similarity to each other, in cells of a few texts."""
    monkeypatch.setattr(near_duplicates, "CELL_TEXTS", 8)
    random, texts = np.random.default_rng(5), []
    for i in range(90):
        words = prose(i % 2, 200).split()
        for at in random.choice(200, random.integers(1, 7), replace=False):
            words[at] = f"changed{random.integers(1000)}"
        texts.append(words)
    bags = [Counter(tuple(t[i : i + 5]) for i in range(196)) for t in texts]
    group = list(range(90))
    for i in range(90):
        for j in range(i):
            if group[i] != group[j] and (bags[i] & bags[j]).total() >= 0.8 * (bags[i] | bags[j]).total():
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert len(set(group)) > 2
    assert dict(near_duplicates.near_duplicate_groups(docs).select("doc_id", "group_id").collect()) == dict(enumerate(group))


def test_signatures_estimate_weighted_similarity():
    random, agree, true = np.random.default_rng(0), [], []
    for _ in range(40):
        a, hashes = random.integers(1, 12, 60), np.sort(random.integers(0, 1 << 48, 60).astype(np.uint64))
        b = np.where(np.arange(60) < 20, random.integers(1, 12, 60), a)
        one, two = (near_duplicates.signatures(np.zeros(60, np.int64), hashes, w, 1)[0] for w in (a, b))
        agree.append((one == two).mean())
        true.append(np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(agree) - np.mean(true)) < 0.02


def test_text_statistics_match_brute_force(docs, none):
    for r in quality_rules.judge_documents(docs).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        places: dict = {}
        for i in range(len(words) - 7):
            places.setdefault(tuple(words[i : i + 8]), []).append(i)
        covered = {j for p in places.values() if len(p) > 1 for i in p for j in range(i, i + 8)}
        lines = [line for line in (r["text"] or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert (r["n_symbols"], r["n_dup_lines"]) == (len(re.findall(r"[#*$%&|<>]", r["text"] or "")), len(lines) - len(set(lines)))
        assert r["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    assert quality_rules.keep_typical(docs).columns == docs.columns
    assert quality_rules.judge_documents(none).isEmpty()


def test_outliers_of_a_clean_source_are_rejected(spark):
    """Made-up texts: lines of five words; then texts with half of these copied, a sign
    after every fourth word, or words three times as long."""
    def lines(seed: int) -> list[str]:
        words = prose(seed, 150).split()
        return [" ".join(words[i : i + 5]) + f" {i}" for i in range(0, 150, 5)]

    clean = [(i, "\n".join(lines(i)), "en", ("a", "b", None, "")[i % 4] if i < 200 else f"small{i}") for i in range(204)]
    mixed = sum(([a, b] for a, b in zip(lines(300)[:15], np.random.default_rng(0).permutation(lines(300)[:15]).tolist())), [])
    odd = ["\n".join(mixed), re.sub(r"((\S+\s+){4})", r"\1# ", "\n".join(lines(301))), re.sub(r"(\w+)", r"\1\1\1", "\n".join(lines(302)))]
    rows = clean + [(1000 + 10 * i + j, text, "en", source) for i, text in enumerate(odd) for j, source in enumerate(["a", None, ""])]
    # The only text of a source shifts its own centre a little, so it must be further out.
    rows += [(2000, odd[0], "en", "alone0"), (2001, re.sub(r"(\S+\s+)", r"\1# ", "\n".join(lines(301))), "en", "alone1"), (2002, odd[2], "en", "alone2")]
    found = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert not any(r["base_failed"] for r in found)
    assert {r["doc_id"] for r in found if r["kept"]} == set(range(204)), [(r["doc_id"], r["distance"]) for r in found if r["kept"] != (r["doc_id"] < 204)]


def test_classifier_learns_and_scores_odd_texts(spark, docs, none):
    rows = [(i, prose(i, 50) if i % 2 else " | ".join(prose(i, 30).split()), i % 2) for i in range(300)]
    made = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scores = quality_classifier.score_documents(made, made.filter("doc_id < 200").select("doc_id", "label"))
    held = [r["predicted"] == r["doc_id"] % 2 for r in scores.filter("doc_id >= 200").collect()]
    assert np.mean(held) > 0.95
    odd = quality_classifier.score_documents(docs, none.select("doc_id", F.lit(1).alias("label"))).collect()
    assert len(odd) == docs.count() and all(0 <= r["score"] <= 1 for r in odd)


def test_baseline_scores_match_brute_force(docs):
    learns = F.coalesce(F.col("doc_id") % 4 != 1, F.lit(True))
    rows, counts = docs.collect(), Counter()
    for r in rows:
        if r["doc_id"] is None or r["doc_id"] % 4 != 1:
            counts.update([*language_model.words_of(r["text"] or ""), b" "])
    total, distinct, expected = sum(counts.values()), len(counts), Counter()
    for r in rows:
        tokens = [*language_model.words_of(r["text"] or ""), b" "]
        base = sum(np.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens)
        expected[r["doc_id"], len(tokens), sum(counts[t] > 0 for t in tokens), total, round(base, 4)] += 1
    scores = []
    for common in (200_000, 5):
        found = language_model.score_documents(docs, learns, RANKS, common_words=common).collect()
        assert Counter((*tuple(r)[:4], round(r["base_score"], 4)) for r in found) == expected
        assert all(np.isfinite(r["score"]) and r["score"] < 0 for r in found)
        scores.append(sorted(r["score"] for r in found))
    assert np.allclose(*scores, rtol=1e-6)  # joined counts are used like those sent to the tasks


def test_learnt_subwords_join_the_most_frequent_neighbours():
    """Made-up words of two letters, with runs of equal ones."""
    random = np.random.default_rng(6)
    words = {b" " + bytes(random.choice([97, 98], random.integers(1, 10)).tolist()): int(random.integers(1, 10)) for _ in range(40)}
    given = {bytes([i]): i for i in range(256)} | {b"zz": 256}
    ranks, times = byte_pairs.learn_ranks(given, words, 290)
    spelled = {w: [bytes([b]) for b in w] for w in words}
    for new in sorted(ranks, key=ranks.get)[257:]:
        pairs: Counter = Counter()
        for word, own in spelled.items():
            pairs.update({p: words[word] * n for p, n in Counter(zip(own, own[1:])).items()})
        left, right = next(p for p, n in pairs.items() if n == max(pairs.values()) and p[0] + p[1] == new)
        for word, own in spelled.items():
            merged: list[bytes] = []
            while own:
                size = 2 if own[:2] == [left, right] else 1
                merged.append(b"".join(own[:size]))
                own = own[size:]
            spelled[word] = merged
    expected: Counter = Counter()
    for word, own in spelled.items():
        expected.update({t: words[word] * n for t, n in Counter(own).items()})
    assert len(ranks) == 290 and {t: times[r] for t, r in ranks.items() if times[r]} == expected
    assert byte_pairs.learn_ranks(given, {}, 290)[0] == given


def test_the_words_before_tell_how_a_word_ends(spark):
    """Made-up texts: both words in z begin alike and are equally frequent."""
    known = [("ka zq " if i % 2 else "mo zx ") * 40 for i in range(200)]
    rows = [*enumerate(known), (1000, "ka zq " * 20), (1001, "ka zx " * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    scores = {r["doc_id"]: r["score"] for r in language_model.score_documents(docs, F.col("doc_id") < 1000, RANKS).collect()}
    assert scores[1000] > scores[1001] + 5


def test_scores_match_plain_attention_one_token_at_a_time():
    """Texts shorter and longer than a window; every token's chances sum to one."""
    random, size = np.random.default_rng(4), language_model.SUBWORDS + 1
    model = attention.AttentionModel(size, attention.frequency_places(random.integers(0, 99, size)))
    for name in ("back", "group_base"):
        model.weights[name] = random.normal(size=model.weights[name].shape).astype(np.float32)
    model.tables()
    w, counts = {n: v.astype(float) for n, v in model.weights.items()}, np.array([2, 5, 150])
    ids, expected = random.integers(0, size, counts.sum()), []
    for text in np.split(ids, np.cumsum(counts)[:-1]):
        for i in range(len(text) - 1):
            low = i // attention.STEP * attention.STEP - attention.REACH  # where the window begins
            seen = w["token"][text[max(low, 0) : i + 1]]
            heed = np.exp((w["token"][text[i]] @ w["query"]) @ (seen @ w["key"]).T / attention.WIDTH**0.5 + w["back"][np.arange(len(seen))[::-1]])
            context = np.append(heed / heed.sum() @ (seen @ w["value"]), w["token"][text[i]])
            groups, members = np.exp(context @ w["group"] + w["group_base"]), np.exp(np.einsum("i,gim->gm", context, w["member"]) + w["member_base"])
            chances = (groups / groups.sum())[:, None] * members / members.sum(axis=1, keepdims=True)
            assert abs(chances.ravel()[model.place].sum() - 1) < 1e-6
            expected.append(np.log10(chances.ravel()[model.place[text[i + 1]]]))
    assert np.allclose(model.score(ids, counts), expected, atol=1e-4)


def test_attention_follows_the_slope_of_its_loss():
    random, size = np.random.default_rng(5), language_model.SUBWORDS + 1
    model = attention.AttentionModel(size, attention.frequency_places(np.arange(size)))
    ids = random.integers(0, size, 41)
    place, inside = attention.visible(*attention.windows(np.array([40])))
    slope = model.learn(ids[place], inside, ids[place[:, attention.REACH :] + 1], inside[:, attention.REACH :])

    def loss() -> float:
        model.tables()
        return -model.score(ids, np.array([41])).mean() * np.log(10)

    for name, weights in model.weights.items():
        way = np.sign(slope[name]).astype(np.float32) * np.float32(1e-3)
        changed = []
        for sign in (1, -1):
            model.weights[name] = weights + sign * way
            changed.append(loss())
        model.weights[name] = weights
        assert np.isclose((changed[0] - changed[1]) / 2e-3, np.abs(slope[name]).sum(), rtol=0.05, atol=1e-3), name


def test_neighbours_reach_most_of_brute_force(spark):
    points = np.random.default_rng(1).normal(size=(1500, 16)).round(3)
    points[7] = points[3]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [1.0, None])]
    rows += [rows[50], rows[50], rows[51]]  # a query and a candidate stored more than once
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict = {}
    for r in neighbours.nearest(vectors, F.col("vec_id") % 50 == 0, block=600).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    recall = []
    for q, near in found.items():
        distance = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        true = [i for i in np.lexsort((np.arange(1500), distance)) if i != q][:10]
        recall.append(len(set(true) & {v for v, _ in near.values()}) / 10)
        assert len({v for v, _ in near.values()}) == 10 and sorted(near) == list(range(1, 11)) and all(abs(distance[v] - s) < 1e-12 for v, s in near.values())
    assert len(found) == 30 and np.mean(recall) >= 0.9

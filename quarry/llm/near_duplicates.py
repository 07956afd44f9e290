"""Find groups of near-duplicate documents.

Two documents are near duplicates if the multisets of their five-word shingles
overlap by at least 0.8 (weighted Jaccard).  BagMinHash signatures, whose entries
agree with that probability, bring candidates together in bands; each candidate
pair is then checked on the multisets themselves.  Groups are the connected
components.  Equal texts are one node throughout, so copies cost nothing.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import offsets, stored, text_slices

SHINGLE, SIMILARITY = 5, 0.8
# 25 bands of 6: a pair at 0.8 shares none with a chance of 1 in 2000.
BANDS, ROWS = 25, 6
REMEMBERED = 300_000
# Rows of 64 bits in the bitmap that picks out texts to check.
BITMAP_ROWS = 1 << 18
# Texts, and shingles in all, of one side of a comparison inside a task.
CELL_TEXTS, CELL_SHINGLES = 512, 1 << 19
WORD = re.compile(r"[^\x20\x09-\x0D]+")
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordHashes(dict):
    """The 64-bit hash of every word that was met."""

    def __missing__(self, word: str) -> int:
        value = self[word] = int.from_bytes(hashlib.blake2b(word.encode(), digest_size=8).digest())
        return value

    def shingles(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct shingles of every text: text number, 48-bit hash, and weight.
        A text with fewer words than a shingle has one of all its words."""
        if len(self) > REMEMBERED:
            self.clear()
        words = [WORD.findall(text) for text in texts]
        counts = np.array([len(own) for own in words], np.int64)
        codes = np.fromiter((self[w] for own in words for w in own), np.uint64, int(counts.sum()))
        text = np.repeat(np.arange(len(texts)), counts)
        left = np.repeat(np.cumsum(counts), counts) - np.arange(len(codes))  # words from here to the end
        padded, hashes = np.append(codes, np.zeros(SHINGLE, np.uint64)), np.zeros(len(codes), np.uint64)
        for i in range(SHINGLE):
            hashes = np.where(left > i, mix(hashes * GOLDEN + padded[i : i + len(codes)]), hashes)
        first = np.arange(len(codes)) == np.repeat(offsets(counts)[:-1], counts)
        whole = (left >= SHINGLE) | first
        keys = np.sort((text[whole].astype(np.uint64) << np.uint64(48)) | (hashes[whole] >> np.uint64(16)))
        starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        keys, weights = keys[starts], np.diff(np.append(starts, len(keys)))
        return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64(0xFFFFFFFFFFFF), weights


def signatures(text: np.ndarray, hashes: np.ndarray, weights: np.ndarray, count: int, size: int = BANDS * ROWS) -> np.ndarray:
    """BagMinHash signatures of ``count`` texts, a row of ``size`` numbers each.

    Every unit of a shingle's weight is a Poisson process of points in time, each
    point falling into a random entry; an entry takes the earliest point's number.
    The units 1, 2, 3-4, 5-8, ... share a process of their joint rate, whose points
    are handed down to one unit and count only if the weight reaches it.  Only
    points up to a time by which every entry is likely filled are made; texts with
    an entry left empty go on to later times.  Texts without shingles have zeros.
    """
    total = np.bincount(text, weights, count)
    out, time = np.zeros((count, size), np.uint64), np.full((count, size), np.inf)
    level = np.zeros(len(text), np.int64)
    blocks = [(text, hashes, weights, level)]
    for j in range(1, int(weights.max(initial=1) - 1).bit_length() + 1):
        more = weights > 1 << (j - 1)
        blocks.append((text[more], hashes[more], weights[more], level[more] + j))
    text, hashes, weights, level = (np.concatenate(c) for c in zip(*blocks))
    rate = np.where(level > 0, 2.0 ** (level - 1), 1.0)
    first_unit = np.where(level > 0, 1 << np.maximum(level - 1, 0), 0)
    state = mix(hashes + level.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    horizon, todo = (np.log(size) + 4.0) * size / np.maximum(total, 1), total > 0
    while todo.any():
        which = np.flatnonzero(todo[text])
        at, key, limit = np.zeros(len(which)), state[which], horizon[text[which]]
        while len(which):
            key = mix(key + GOLDEN)
            at = at - np.log(((key >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / rate[which]
            alive = at <= limit
            which, at, key, limit = which[alive], at[alive], key[alive], limit[alive]
            place = mix(key ^ GOLDEN)
            unit = first_unit[which] + ((place >> np.uint64(32)).astype(float) * 2.0**-32 * rate[which]).astype(np.int64)
            hit = unit < weights[which]
            row, entry, when, number = text[which][hit], ((place[hit] & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64), at[hit], key[hit]
            slot = row * size + entry
            np.minimum.at(time.ravel(), slot, when)
            won = time.ravel()[slot] == when
            out.ravel()[slot[won]] = number[won]
        todo &= np.isinf(time).any(axis=1)
        horizon = np.where(todo, horizon * 2, horizon)
    return out


def multiset(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A multiset of shingles as a sorted set: the k-th copy has its own number."""
    copy = np.arange(int(weights.sum())) - np.repeat(np.cumsum(weights) - weights, weights)
    return np.sort(mix(np.repeat(hashes, weights) + copy.astype(np.uint64) * GOLDEN))


def _node(text: str = "text") -> Column:
    """What stands for all documents with this text; a null text is an empty one."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary"))).alias("node")


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = WordHashes()
    for batch in batches:
        for part, texts in text_slices(batch):
            text, hashes, weights = known.shingles(texts)
            sizes = np.bincount(text, weights, len(texts)).astype(np.int64)
            found = signatures(text, hashes, weights, len(texts)).reshape(len(texts), BANDS, ROWS)
            keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(texts), 1))
            for i in range(ROWS):
                keys = mix(keys * GOLDEN + found[:, :, i])
            filled = np.flatnonzero(sizes)
            keys = pa.ListArray.from_arrays(pa.array(np.arange(len(filled) + 1) * BANDS, pa.int32()), pa.array(keys[filled].ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("node").take(pa.array(filled)), pa.array(sizes[filled]), keys], names=["node", "size", "keys"])


def _multisets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = WordHashes()
    for batch in batches:
        for part, texts in text_slices(batch):
            text, hashes, weights = known.shingles(texts)
            edges = np.searchsorted(text, np.arange(len(texts) + 1)).tolist()
            sets = [multiset(hashes[a:b], weights[a:b]).tobytes() for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays([part.column("node"), pa.array(sets, pa.binary())], names=["node", "shingles"])


def _spanning_links(cell: pa.Table) -> pa.Table:
    """Links of similar texts that join the groups in a cell; every row marked
    ``left`` is compared with all rows, and no link is given within a group."""
    sets = [np.frombuffer(s.as_py(), np.uint64) for s in cell.column("shingles")]
    sizes, nodes = np.array([len(s) for s in sets]), cell.column("node").to_pylist()
    starts, group = offsets(sizes), np.unique(cell.column("root").to_numpy(), return_inverse=True)[1]
    values, ids = np.unique(np.concatenate(sets), return_inverse=True)
    links = []
    for i in np.flatnonzero(cell.column("left").to_numpy()):
        held = np.zeros(len(values), bool)
        held[ids[starts[i] : starts[i + 1]]] = True
        common = np.add.reduceat(held[ids], starts[:-1], dtype=np.int64)
        found = np.flatnonzero((common / (sizes + sizes[i] - common) >= SIMILARITY) & (group != group[i]))
        joined, first = np.unique(group[found], return_index=True)
        links += [(nodes[i], nodes[j]) for j in found[first]]
        group[np.isin(group, joined)] = group[i]
    return pa.table({"a": pa.array([a for a, _ in links], pa.binary()), "b": pa.array([b for _, b in links], pa.binary())})


def _texts_of(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """One text for each of ``nodes`` (node).

    A broadcast bitmap of the nodes' hashes, of fixed size, spares most other texts
    the shuffle of the exact join that follows."""
    slot = F.pmod(F.xxhash64("node"), F.lit(BITMAP_ROWS * 64))
    bit, row = F.expr("shiftleft(1L, cast(slot % 64 as int))"), F.floor(F.col("slot") / 64).alias("row")
    bits = nodes.select(slot.alias("slot")).select(row, bit.alias("bit")).groupBy("row").agg(F.bit_or("bit").alias("bits"))
    rows = docs.select(_node(), "text").withColumn("slot", slot).select("node", "text", row, bit.alias("bit"))
    likely = rows.join(F.broadcast(bits), "row").filter(F.col("bits").bitwiseAND(F.col("bit")) != 0)
    return likely.select("node", "text").join(nodes, "node").dropDuplicates(["node"])


def _links(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) that join the groups of similar texts around each centre.

    ``rows`` has centre, node, size, root and left.  All left rows of a centre meet
    all its rows, in cells of bounded size: each side is dealt into pieces, and a
    piece goes to as many cells as the other side has pieces."""

    def pieces(these: Column) -> Column:
        texts, shingles = F.count(F.when(these, 1)) / CELL_TEXTS, F.sum(F.when(these, F.col("size"))) / CELL_SHINGLES
        return F.greatest(F.lit(1), F.ceil(texts), F.ceil(shingles)).cast("int")

    totals = rows.groupBy("centre").agg(F.bool_or("left").alias("open"), pieces(F.col("left")).alias("lefts"), pieces(F.lit(True)).alias("alls"))
    dealt = rows.join(totals.filter("open"), "centre").withColumn("hash", F.xxhash64("node"))
    # Left rows of a single piece are in every cell already.
    alls = dealt.filter("not left or lefts > 1").selectExpr("centre", "node", "root", "false as left", "pmod(hash, alls) as i", "explode(sequence(0, lefts - 1)) as j")
    lefts = dealt.filter("left").selectExpr("centre", "node", "root", "true as left", "explode(sequence(0, alls - 1)) as i", "pmod(hash, lefts) as j")
    cells = alls.unionByName(lefts).join(sets, "node")
    return stored(cells.groupBy("centre", "i", "j").applyInArrow(_spanning_links, "a binary, b binary"), "links")


def _with_centres(pairs: DataFrame) -> DataFrame:
    """Rows in which every text meets its centre alone, where their sizes allow it."""
    near = pairs.filter(F.least("size", "centre_size") >= SIMILARITY * F.greatest("size", "centre_size"))
    centres = near.selectExpr("centre", "centre as node", "centre_size as size", "centre_root as root", "true as left").distinct()
    return near.selectExpr("centre", "node", "size", "root", "false as left").union(centres)


def components(links: DataFrame) -> DataFrame:
    """The connected components of links (a, b): every node with its component's
    smallest node as ``root``.  Large-star and small-star steps alternate until
    nothing changes; no step gathers a node's neighbours."""
    edges, before = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        onward = edges.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(onward.union(least.select("a", F.col("m").alias("b"))).distinct(), "stars")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            roots = edges.select("b").distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("b", "b"))
        before = now


def group_texts(docs: DataFrame) -> DataFrame:
    """The groups of similar texts that are not equal: node, root.

    The centre of a bucket is its text that shares the largest buckets.  Every text
    is checked against its most central centre, then against those centres that are
    still in other groups.  Where a centre has texts in other groups even then, each
    of these is checked against all texts around the centre, so that no candidate
    pair between two groups is left out.
    """
    rows = docs.select(_node(), "text").mapInArrow(_bands, "node binary, size long, keys array<long>")
    nodes = stored(rows.groupBy("node").agg(F.first("size").alias("size"), F.first("keys").alias("keys")), "signatures")
    members = nodes.select("node", "size", F.explode("keys").alias("key"))
    members = stored(members.join(members.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1"), "key"), "members")
    members = members.join(members.groupBy("node").agg(F.sum("n").alias("reach")), "node")
    centres = members.groupBy("key").agg(F.max(F.struct("reach", "node", "size")).alias("c"))
    places = members.join(centres, "key").selectExpr("node", "size", "c.node as centre", "c.size as centre_size", "c.reach as centre_reach")
    places = stored(places.distinct(), "places")
    sets = stored(_texts_of(places.select("node").distinct(), docs).mapInArrow(_multisets, "node binary, shingles binary"), "shingles")

    first = places.filter("node <> centre").groupBy("node", "size").agg(F.max(F.struct("centre_reach", "centre", "centre_size")).alias("c"))
    first = first.selectExpr("node", "size", "node as root", "c.centre", "c.centre_size", "c.centre as centre_root")
    links = _links(_with_centres(first), sets)
    for turn in ("centres", "all"):
        groups = components(links)
        rooted = places.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
        rooted = rooted.join(groups.selectExpr("node as centre", "root as centre_root"), "centre", "left").withColumn("centre_root", F.coalesce("centre_root", "centre"))
        apart = F.col("root") != F.col("centre_root")
        rows = _with_centres(rooted.filter(apart)) if turn == "centres" else rooted.select("centre", "node", "size", "root", apart.alias("left"))
        links = links.union(_links(rows, sets))
    return components(links)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """The group of every document.

    One row per row of ``docs``: doc_id; group_id, the smallest doc_id of its group
    (its own if it is alone); group_size, the group's documents.  Texts that are
    equal, also empty or null ones, are in one group.
    """
    groups = stored(group_texts(docs), "groups")
    placed = stored(docs.select("doc_id", _node()).join(groups, "node", "left").select("doc_id", F.coalesce("root", "node").alias("root")), "placed")
    sizes = placed.groupBy("root").agg(F.min("doc_id").alias("group_id"), F.count("*").alias("group_size"))
    return placed.join(sizes, "root").select("doc_id", "group_id", "group_size")


def keep_first(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group, unchanged: that of the smallest doc_id."""
    groups = stored(group_texts(docs), "groups")
    rows = docs.select(F.struct("*").alias("document"), _node(), "doc_id")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "node")
    firsts = rows.select("node", order.alias("order")).join(groups, "node", "left").groupBy(F.coalesce("root", "node")).agg(F.min("order").alias("order"))
    kept = rows.join(firsts.select("order.node", F.col("order.doc_id").alias("first_id")), "node").filter(F.col("doc_id").eqNullSafe(F.col("first_id")))
    return kept.dropDuplicates(["node"]).select("document.*")

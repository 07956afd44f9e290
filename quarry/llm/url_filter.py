"""Allow or block pages by their URL: stated rules first, a trained model for the rest.

The model is a logistic regression on hashed character n-grams of host and path.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import share

ALLOW, BLOCK = "allow", "block"
GRAMS = (2, 3, 4)
BUCKETS = 1 << 16


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path of a URL; empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.  ``example.com/en/`` fits that host and
    its subdomains where the path starts with ``/en/``."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def gram_features(hosts: list[str], paths: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character n-grams of every address, flat, and where each
    address starts.  Marks between host and path keep their n-grams apart."""
    texts = [f"\1{h}\2{p}\3\3\3" for h, p in zip(hosts, paths)]
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
    codes = np.concatenate([codes, np.zeros(max(GRAMS), np.uint64)])
    size = len(codes) - max(GRAMS)
    grams = np.zeros((size, len(GRAMS)), np.int64)
    for k, n in enumerate(GRAMS):
        key = np.full(size, n, np.uint64)
        for i in range(n):
            key = (key ^ codes[i : i + size]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(31)
        grams[:, k] = key % np.uint64(BUCKETS)
    lengths = np.array([len(t) for t in texts], np.int64) * len(GRAMS)
    return grams.ravel(), np.cumsum(lengths) - lengths


@dataclass
class UrlModel:
    """Weights per n-gram bucket; positive ones speak for blocking."""

    weights: np.ndarray
    bias: float

    def block_probability(self, hosts: list[str], paths: list[str]) -> np.ndarray:
        if not hosts:
            return np.zeros(0)
        grams, starts = gram_features(hosts, paths)
        count = np.diff(np.append(starts, len(grams)))
        total = np.add.reduceat(self.weights[grams], starts) / np.sqrt(count)
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


def train(hosts: list[str], paths: list[str], blocked: list[bool], steps: int = 150, rate: float = 1.0, decay: float = 1e-4) -> UrlModel:
    """Fit the regression by gradient descent with a rate per weight.  With no
    examples every address has an even chance; with one class, it always wins."""
    model, target = UrlModel(np.zeros(BUCKETS), 0.0), np.array(blocked, float)
    if not len(target):
        return model
    grams, starts = gram_features(hosts, paths)
    count = np.diff(np.append(starts, len(grams)))
    seen, bias_seen = np.full(BUCKETS, 1e-8), 1e-8
    for _ in range(steps):
        error = (model.block_probability(hosts, paths) - target) / len(target)
        slope = np.bincount(grams, np.repeat(error / np.sqrt(count), count), BUCKETS) + decay * model.weights
        seen += slope**2
        bias_seen += error.sum() ** 2
        model.weights -= rate * slope / np.sqrt(seen)
        model.bias -= rate * error.sum() / np.sqrt(bias_seen)
    return model


def judge_urls(pages: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None, training_rows: int = 4000) -> DataFrame:
    """A verdict for every page.

    ``rules`` maps rules like ``example.com/en/`` to ``allow`` or ``block``; the
    longest that fits decides.  Other pages are judged by a model trained on
    ``labelled`` (url, blocked), or without it on addresses that the rules decide;
    in both cases on ``training_rows`` different addresses at most, picked by hash.
    One row per page: page_id, host, path, rule, verdict, block_probability.  A
    null URL has an empty host and path and is judged by the model.
    """
    blocking = [r for r, verdict in rules.items() if verdict == BLOCK]
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        known = parsed.filter("rule is not null").select("host", "path", F.col("rule").isin(blocking).alias("blocked"))
    else:
        known = labelled.filter("blocked is not null").select("url", "blocked").select(host.alias("host"), path.alias("path"), "blocked")
    sample = known.distinct().orderBy(F.xxhash64("host", "path"), "host", "path", "blocked").limit(training_rows).collect()
    model = share(pages.sparkSession, train(*([r[c] for r in sample] for c in ("host", "path", "blocked"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = model().block_probability(batch.column("host").to_pylist(), batch.column("path").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance, pa.float64())], names=[*batch.schema.names, "block_probability"])

    judged = parsed.mapInArrow(run, parsed.withColumn("block_probability", F.lit(0.0)).schema)
    by_rule = F.when(F.col("rule").isin(blocking), BLOCK).when(F.col("rule").isNotNull(), ALLOW)
    by_model = F.when(F.col("block_probability") >= 0.5, BLOCK).otherwise(ALLOW)
    return judged.select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_model).alias("verdict"), "block_probability")

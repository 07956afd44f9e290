"""The purchases feed applied in batches, replayed and resumed."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from quarry.operators.merge import merge_sales
from quarry.plans import oracle_sql
from quarry.sources.tables import SCHEMAS, read_table
from quarry.streaming import revenue
from quarry.streaming.ingest import run_history_ingest
from quarry.streaming.revenue import apply_batch, current_revenue, run_city_monthly_revenue
from tests.oracle import assert_same, run_sql


@pytest.fixture(scope="module")
def landing(odd_dir):
    """The odd purchases feed cut into four files in arrival order."""
    table = pq.read_table(os.path.join(odd_dir, "purchases.parquet")).sort_by("loaded_at")
    folder = tempfile.mkdtemp(prefix="quarry-landing-")
    n = table.num_rows
    cuts = [0, n // 4, n // 2, 3 * n // 4, n]
    paths = []
    for i in range(4):
        path = os.path.join(folder, f"part{i}", f"purchases_{i}.parquet")
        os.makedirs(os.path.dirname(path))
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), path)
        paths.append(os.path.dirname(path))
    return paths


def _expected(name, odd_dir):
    return run_sql(oracle_sql(name), odd_dir)


def test_upsert_follows_the_files_of_its_feed(spark, landing, odd_dir, tmp_path):
    """Files arrive one by one, the same feed is merged again, and one file is replaced."""
    table, source = str(tmp_path / "sales"), tmp_path / "feed"
    source.mkdir()
    stamps = []
    for part in landing:
        name = os.listdir(part)[0]
        shutil.copy(f"{part}/{name}", source / name)
        for _ in range(2):
            merged = merge_sales(spark, table, str(source))
            stamps.append({f: os.stat(f.removeprefix("file://")).st_mtime_ns for f in merged.inputFiles()})
    assert stamps[0::2] == stamps[1::2] and len(os.listdir(table)) == 2  # merging again writes nothing
    assert_same(merged.toPandas(), _expected("upsert_purchases", odd_dir))
    pq.write_table(pq.read_table(source / name).slice(0, 1), source / name)
    rest = spark.read.schema(SCHEMAS["purchases"]).parquet(str(source))
    again = merge_sales(spark, table, str(source))
    assert again.count() == rest.select("sale_id").distinct().count() < merged.count() + 1
    assert again.join(rest, rest.columns, "left_anti").where("total is not null and rating is not null and product_id is not null and customer_id is not null and sale_date is not null").isEmpty()


def _stage(paths, upto):
    """A source folder holding the first ``upto`` landed files (links, no copies)."""
    folder = tempfile.mkdtemp(prefix="quarry-source-")
    for p in paths[:upto]:
        for f in os.listdir(p):
            os.symlink(os.path.join(p, f), os.path.join(folder, f))
    return folder


def test_history_stream_resumes_without_loss_or_repeat(spark, landing, odd_dir):
    out = tempfile.mkdtemp(prefix="quarry-history-")
    source = _stage(landing, 2)
    run_history_ingest(spark, source, f"{out}/table", f"{out}/ckpt", max_files=1)
    for p in landing[2:]:
        for f in os.listdir(p):
            os.symlink(os.path.join(p, f), os.path.join(source, f))
    got = run_history_ingest(spark, source, f"{out}/table", f"{out}/ckpt", max_files=1).toPandas()
    assert_same(got, _expected("stream_purchases_ingest", odd_dir))


@pytest.mark.parametrize("merge_every", [2, 20])
def test_revenue_stream_resumes_and_replays(spark, landing, odd_dir, merge_every, monkeypatch):
    monkeypatch.setattr(revenue, "MERGE_EVERY", merge_every)
    out = tempfile.mkdtemp(prefix="quarry-revenue-")
    shoppers = read_table(spark, odd_dir, "shoppers")
    cities = read_table(spark, odd_dir, "cities")
    source = _stage(landing, 2)
    run_city_monthly_revenue(spark, source, f"{out}/state", f"{out}/ckpt", shoppers, cities, max_files=1)
    for p in landing[2:]:
        for f in os.listdir(p):
            os.symlink(os.path.join(p, f), os.path.join(source, f))
    run_city_monthly_revenue(spark, source, f"{out}/state", f"{out}/ckpt", shoppers, cities, max_files=1)
    # Replaying an already committed batch leaves the totals unchanged.
    apply_batch(spark, spark.read.schema(SCHEMAS["purchases"]).parquet(landing[3]), 3, f"{out}/state", shoppers, cities)
    got = current_revenue(spark, f"{out}/state").toPandas()
    assert_same(got, _expected("stream_city_monthly_revenue", odd_dir))


def test_streams_read_a_folder_of_part_files(spark, small_dir, tmp_path):
    """A table stored as part files gives what the same rows in one file give."""
    from quarry.plans import feed
    from quarry.sources.tables import read_table

    for name in ("purchases", "shoppers", "cities"):
        read_table(spark, small_dir, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for query in (feed.stream_purchases_ingest, feed.stream_city_monthly_revenue):
        parts, whole = query(spark, str(tmp_path)), query(spark, small_dir)
        assert whole.count() > 0
        assert parts.exceptAll(whole).isEmpty() and whole.exceptAll(parts).isEmpty()

"""Sources, catalog tables and the smaller cleaning and feature operators."""

import os
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from quarry.operators.cleaning import cut_bins, flag_copies
from quarry.operators.distributions import density_histogram, histogram, with_bins
from quarry.operators.ml import encode_labels
from quarry.sources.catalog import append_rows, create_table, drop_table, recreate_table
from quarry.sources.csv import DEFAULT_NULL_TOKENS, read_csv_table
from quarry.sources.tables import SCHEMAS


def test_read_csv_table_null_tokens_quotes_and_order(spark):
    folder = tempfile.mkdtemp(prefix="quarry-csv-")
    # Made-up rows: a doubled quote, an embedded comma and newline, null tokens,
    # and 'None', which stays a value where the caller says so.
    text = 'name,score,note\n"Ann ""A"" Lee",3,None\nBob,NA,"x, y"\n"Cy\nZ",,n/a\n'
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    marks = [t for t in DEFAULT_NULL_TOKENS if t != "None"]
    df = read_csv_table(spark, folder, schema=None, null_tokens=marks)
    rows = df.orderBy("row_order").collect()
    assert [r["name"] for r in rows] == ['Ann "A" Lee', "Bob", "Cy\nZ"]
    assert [r["note"] for r in rows] == ["None", "x, y", None]
    assert [r["score"] for r in rows] == [3, None, None]


def test_types_are_found_by_an_exact_number_grammar(spark, tmp_path):
    """Made-up columns: each holds one kind of value that a plain cast gets wrong."""
    columns = {
        "whole": (["+7", "-007", "9223372036854775807"], "bigint"),
        "too_long": (["9223372036854775808", "1", "2"], "double"),
        "numbers": (["1.", ".5", "-2e+03"], "double"),
        "spaced": ([" 1", "2", "3"], "string"),
        "suffixed": (["1d", "2", "3"], "string"),
        "words": (["Infinity", "1.5", "2"], "string"),
        "dates": (["2024-01-02", "2024-01-03", "2024-01-04"], "string"),
        "blank": (["NA", '"#N/A N/A"', '""'], "string"),
        "marked": (['"None"', "5", "-1.#IND"], "bigint"),
        "lines": (['"a\nb"', '"c,""d"""', '"1\r\n2"'], "string"),
    }
    lines = [",".join(columns)] + [",".join(values[i] for values, _ in columns.values()) for i in range(3)]
    (tmp_path / "a.csv").write_bytes("\n".join(lines).encode())
    (tmp_path / "b.csv").write_bytes(lines[0].encode())
    df = read_csv_table(spark, str(tmp_path), order_col=None)
    assert dict(df.dtypes) == {name: kind for name, (_, kind) in columns.items()}
    rows = df.collect()
    assert len(rows) == 3 and rows[0]["lines"] == "a\nb" and rows[1]["lines"] == 'c,"d"'
    assert [r["marked"] for r in rows] == [None, 5, None] and all(r["blank"] is None for r in rows)
    assert [r["whole"] for r in rows] == [7, -7, 2**63 - 1]


def test_a_table_declared_afresh_never_doubles_its_rows(spark, tmp_path):
    name, rows = "quarry_test_fresh", spark.createDataFrame([("Ada", 7)], "first_name string, employee_id int")
    for session in (spark, spark, spark.newSession()):
        recreate_table(session, name, SCHEMAS["employees"], str(tmp_path / "t"))
        append_rows(rows, name)
        assert [(r["employee_id"], r["first_name"]) for r in spark.table(name).collect()] == [(7, "Ada")]
    drop_table(spark, name)  # its files stay, as those of a session that ended
    assert recreate_table(spark, name, SCHEMAS["employees"], str(tmp_path / "t")).isEmpty()
    drop_table(spark, name)


def test_catalog_append_by_name(spark):
    folder = tempfile.mkdtemp(prefix="quarry-table-")
    name = "quarry_test_staff"
    drop_table(spark, name)
    create_table(spark, name, SCHEMAS["employees"], path=os.path.join(folder, "t"))
    rows = spark.createDataFrame([(7, "Ada", 12)], "employee_id long, first_name string, project_count long")
    append_rows(rows, name)
    append_rows(rows.withColumn("employee_id", F.lit(8)), name)
    got = spark.table(name).orderBy("employee_id").collect()
    assert [(r["employee_id"], r["first_name"], r["project_count"], r["salary"]) for r in got] == [(7, "Ada", 12, None), (8, "Ada", 12, None)]
    assert spark.table(name).schema == SCHEMAS["employees"]
    drop_table(spark, name)
    assert not spark.catalog.tableExists(name)


def test_flag_copies_matches_pandas(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"row_id": rng.permutation(200), "a": rng.integers(0, 3, 200), "b": rng.choice(["x", None], 200)})
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "row_id long, a long, b string")
    got = flag_copies(df).toPandas().set_index("row_id")["is_repeat"].sort_index()
    want = pdf.sort_values("row_id").set_index("row_id").duplicated(subset=["a", "b"]).sort_index()
    assert got.tolist() == want.tolist()


def test_cut_bins_matches_right_closed_bins(spark):
    ages = [None, 0, 1, 25, 26, 45, 50, 60, 61, 100, 101]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    labels = ["a", "b", "c", "d", "e", "f"]
    edges = [0, 25, 35, 45, 50, 60, 100]
    got = [r[0] for r in df.select(cut_bins("age", edges, labels)).collect()]
    want = pd.cut(pd.Series(ages, dtype="float"), edges, labels=labels, right=True)
    assert got == [None if pd.isna(w) else w for w in want]


def test_encode_labels_sorted_from_zero(spark):
    df = spark.createDataFrame([("Non Fiction",), ("Fiction",), (None,), ("Fiction",)], "genre string")
    got = [r["code"] for r in encode_labels(df, "genre", "code").collect()]
    assert got == [1, 0, None, 0]


def test_density_histogram_integrates_to_one(spark):
    rng = np.random.default_rng(5)
    vals = rng.normal(120, 15, 500).round()
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    h = density_histogram(df, "x").toPandas()
    q1, q3 = np.percentile(vals, [25, 75])
    width = 2 * (q3 - q1) * len(vals) ** (-1 / 3)
    assert len(h) == min(50, int(np.ceil((vals.max() - vals.min()) / width)))
    assert abs((h["density"] * (h["bin_high"] - h["bin_low"])).sum() - 1.0) < 1e-9


def test_first_n_readings_use_file_order(spark, small_dir):
    from quarry.plans import store, vehicles
    from quarry.sources.tables import read_table

    o = read_table(spark, small_dir, "store_orders")
    first = o.orderBy("row_id").limit(10).toPandas()
    got = store.category_counts(o, first_n=10).toPandas().set_index("category")["n_rows"].to_dict()
    assert got == first.dropna(subset=["category"]).groupby("category").size().to_dict()
    v = read_table(spark, small_dir, "ev_registrations")
    assert vehicles.forecast(v, as_of_year=2025, first_n=10).orderBy("year").first()["projected"] == 10 * 1.05


def test_values_on_an_edge_are_counted_above_it(spark):
    df = spark.createDataFrame([(v / 10,) for v in range(10, 16)], "x double")
    bars = histogram(df, "x", 5).orderBy("bin").collect()
    assert [r["n_rows"] for r in bars] == [1, 1, 1, 1, 2]
    for r in with_bins(df, ["x"], 5).collect():
        bar = bars[r["x_bin"] - 1]
        assert bar["bin_low"] <= r["x"] and (r["x"] < bar["bin_high"] or r["x_bin"] == 5)

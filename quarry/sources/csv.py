"""Header CSV export and typed re-import.

Fields are quoted where needed with inner quotes doubled, nulls are empty
fields, and no white space is trimmed (Spark's writer trims leading and
trailing spaces by default, which would change values).  Reading uses the
declared schema and accepts fields that span lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def _blank_as_null(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == "", F.lit(None)).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def round_trip_report(spark: SparkSession, name: str, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV at ``path``, read it back and compare.

    Returns one row ``table_name, n_rows_in, n_rows_out, n_mismatched``;
    a row is mismatched when no row read back equals it in every column
    (nulls equal, an empty string equal to null).
    """
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    a = _blank_as_null(df)
    b = _blank_as_null(back)
    cond = reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in df.columns])
    missing = a.join(b, cond, "left_anti")
    return (
        a.agg(F.count("*").alias("n_rows_in"))
        .crossJoin(back.agg(F.count("*").alias("n_rows_out")))
        .crossJoin(missing.agg(F.count("*").alias("n_mismatched")))
        .select(F.lit(name).alias("table_name"), "n_rows_in", "n_rows_out", "n_mismatched")
    )


# Marks that data-frame tools read as missing.  Where one of them is a real value, as
# "None" is in survey answers, pass a shorter list.
DEFAULT_NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
    "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# What counts as a number.  A cast alone would also take white space and words such as
# "Infinity" or "1d".
WHOLE = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def infer_types(df: DataFrame) -> DataFrame:
    """Cast each string column to bigint if all its values are whole numbers of at most
    64 bits, else to double if all are numbers; otherwise, or without values, it stays a
    string.  One aggregation pass finds the types of all columns."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not strings:
        return df
    checks = []
    for i, c in enumerate(strings):
        v = df[c]
        # The digits are cast only where they are known to be digits.
        whole = v.rlike(WHOLE) & F.when(v.rlike(WHOLE), v).try_cast("bigint").isNotNull()
        checks += [F.count(v).alias(f"n{i}"), F.count_if(whole).alias(f"whole{i}"), F.count_if(v.rlike(NUMBER)).alias(f"number{i}")]
    row, types = df.agg(*checks).first(), {}
    for i, c in enumerate(strings):
        if row[f"n{i}"] and row[f"number{i}"] == row[f"n{i}"]:
            types[c] = "bigint" if row[f"whole{i}"] == row[f"n{i}"] else "double"
    return df.select(*(df[c].cast(types[c]).alias(c) if c in types else df[c] for c in df.columns))


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    null_tokens: list[str] | None = None,
    order_col: str | None = "row_order",
) -> DataFrame:
    """Load header CSV files as a table.

    Every field equal to one of ``null_tokens`` becomes null (Spark's reader
    knows only one null token).  Types come from ``schema`` when given;
    otherwise fields are read as text, the null tokens removed, and each
    column becomes bigint, double or string by :func:`infer_types`.  With
    ``order_col``, each row gets a sortable file-order key built from the file
    path, the file split's start and a per-task increasing id.
    """
    tokens = DEFAULT_NULL_TOKENS if null_tokens is None else null_tokens
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
    if schema is not None:
        raw = reader.schema(schema).csv(path)
    else:
        raw = reader.csv(path)
    cols = []
    for f in raw.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType) and tokens:
            c = F.when(c.isin(tokens), F.lit(None)).otherwise(c)
        cols.append(c.alias(f.name))
    if order_col:
        order = F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("seq"),
        )
        cols.append(order.alias(order_col))
    df = raw.select(*cols)
    return infer_types(df) if schema is None else df

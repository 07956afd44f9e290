"""The analyses, one module per subject, and the end-to-end report jobs.

Each module has two layers:

* functions over DataFrames (``quarter_revenue(purchases, shoppers, cities)``)
  that hold the logic and take parameters with the defaults the reports use;
* query functions named after the report (``sales_quarter_revenue(spark,
  base)``) that read the tables under ``base`` and call the first layer.

Oracle SQL for DuckDB, where a report's result can be stated in SQL, lives
in ``plans/sql/<report>.sql`` and is used by the tests.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def oracle_sql(name: str) -> str | None:
    """The DuckDB SQL that states what report ``name`` returns, if any."""
    path = os.path.join(SQL_DIR, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def oracle_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))

"""Named jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding one parquet dataset per warehouse table.
Several jobs also write tables; those go to fresh folders under the
session's shared ``spark.checkpoint.dir``.

Checking SQL (DuckDB dialect, tables registered under their own names)
sits beside the jobs as ``<job>.sql`` and is read with ``checking_sql``.
There ``{other_job}`` stands for the SQL of another job, as a subquery.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)


def checking_sql(name: str) -> str:
    """SQL text that states the result of job ``name`` independently of the DataFrame code."""
    with open(os.path.join(_HERE, "sql", f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    return re.sub(r"\{([a-z]\w*)\}", lambda other: f"({checking_sql(other[1])})", text)


def checking_sql_names() -> list[str]:
    folder = os.path.join(_HERE, "sql")
    return sorted(f[:-4] for f in os.listdir(folder) if f.endswith(".sql"))

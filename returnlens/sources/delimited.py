"""Delimited-text export and import with explicit schemas.

Files are RFC-4180 style: comma separated, a header line, fields quoted
when needed, a quote inside a field doubled, line breaks allowed inside
quoted fields. Reading always uses a declared schema (never inference);
rows whose typed fields do not parse are set aside in a quarantine table
with their raw text instead of being silently dropped or nulled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_COLUMN = "_raw_record"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def _text_options(null_token: str) -> dict:
    # Spark's CSV writer trims blanks around values unless told not to; leading and
    # trailing blanks are data here (addresses, codes), so they are kept both ways.
    return {"header": "true", "sep": ",", "quote": '"', "escape": '"', "nullValue": null_token,
            "emptyValue": '""', "timestampNTZFormat": TIMESTAMP_FORMAT, "timestampFormat": TIMESTAMP_FORMAT,
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def timestamps_as_text(df: DataFrame) -> DataFrame:
    """Timestamps as 'yyyy-MM-dd HH:mm:ss', with a fraction only when it is non-zero."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.col(f.name)
            whole = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
            frac = F.date_format(c, "SSSSSS")
            cols.append(F.when(frac == "000000", whole).otherwise(F.concat(whole, F.lit("."), frac)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_delimited(df: DataFrame, path: str, null_token: str = "") -> str:
    """Write ``df`` as CSV files in folder ``path`` (one folder per table)."""
    (timestamps_as_text(df).write.mode("errorifexists").options(**_text_options(null_token)).csv(path))
    return path


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, null_token: str = "",
                   quarantine: bool = True, counts: Observation | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Read CSV files with a declared schema; header names are replaced by the schema's (by position).

    Returns (rows, bad_rows): ``bad_rows`` holds the raw text of lines whose
    typed fields did not parse (None when ``quarantine`` is off). ``counts``
    gets the numbers of ``good`` and ``bad`` rows when ``bad_rows`` is first read in full.
    """
    # With an empty token a null is an empty field and an empty string a quoted one. The reader still wants a text for
    # null; a new random one is in no file.
    opts = {**_text_options(null_token or uuid.uuid4().hex), "multiLine": "true", "enforceSchema": "true", "emptyValue": "",
            "mode": "PERMISSIVE"}
    if not quarantine:
        return spark.read.options(**opts).schema(schema).csv(path), None
    with_raw = T.StructType([*schema.fields, T.StructField(RAW_COLUMN, T.StringType(), True)])
    df = spark.read.options(**opts, columnNameOfCorruptRecord=RAW_COLUMN).schema(with_raw).csv(path)
    # Materialise once so the corrupt-record column can be filtered on (a Spark requirement).
    df = df.persist()
    good = df.filter(F.col(RAW_COLUMN).isNull()).drop(RAW_COLUMN)
    if counts:
        df = df.observe(counts, F.count_if(F.col(RAW_COLUMN).isNull()).alias("good"),
                        F.count_if(F.col(RAW_COLUMN).isNotNull()).alias("bad"))
    bad = df.filter(F.col(RAW_COLUMN).isNotNull()).select(RAW_COLUMN)
    return good, bad


def same_multiset(a: DataFrame, b: DataFrame) -> bool:
    """True when ``a`` and ``b`` hold the same rows with the same multiplicities."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()

"""Jobs on the labelled visit set: labels, classes, rates and per-person summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.functions.nulls import safe_divide

from returnlens.operators import returns as R
from returnlens.sources.tables import Tables


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.label_returns(Tables(spark, tables_dir)["encounter"])


def return_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target-unit visits with return flag, days to return and return place."""
    return labels(spark, tables_dir)


def return_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labelled visit's return: back at the target units, elsewhere, or none."""
    return R.return_class(labels(spark, tables_dir)).select(
        "encounter_id", "return_in_14", "return_class", "return_in_14_sdc")


def return_rate_by_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns, non-returns, ratio and share per target unit."""
    return R.rate_by_unit(labels(spark, tables_dir))


def return_window_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return rate for windows of 3 to 90 days, to judge the 14-day choice."""
    return R.window_sweep(Tables(spark, tables_dir)["encounter"])


def days_since_last_visit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap to the previous visit and number of visits in the prior year, for every visit."""
    return R.days_since_last(Tables(spark, tables_dir)["encounter"])


def visits_per_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled visits, visits per year, any return and returns per person."""
    return R.visits_per_person(labels(spark, tables_dir))


def return_rate_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled visits, returns and return rate per calendar month, to show seasonality."""
    r = F.col("return_in_14")
    g = (labels(spark, tables_dir)
         .groupBy(F.year("begin_ts").alias("year"), F.month("begin_ts").alias("month"))
         .agg(F.count(F.lit(1)).alias("visits"), F.count_if(r).alias("returns")))
    return g.select("year", "month", "visits", "returns", safe_divide(F.col("returns"), F.col("visits")).alias("rate"))

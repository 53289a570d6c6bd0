"""Jobs that follow where patients turn up next and what they come with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.operators import clean as C
from returnlens.operators import pathways as P
from returnlens.operators import returns as R
from returnlens.operators import surveillance as W
from returnlens.plans.clean import priority_codes
from returnlens.plans.geo import person_geo
from returnlens.sources.store import materialize
from returnlens.sources.tables import Tables


def return_pathways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From which unit to which, and from which diagnosis chapter to which, patients return, how often and how soon."""
    t = Tables(spark, tables_dir)
    chapters = materialize(priority_codes(t).select("encounter_id", "chapter_level"), "visit_chapters", grows=True)
    back = chapters.select(F.col("encounter_id").alias("return_encounter_id"), F.col("chapter_level").alias("return_chapter"))
    missing = F.lit("Missing")
    visits = (R.label_returns(t["encounter"], extra=("return_encounter_id",))
              .join(chapters, "encounter_id", "left").join(back, "return_encounter_id", "left")
              .withColumn("chapter", F.coalesce("chapter_level", missing))
              .withColumn("return_chapter", F.when(F.col("return_encounter_id").isNotNull(), F.coalesce("return_chapter", missing))))
    return P.return_routes(visits, {"place": ("nurse_unit", "return_nurse_unit"), "reason": ("chapter", "return_chapter")})


def missed_appointment_followup(spark: SparkSession, tables_dir: str, as_of: str = P.DEFAULT_AS_OF) -> DataFrame:
    """Where patients who missed or cancelled an appointment are seen next, and how soon."""
    t = Tables(spark, tables_dir)
    return P.visits_after_missed(t["appointment"], t["encounter"], as_of=as_of)


def outbreak_signals(spark: SparkSession, tables_dir: str, weeks_before: int = 8, min_cases: int = 3) -> DataFrame:
    """Weekly patients per home county and diagnosis block, compared with what the weeks before lead to expect."""
    t = Tables(spark, tables_dir)
    visits = t["encounter"].select("encounter_id", "person_id", W.monday_of(F.col("begin_ts")).alias("week"))
    homes = person_geo(t).filter("fips is not null").select("person_id", "fips")
    blocks = C.clean_diagnosis_codes(t["diagnosis"], collapse_copies=False).select("encounter_id", F.upper("icd_block").alias("icd_block"))
    first = W.monday_of(t["encounter"].agg(F.min("begin_ts")).scalar())
    cases = visits.join(homes, "person_id").join(blocks, "encounter_id")
    return W.weekly_signals(cases, first, "fips", "icd_block", "person_id", "week", weeks_before, min_cases)

"""Jobs that attach geography to persons and visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.functions.nulls import safe_divide
from returnlens.operators import clean as C
from returnlens.operators import geo as G
from returnlens.operators import returns as R
from returnlens.plans.clean import clean_home_addresses
from returnlens.sources.tables import Tables


def geocodes(t: Tables) -> DataFrame:
    return t.memo("geocodes", lambda: G.match_geocodes(clean_home_addresses(t), t["geocode_ref"]))


def person_geo(t: Tables) -> DataFrame:
    """person_id, lat, lon, geoid_tract, geoid_block, fips, matched."""
    return t.memo("person_geo", lambda: G.person_geocodes(clean_home_addresses(t), geocodes(t)))


def enriched_labels(t: Tables, extra=("building",)) -> DataFrame:
    """Labelled visits with home geography, tract measures and rural-urban code."""
    labels = R.label_returns(t["encounter"], extra=extra)
    return G.enrich_visits(labels, person_geo(t), G.tract_measures(t["tract_stats"]), t["rural_urban"])


def with_distances(t: Tables, visits: DataFrame) -> DataFrame:
    return G.facility_distances(visits, t["facility_site"])


def geocode_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates and census keys of each distinct cleaned home address."""
    return geocodes(Tables(spark, tables_dir))


def tract_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per tract with median income and home value."""
    return G.tract_measures(Tables(spark, tables_dir)["tract_stats"]).drop("population")


def visit_geo_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tract keys, income, home value and rural-urban code of each labelled visit."""
    return enriched_labels(Tables(spark, tables_dir)).select(
        "encounter_id", "geoid_tract", "geoid_block", "fips", "median_income_2018",
        "median_home_value_2018", "rucc_2013")


def facility_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance from home to the visit building and to the return building."""
    t = Tables(spark, tables_dir)
    labels = R.label_returns(t["encounter"], extra=("building",))
    v = labels.join(person_geo(t).select("person_id", "lat", "lon"), on="person_id", how="left")
    return with_distances(t, v).select("encounter_id", "dist_sdc", "dist_return")


def return_rate_by_tract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, returns, rate and returns per 1,000 residents per home tract."""
    v = enriched_labels(Tables(spark, tables_dir))
    r = F.col("return_in_14")
    g = v.groupBy("geoid_tract").agg(F.count(F.lit(1)).alias("visits"), F.count_if(r).alias("returns"),
                                     F.max("population").alias("population"))
    return g.select("geoid_tract", "visits", "returns", safe_divide(F.col("returns"), F.col("visits")).alias("rate"),
                    "population",
                    safe_divide(F.col("returns") * 1000, F.col("population")).alias("returns_per_1000"))


WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def outreach_demand_by_tract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand of tribal communities per home tract: persons, visits, returns, busiest weekday, distance to care."""
    t = Tables(spark, tables_dir)
    affiliated = (C.recode_demographics(t["person"]).filter("tribal_affil != 'Not affiliated'").select("person_id", "tribal_affil"))
    by_day = {f"day_{k}": F.count_if(F.weekday("begin_ts") == k) for k in range(7)}
    persons = (R.label_returns(t["encounter"]).join(affiliated, "person_id").groupBy("person_id", "tribal_affil")
               .agg(F.count(F.lit(1)).alias("visits"), F.count_if("return_in_14").alias("returns"),
                    *(count.alias(name) for name, count in by_day.items())))
    home = G.with_nearest_facility(person_geo(t), t["facility_site"]).select("person_id", "geoid_tract", "nearest")
    tracts = persons.join(home, "person_id", "left").groupBy("tribal_affil", "geoid_tract").agg(
        F.count(F.lit(1)).alias("persons"), F.sum("visits").alias("visits"), F.sum("returns").alias("returns"),
        *(F.sum(name).alias(name) for name in by_day), F.avg("nearest").alias("nearest_distance"))
    # The largest count wins, then the earlier day.
    busiest = F.array_max(F.array(*(F.struct(F.col(name).alias("n"), F.lit(-k).alias("k"), F.lit(WEEKDAYS[k]).alias("day")) for k, name in enumerate(by_day))))
    return tracts.select("tribal_affil", "geoid_tract", "persons", "visits", "returns",
                         busiest["day"].alias("busiest_weekday"), "nearest_distance")

"""Geographic enrichment: address matching, census keys, tract measures, distances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnlens.functions.nulls import pad_zeros
from returnlens.operators.joins import lookup, null_safe_join

ADDRESS_KEY = ["street", "city", "state", "zip_code", "country"]
# Census variables used from the tract statistics.
MEDIAN_INCOME = "B06011_001"
MEDIAN_HOME_VALUE = "B25077_001"
POPULATION = "B01003_001"


def normalise_street(col: Column) -> Column:
    return F.upper(F.trim(col))


def match_geocodes(clean_addresses: DataFrame, geocode_ref: DataFrame) -> DataFrame:
    """Coordinates and zero-padded census keys for each distinct cleaned address.

    The reference is reduced to one row per address key (smallest geo_id)
    by a grouped min, then left-joined null-safely on all five key fields.
    """
    addrs = (clean_addresses.select(normalise_street(F.col("street")).alias("street"),
                                    "city", "state", "zip_code", "country").distinct())
    ref = (geocode_ref
           .select(F.col("street"), F.col("city"), F.col("state"), F.col("zip").alias("zip_code"),
                   F.col("country"),
                   F.struct("geo_id", "lat", "lon", "state_fips", "county_fips", "census_tract",
                            "census_block").alias("g"))
           .groupBy(*ADDRESS_KEY).agg(F.min("g").alias("g")))
    m = null_safe_join(addrs, ref, ADDRESS_KEY, "left")
    st = pad_zeros(F.col("g.state_fips"), 2)
    co = pad_zeros(F.col("g.county_fips"), 3)
    tr = pad_zeros(F.col("g.census_tract"), 6)
    bl = pad_zeros(F.col("g.census_block"), 4)
    return m.select(*ADDRESS_KEY, F.col("g.lat").alias("lat"), F.col("g.lon").alias("lon"),
                    F.concat(st, co, tr).alias("geoid_tract"),
                    F.concat(st, co, tr, bl).alias("geoid_block"),
                    F.concat(st, co).alias("fips"),
                    F.col("g.lat").isNotNull().alias("matched"))


def geocodes_by(clean_addresses: DataFrame, geocodes: DataFrame, key: str) -> DataFrame:
    """The geocode row of each cleaned address, under the address' ``key`` column (all addresses kept)."""
    p = clean_addresses.select(key, normalise_street(F.col("street")).alias("street"), "city", "state", "zip_code", "country")
    return null_safe_join(p, geocodes, ADDRESS_KEY, "left").drop(*ADDRESS_KEY)


def person_geocodes(clean_addresses: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Per person: the geocode row of their cleaned home address."""
    return geocodes_by(clean_addresses, geocodes, "person_id")


def tract_measures(tract_stats: DataFrame) -> DataFrame:
    """Long tract estimates to one row per tract (income and home value)."""
    est = F.col("estimate")
    return (tract_stats.groupBy("geoid")
            .agg(F.min("name").alias("name"),
                 F.max(F.when(F.col("variable") == MEDIAN_INCOME, est)).alias("median_income_2018"),
                 F.max(F.when(F.col("variable") == MEDIAN_HOME_VALUE, est)).alias("median_home_value_2018"),
                 F.max(F.when(F.col("variable") == POPULATION, est)).alias("population")))


def planar_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Euclidean distance in degrees; null when any coordinate is missing."""
    return F.sqrt(F.pow(lat1 - lat2, 2) + F.pow(lon1 - lon2, 2))


def enrich_visits(visits: DataFrame, person_geo: DataFrame, tracts: DataFrame,
                  rural_urban: DataFrame) -> DataFrame:
    """Attach tract keys, tract measures and the rural-urban code to visits (every visit kept)."""
    v = visits.join(person_geo, on="person_id", how="left")
    t = lookup(tracts.select(F.col("geoid").alias("geoid_tract"), "median_income_2018",
                                        "median_home_value_2018", "population"))
    r = lookup(rural_urban.select("fips", "rucc_2013"))
    return v.join(t, on="geoid_tract", how="left").join(r, on="fips", how="left")


def facility_distances(visits: DataFrame, facility_site: DataFrame) -> DataFrame:
    """dist_sdc to the visit building and dist_return to the return building.

    ``visits`` must carry lat, lon (home), building and return_building.
    """
    fac = lookup(facility_site.select("building", "lat", "lon"))
    here = fac.select(F.col("building"), F.col("lat").alias("b_lat"), F.col("lon").alias("b_lon"))
    back = fac.select(F.col("building").alias("return_building"), F.col("lat").alias("r_lat"),
                      F.col("lon").alias("r_lon"))
    v = visits.join(here, on="building", how="left").join(back, on="return_building", how="left")
    return (v.withColumn("dist_sdc", planar_distance(F.col("lat"), F.col("lon"), F.col("b_lat"), F.col("b_lon")))
             .withColumn("dist_return", planar_distance(F.col("lat"), F.col("lon"), F.col("r_lat"), F.col("r_lon")))
             .drop("b_lat", "b_lon", "r_lat", "r_lon"))


def with_nearest_facility(homes: DataFrame, facility_site: DataFrame) -> DataFrame:
    """``homes`` (lat, lon) with ``nearest``, the planar distance to the closest of all facilities.

    The coordinates of the few facilities are read into one list that every row is compared with.
    """
    sites = facility_site.filter("lat is not null and lon is not null").agg(F.collect_set(F.struct("lat", "lon"))).scalar()
    distance = F.array_min(F.transform("_sites", lambda site: planar_distance(F.col("lat"), F.col("lon"), site["lat"], site["lon"])))
    return homes.withColumn("_sites", sites).withColumn("nearest", distance).drop("_sites")

"""Jobs that clean and recode single tables or collapse them per visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from returnlens.operators import clean as C
from returnlens.operators import lists as L
from returnlens.sources.tables import Tables


def demographic_recode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's demographics in the cleaned report categories."""
    p = C.recode_demographics(Tables(spark, tables_dir)["person"])
    return p.select("person_id", "race", "religion", "religion_binary", "tribal_affil", "fed_ethnicity",
                    "bc_ethnicity")


def reason_text_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased reason-for-visit text per visit, 'na' as missing."""
    return C.reason_text(Tables(spark, tables_dir)["encounter"])


def diagnosis_code_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct diagnoses with a usable code, with code block and dotless code."""
    return C.clean_diagnosis_codes(Tables(spark, tables_dir)["diagnosis"])


def latest_home_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's current home address."""
    return C.latest_home_address(Tables(spark, tables_dir)["street_address"])


def clean_home_addresses(t: Tables) -> DataFrame:
    return t.memo("clean_home_addresses", lambda: C.clean_address(C.latest_home_address(t["street_address"])))


def address_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current home address after placeholder, field-shift, care-of and PO-box rules."""
    return clean_home_addresses(Tables(spark, tables_dir)).select(
        "person_id", "street", "city", "state", "zip_code", "country", "po_box")


def code_lists(t: Tables) -> DataFrame:
    if t.known("code_lists"):
        return t.known("code_lists")
    # The lists collect sets, so repeated rows need not be collapsed first.
    codes = C.clean_diagnosis_codes(t["diagnosis"], keep=("diagnosis_dsc",), collapse_copies=False)
    return L.code_lists(codes, C.reason_text(t["encounter"], collapse_copies=False))


def visit_code_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered code and block lists, distinct descriptions and reasons per visit."""
    return code_lists(Tables(spark, tables_dir)).select(
        "encounter_id", "icd_all", "icd_block_all", "dsc_all", "reason_all")


def priority_codes(t: Tables) -> DataFrame:
    return t.memo("priority_codes",
                  lambda: L.priority_codes(C.clean_diagnosis_codes(t["diagnosis"], collapse_copies=False),
                                           t["icd_dictionary"]))


def priority_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One priority code per visit with its chapter."""
    return priority_codes(Tables(spark, tables_dir))

"""Cleaning rules for demographics, codes, reasons and addresses on literal rows."""

import datetime as dt
from returnlens.operators import lists as L


def test_code_lists_order_and_duplicates(spark):
    codes = spark.createDataFrame(
        [(1, 10, 2, "B20", "B20", "d2"), (2, 10, None, "A10", "A10", "d1"), (3, 10, 3, "C30", "C30", "d1"),
         (4, 10, 3, "A01", "A01", "d3"), (5, 11, 1, "Z99", "Z99", None)],
        "diagnosis_id long, encounter_id long, priority_seq int, icd_code string, icd_block string, "
        "diagnosis_dsc string")
    reasons = spark.createDataFrame([(10, "cough"), (10, "cough"), (10, "fever"), (12, "rash"), (11, None)],
                                    "encounter_id long, reason string")
    got = {r.encounter_id: r for r in L.code_lists(codes, reasons).collect()}
    assert got[10].icd_all == "A01; C30; B20; A10"
    assert got[10].dsc_all == "d1; d2; d3" and got[10].reason_all == "cough; fever"
    assert got[11].dsc_all is None and got[11].reason_all is None
    assert got[12].icd_all is None and got[12].reason_all == "rash"


def test_priority_code_picks_lowest_sequence_nulls_last(spark):
    codes = spark.createDataFrame(
        [(1, 10, None, "A10", "A10"), (2, 10, 2, "B20", "B20"), (3, 10, 2, "B10", "B10"), (4, 11, None, "C1", "C1")],
        "diagnosis_id long, encounter_id long, priority_seq int, icd_code string, icd_block string")
    dic = spark.createDataFrame([("B10", "short", "Chapter B")], "code string, short_desc string, chapter string")
    got = {r.encounter_id: (r.icd_code, r.chapter_level) for r in L.priority_codes(codes, dic).collect()}
    assert got == {10: ("B10", "Chapter B"), 11: ("C1", "Missing")}

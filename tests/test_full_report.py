"""The report run: both outcomes against the single jobs and direct counts."""

import os

import pytest

from returnlens.plans import full_report, report, visits


def long_rows(frame):
    return {(r.outcome, r.report_table, r.item1, r.item2, r.item3, r.measure): r.text if r.value is None else r.value for r in frame.collect()}


def test_tables_for_both_outcomes(spark, sf001):
    found = full_report.descriptive_report(spark, sf001)
    assert found.columns == ["outcome", "report_table", "item1", "item2", "item3", "measure", "value", "text"]
    rows = long_rows(found)
    assert len(rows) == found.count()
    # For a return anywhere the tables are those of the single jobs.
    for name, keys in (("chisq_demographics", ["variable", "level", "outcome"]), ("chisq_code_screen", ["rank"]), ("visits_returns_fit", [])):
        single = long_rows(full_report.long_form(getattr(report, name)(spark, sf001), keys, "any", name))
        assert single.keys() == {k for k in rows if k[:2] == ("any", name)}
        assert all(rows[k] == (pytest.approx(v) if isinstance(v, float) else v) for k, v in single.items())
    # For a return to the target units they count the visits of that class.
    classes = {r.return_class: r["count"] for r in visits.return_class(spark, sf001).groupBy("return_class").count().collect()}
    returned = sum(v for k, v in rows.items() if k[:3] == ("target", "chisq_demographics", "sex") and k[4:] == ("true", "observed"))
    missing = rows.get(("target", "descriptive_table", "sex", None, "true", "n"), 0)
    assert returned + missing == classes["target unit"]
    assert {k[1] for k in rows if k[0] == "target"} >= set(full_report.REPORT_TABLES) - {"chisq_code_chapter", "univariate_logistic_screen"}
    assert {k[0] for k in rows if k[1] == "complete_case_counts"} == {"none"}
    assert ("any", "descriptive_table", "dist_return", None, "true", "mean") in rows and ("any", "descriptive_table", "po_box", "true", "overall", "n") in rows


def test_chapter_test_on_a_strong_association(spark, tmp_path):
    # Made-up visits: persons with a fracture return, those with a cold don't.
    visits_of = [(2 * i + k, i, f"2018-03-{1 + 3 * k:02d} 08:00:00", "QCARE MAIN") for i in range(60) for k in range(2 if i % 2 else 1)]
    spark.createDataFrame(visits_of, "encounter_id long, person_id long, at string, nurse_unit string").selectExpr(
        "encounter_id", "person_id", "cast(at as timestamp_ntz) begin_ts", "nurse_unit", "'B' building").write.parquet(str(tmp_path / "encounter.parquet"))
    codes = [(e, e, p, 1, "S72.0" if p % 2 and not e % 2 else "J00") for e, p, _, _ in visits_of]
    spark.createDataFrame(codes, "diagnosis_id long, encounter_id long, person_id long, priority_seq int, diagnosis_cd string").write.parquet(
        str(tmp_path / "diagnosis.parquet"))
    spark.createDataFrame([("S720", "x", "Injury"), ("J00", "y", "Respiratory")], "code string, short_desc string, chapter string").write.parquet(
        str(tmp_path / "icd_dictionary.parquet"))
    found = {(r.level, r.outcome): r.observed for r in report.chisq_code_chapter(spark, os.fspath(tmp_path)).collect()}
    assert found == {("Injury", True): 30, ("Injury", False): 0, ("Respiratory", True): 0, ("Respiratory", False): 60}


def test_runs_on_odd_tables(spark, odd_dir):
    assert full_report.descriptive_report(spark, odd_dir).filter("report_table = 'visits_returns_fit' and measure = 'n'").count() == 2

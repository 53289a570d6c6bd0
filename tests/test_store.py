"""Stored intermediate tables."""

from returnlens.sources.store import materialize


def test_growing_tables_are_joined_by_shuffle(spark):
    visits = spark.range(1000)
    chapters = materialize(visits.selectExpr("id", "'Injury' AS chapter"), "chapters", grows=True)
    back = chapters.selectExpr("id AS return_id", "chapter AS return_chapter")
    joined = visits.withColumn("return_id", visits.id + 1).join(chapters, "id", "left").join(back, "return_id", "left")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and plan.count("SortMergeJoin") == 2
    assert joined.filter("return_chapter IS NULL").count() == 1

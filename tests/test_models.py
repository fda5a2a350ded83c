"""Starter models, data tests, stored tables and views."""

from ledgerflow import jobs
from ledgerflow.operators.quality import check_not_null, check_unique
from ledgerflow.plans.models import build_models, register_table_path, starter_models
from ledgerflow.sinks.writers import publish_version
from ledgerflow.sources.tables import scan_raw_transactions


def test_starter_models_and_data_tests(spark, odd):
    register_table_path(spark, "raw_for_models", f"{odd}/raw_transactions.parquet")
    report = {r.model: (r.materialized, r.rows) for r in build_models(spark, starter_models("raw_for_models")).collect()}
    staged = scan_raw_transactions(spark, odd).select("tx_hash").distinct().count()
    assert report == {"first_model": ("table", 2), "second_model": ("view", 1),
                      "staged_transactions": ("view", staged)}
    again = {r.model: r.rows for r in build_models(spark, starter_models("raw_for_models")).collect()}
    assert again == {k: v[1] for k, v in report.items()}
    first = spark.table("first_model")
    assert check_unique(first, "id").count() == 0
    assert [tuple(r) for r in check_not_null(first, ["id"]).collect()] == [("id", 1, "fail")]
    second = spark.newSession().table("second_model")
    assert check_unique(second, "id").count() == 0
    assert [tuple(r) for r in check_not_null(second, ["id"]).collect()] == [("id", 0, "pass")]


def test_other_sessions_read_the_latest_table(spark):
    other = spark.newSession()
    publish_version(spark.range(3), "stored_numbers")
    before = other.table("stored_numbers")
    assert before.count() == 3
    publish_version(spark.range(10, 15).selectExpr("id", "id AS more"), "stored_numbers")
    assert [tuple(r) for r in other.table("stored_numbers").orderBy("id").collect()] == [(i, i) for i in range(10, 15)]
    assert before.count() == 3


def test_failed_run_leaves_the_table(spark):
    publish_version(spark.range(3), "kept_numbers")
    try:
        publish_version(spark.range(3).selectExpr("raise_error('made up for the test') AS id"), "kept_numbers")
    except Exception as error:
        assert "made up" in str(error)
    assert spark.table("kept_numbers").count() == 3


def test_rerun_replaces_the_staged_table(spark, odd):
    rows = jobs.materialize_table(spark, odd).count()
    assert rows == jobs.dedup_transactions(spark, odd).count() > 0
    assert jobs.materialize_table(spark, odd).count() == rows == spark.newSession().table("staged_transactions_table").count()


def test_view_sees_appended_rows(spark, odd, scratch):
    from ledgerflow.operators.staging import dedup_transactions
    from ledgerflow.plans.models import register_table_path, staged_transactions_view
    raw = scan_raw_transactions(spark, odd)
    raw.limit(100).write.parquet(scratch)
    register_table_path(spark, "raw_growing", scratch)
    view = staged_transactions_view(spark, "raw_growing", "staged_growing")
    before = view.count()
    raw.write.mode("append").parquet(scratch)
    after = spark.table("staged_growing")
    assert after.count() > before
    expected = dedup_transactions(raw.limit(100).unionByName(raw))
    assert after.exceptAll(expected).count() == 0 and expected.exceptAll(after).count() == 0

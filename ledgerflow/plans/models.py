"""Models: named SELECTs over the raw table, stored as views or tables.

Both kinds are entries of the session's catalog: every session that shares it can read
them, and with a persistent catalog they outlive the application.  A view is SQL text
that is planned anew on every read; a table is a stored result that a rerun replaces.  ``build_models`` builds a set of
models in dependency order and reports what each one holds.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.staging import staging_sql
from ledgerflow.sinks.writers import publish_version


def materialize_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Create or replace the view ``name`` as SQL text.  Spark re-plans the text on
    every read, listing the tables' files again, so rows appended since show at once."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
    return spark.table(name)


def register_table_path(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Name the table stored at ``path`` as a view whose files are listed on each read."""
    return materialize_view(spark, name, f"SELECT * FROM {fmt}.`{path}`")


def staged_transactions_view(spark: SparkSession, raw_table: str, name: str = "staged_transactions") -> DataFrame:
    """The staging view over a named raw table: recomputed on every read, so rows
    appended to the raw table show at once."""
    return materialize_view(spark, name, staging_sql(raw_table))


@dataclass
class Model:
    name: str
    materialized: str  # 'table' or 'view'
    sql: str
    depends_on: list[str] = field(default_factory=list)


# One integer column ``id`` holding 1 and null, and its rows where id = 1 (null drops out).
FIRST_MODEL = "SELECT 1 AS id UNION ALL SELECT CAST(NULL AS INT) AS id"
SECOND_MODEL = "SELECT id FROM first_model WHERE id = 1"


def build_order(models: list[Model]) -> list[Model]:
    """Models sorted so each comes after the models it selects from."""
    by_name = {m.name: m for m in models}
    done: list[Model] = []
    seen: set[str] = set()

    def visit(m: Model, path: tuple[str, ...]) -> None:
        if m.name in seen:
            return
        if m.name in path:
            raise ValueError(f"model cycle through {m.name}")
        for dep in m.depends_on:
            if dep in by_name:
                visit(by_name[dep], path + (m.name,))
        seen.add(m.name)
        done.append(m)

    for m in models:
        visit(m, ())
    return done


def build_models(spark: SparkSession, models: list[Model]) -> DataFrame:
    """Build every model in dependency order and report (model, materialized, rows)."""
    report = []
    for m in build_order(models):
        if m.materialized == "table":
            built = publish_version(spark.sql(m.sql), m.name)
        else:
            built = materialize_view(spark, m.name, m.sql)
        report.append((m.name, m.materialized, built.count()))
    return spark.createDataFrame(report, "model string, materialized string, rows bigint")


def starter_models(raw_table: str) -> list[Model]:
    """The starter models plus the staging view over ``raw_table``."""
    return [
        Model("first_model", "table", FIRST_MODEL),
        Model("second_model", "view", SECOND_MODEL, ["first_model"]),
        Model("staged_transactions", "view", staging_sql(raw_table), [raw_table]),
    ]


# The model report in SQL (DuckDB dialect), used to test ``build_models`` with the
# starter models and the staging view over ``raw_transactions``.
STARTER_MODELS_REPORT_SQL = """
SELECT model, materialized, CAST(rows AS BIGINT) AS rows
FROM (VALUES ('first_model', 'table', 2), ('second_model', 'view', 1)) AS t(model, materialized, rows)
UNION ALL
SELECT 'staged_transactions', 'view', count(*) FROM (SELECT DISTINCT tx_hash FROM raw_transactions)
"""

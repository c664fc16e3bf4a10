"""Views over the published tables: one per table, and the reporting views built on them."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from studyloom.feeds import protocols
from studyloom.functions.dates import UTC_NOW_SQL
from studyloom.operators.relational import query_dataframes, bind_tables
from studyloom.operators.staging import stage
from studyloom.plans.compliance_counts import create_report_clock, summary_query
from studyloom.run import Run
from studyloom.sinks.database import replace_table
from studyloom.sinks.warehouse import Warehouse


class View(NamedTuple):
    """A reporting view: a SQL ``query`` over ``tables`` and ``report_clock``, a single-row table containing ``now``."""

    tables: tuple[str, ...]
    query: str

    def over(self, warehouse: Warehouse, now: Column) -> DataFrame:
        """Return the view as a DataFrame over the current versions of its tables."""
        tables = {table: warehouse.read(table) for table in self.tables}
        return query_dataframes(
            self.query, **tables, report_clock=create_report_clock(warehouse.spark, now)
        )

    def definition(self, schema: str) -> str:
        """Return the view's SQL with its tables bound to their persistent names in a catalog schema."""
        return bind_tables(
            self.query,
            **{name: f"{schema}.{name}" for name in (*self.tables, "report_clock")},
        )


VIEWS = {
    "compliance_summary": View(("protocol_table", "registry_table"), summary_query()),
    "last_updated_time": View(
        ("registry_table",),
        "SELECT max(`TimeStamp`) AS `TimeStamp` FROM registry_table HAVING count(*) > 0",
    ),
    "protocol_results_fields": View(
        ("protocol_table_extended",),
        f"SELECT DISTINCT protocol_number, nct_number, {', '.join(protocols.RESULTS_COLUMNS)} "
        "FROM protocol_table_extended",
    ),
}


def refresh_views(
    warehouse: Warehouse, changed_tables: Collection[str], now: Column
) -> dict[str, DataFrame]:
    """Refresh the temporary views of ``changed_tables`` and their dependents to use the current table versions.

    Returns the refreshed reporting views.
    """
    reports = {
        name: view.over(warehouse, now)
        for name, view in VIEWS.items()
        if set(changed_tables) & set(view.tables)
        and all(map(warehouse.current, view.tables))
    }
    for name, df in {
        **{table: warehouse.read(table) for table in changed_tables},
        **reports,
    }.items():
        df.createOrReplaceTempView(name)
    return reports


def publish_views(run: Run, changed_tables: Collection[str]) -> None:
    """Update the views over ``changed_tables`` in the session, the catalog and the reporting database.

    In the catalog, reporting views are stored queries that evaluate the clock at query time. In the reporting
    database, each is materialized as a table as of the run timestamp, unless the database defines a view with the
    same name.
    """
    warehouse = run.warehouse
    schema = run.settings.catalog_schema
    database = run.settings.reporting_database
    reports = refresh_views(warehouse, changed_tables, run.now)
    if database:
        for name in reports.keys() - database.views.keys():
            replace_table(stage(reports[name]), database, name)
    if schema:
        for table in changed_tables:
            path = warehouse.current(table).path.replace("`", "``")
            run.spark.sql(
                f"CREATE OR REPLACE VIEW {schema}.{table} AS SELECT * FROM parquet.`{path}`"
            )
        for name in reports:
            run.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {schema}.report_clock AS SELECT {UTC_NOW_SQL} AS now"
            )
            run.spark.sql(
                f"CREATE OR REPLACE VIEW {schema}.{name} AS {VIEWS[name].definition(schema)}"
            )


def set_report_clock(spark: SparkSession, schema: str, as_of: datetime | None) -> None:
    """Pin a catalog schema's report time to ``as_of`` (UTC) for all readers. ``None`` restores the live clock."""
    now_sql = f"TIMESTAMP_NTZ '{as_of.isoformat(sep=' ')}'" if as_of else UTC_NOW_SQL
    spark.sql(
        f"CREATE OR REPLACE VIEW {schema}.report_clock AS SELECT {now_sql} AS now"
    )

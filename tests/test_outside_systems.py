"""Full loads that read from a relational database and publish to a database and the Spark catalog."""

from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
from studyloom.plans import incremental, loads
from studyloom.plans.views import set_report_clock
from studyloom.run import Run
from studyloom.sinks.database import replace_table
from studyloom.sources.database import DatabaseTable
from studyloom.sources.landed import table_path
from tests.support import assert_matches_sql


def test_accepts_uppercase_source_columns(spark, small, settings, database):
    sources = {}
    for table in "publications", "project_reports":
        df = Run(spark, small).landed(table)
        replace_table(df.toDF(*map(str.upper, df.columns)), database, table)
        sources[table] = DatabaseTable(database, table, {"REPORT_ID": 2})
    jdbc_settings = replace(settings, source_tables=sources)

    reports_df = loads.report_table(spark, "no landing zone", jdbc_settings)
    assert reports_df.columns[:5] == [
        "id",
        "TimeStamp",
        "REPORT_ID",
        "RPID",
        "RPID_FORMATTED",
    ]
    synced_df = incremental.publication_incremental_sync(
        spark, "no landing zone", jdbc_settings
    )
    assert_matches_sql(
        "publication_incremental_sync",
        small,
        synced_df.toDF(*map(str.lower, synced_df.columns)).toArrow(),
    )


def test_catalog_reflects_latest_load_across_sessions(spark, small, settings):
    spark.sql("CREATE SCHEMA studies")
    first_settings = replace(settings, catalog_schema="studies")
    second_settings = replace(
        first_settings,
        as_of=first_settings.as_of + timedelta(hours=1),
        reuse_published=True,
    )
    for load_settings in first_settings, second_settings:
        loads.registry_table(spark, small, load_settings)
        reader_session = spark.newSession()
        assert reader_session.table("studies.last_updated_time").collect() == [
            (load_settings.as_of,)
        ]
        assert (
            reader_session.table("studies.registry_table").first().TimeStamp
            == load_settings.as_of
        )
    assert_matches_sql(
        "protocol_table",
        small,
        reader_session.table("studies.protocol_table").toArrow(),
    )
    (report_time,) = reader_session.table("studies.report_clock").first()
    assert abs(
        report_time.replace(tzinfo=timezone.utc) - datetime.now(timezone.utc)
    ) < timedelta(minutes=5)
    completed_count_sql = (
        "SELECT sum(completed_protocol_count) FROM studies.compliance_summary"
    )
    completed_as_of_now = reader_session.sql(completed_count_sql).first()
    set_report_clock(spark, "studies", first_settings.as_of)
    assert reader_session.sql(completed_count_sql).first() < completed_as_of_now
    assert_matches_sql(
        "compliance_summary",
        small,
        reader_session.table("studies.compliance_summary").toArrow(),
    )

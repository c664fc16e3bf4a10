"""Load the twelve published tables from landed responses and source tables.

Each load parses its input once, publishes rejected calls to ``<table>_rejects``, overwrites the target table and
recreates its dependent views. It returns the published rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from studyloom.feeds import catalog, irb, oversight, protocols, registry, reviews
from studyloom.feeds.responses import accepted, distinct_calls, get_rejections
from studyloom.functions.dates import format_load_time
from studyloom.functions.identifiers import report_number
from studyloom.operators.open_schema import expand_map_column
from studyloom.operators.ordering import number_parquet_rows, with_row_id
from studyloom.operators.relational import union_all
from studyloom.operators.staging import stage
from studyloom.plans.views import publish_views
from studyloom.run import Run
from studyloom.settings import DEFAULTS, Settings
from studyloom.sinks import database
from studyloom.sinks.csv_backup import write_backup

BACKUP_FOLDER = "backups"
SUBMISSION_TABLE = "submission_list_table"


def rejects_table(table: str) -> str:
    """Return the name of the quarantine table for ``table``."""
    return f"{table}_rejects"


def replace_table(run: Run, table: str, df: DataFrame) -> DataFrame:
    """Overwrite ``table`` with ``df``, then recreate its dependent views.

    The reporting database is written first, because a resumed load treats the table as complete once its new
    warehouse version exists.
    """
    if run.settings.reporting_database:
        database.replace_table(df, run.settings.reporting_database, table)
    published = run.warehouse.publish(table, df, run.label)
    publish_views(run, [table])
    return published


def quarantine(run: Run, table: str, **rejects_by_feed: DataFrame) -> None:
    """Publish the rejected calls from each source feed to the quarantine table for ``table``."""
    rejects = union_all(
        df.select(lit(feed).alias("feed"), "*") for feed, df in rejects_by_feed.items()
    )
    run.warehouse.publish(rejects_table(table), rejects, run.label)


def _number_and_split(
    validated: DataFrame, id_col: str = "id", start: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Materialize ``validated`` once and split it into accepted rows with row IDs and rejections."""
    numbered = with_row_id(validated, id_col, start, where=isnull("rejection"))
    return accepted(numbered), get_rejections(numbered)


def with_load_timestamp(df: DataFrame, timestamp: Column) -> DataFrame:
    """Insert ``TimeStamp`` after the row ID, which must be the first column."""
    row_id, *other_cols = (f"`{name}`" for name in df.columns)
    return df.withColumn("TimeStamp", timestamp).selectExpr(
        row_id, "`TimeStamp`", *other_cols
    )


def _protocol_rows(
    run: Run,
    table: str,
    details: DataFrame,
    columns: Sequence[str],
    trust_http: bool = False,
) -> DataFrame:
    lists = run.landed("protocol_lists")
    as_of = run.settings.as_of
    validated = protocols.validate_protocols(
        lists, details, as_of, [*columns, "pis"], trust_http
    )
    rows, rejected_details = _number_and_split(
        protocols.explode_pis(validated, columns)
    )
    rejected_lists = distinct_calls(
        get_rejections(protocols.validate_lists(lists, as_of))
    )
    quarantine(
        run, table, protocol_lists=rejected_lists, protocol_details=rejected_details
    )
    return with_load_timestamp(rows, run.now)


def load_protocols(
    run: Run, details: DataFrame | None = None, table: str = "protocol_table"
) -> DataFrame:
    """Publish the protocol table from ``details``, which defaults to all landed calls."""
    details = run.landed("protocol_details") if details is None else details
    return replace_table(
        run, table, _protocol_rows(run, table, details, protocols.COLUMNS)
    )


def load_investigators(run: Run, details: DataFrame | None = None) -> DataFrame:
    """Publish the investigator table from ``details``, which defaults to all landed calls."""
    details = run.landed("protocol_details") if details is None else details
    return replace_table(
        run,
        "investigator_table",
        _protocol_rows(run, "investigator_table", details, ()),
    )


def load_investigators_from_protocols(run: Run) -> DataFrame:
    """Publish the investigator table as a projection of the published protocol table, which has the same rows."""
    rows = run.warehouse.read("protocol_table").drop(
        "simpleProtocolNumber", *protocols.COLUMNS
    )
    return replace_table(run, "investigator_table", rows)


def load_extended_protocols(run: Run) -> DataFrame:
    """Write the daily CSV backup of the extended protocol table, then publish the table."""
    table = "protocol_table_extended"
    columns = (*protocols.COLUMNS, *protocols.RESULTS_COLUMNS)
    rows = _protocol_rows(
        run, table, run.landed("protocol_details"), columns, trust_http=True
    )
    write_backup(rows, run.warehouse.path(BACKUP_FOLDER), table, run.settings.as_of)
    return replace_table(run, table, rows)


def load_registry(run: Run, responses: DataFrame | None = None) -> DataFrame:
    """Publish the registry table for the registry numbers in the published protocol table."""
    responses = run.landed("registry_studies") if responses is None else responses
    validated = registry.validate_lookups(
        run.warehouse.read("protocol_table"), responses, run.settings.study_url
    )
    rows, rejected_lookups = _number_and_split(validated)
    quarantine(run, "registry_table", registry_studies=rejected_lookups)
    return replace_table(run, "registry_table", with_load_timestamp(rows, run.now))


def load_registry_pages(run: Run) -> DataFrame:
    """Publish the bulk registry table and the list of incomplete crawls."""
    crawls = registry.Crawls.follow(
        run.landed("registry_pages"), run.settings.study_url
    )
    (rows, rejects), _ = run.side_by_side(
        lambda: _number_and_split(crawls.check_studies(), "row_id", start=0),
        lambda: run.warehouse.publish(
            "unfinished_crawls", crawls.outcomes().filter("outcome != 'complete'")
        ),
    )
    quarantine(run, "registry_bulk_table", registry_pages=rejects)
    return replace_table(
        run, "registry_bulk_table", with_load_timestamp(rows, format_load_time(run.now))
    )


def _read_submissions(run: Run) -> DataFrame:
    """Read the published IRB submissions if they exist and ``reuse_published`` is set, otherwise the landed ones."""
    if run.settings.reuse_published and run.warehouse.current(SUBMISSION_TABLE):
        return run.warehouse.read(SUBMISSION_TABLE)
    return run.landed("irb_submissions")


def load_irb_studies(run: Run) -> DataFrame:
    """Publish the IRB study table, with the event category stored as a variant."""
    rows, rejected_details = _number_and_split(
        irb.check_studies(_read_submissions(run), run.landed("irb_details"))
    )
    quarantine(run, "irb_study_table", irb_details=rejected_details)
    return replace_table(
        run,
        "irb_study_table",
        irb.with_variant_category(with_load_timestamp(rows, run.now)),
    )


def load_reviews(run: Run) -> DataFrame:
    """Publish the review table, with one column per field found in any review.

    ``review_records`` is published first. It holds the same rows with all non-standard fields in one map column, so
    it is available no matter how many columns the map expands to.
    """
    validated = reviews.validate_full_reviews(
        _read_submissions(run), run.landed("review_lists")
    )
    rows, rejected_lists = _number_and_split(validated, "row_id", start=0)
    records, _ = run.side_by_side(
        lambda: run.warehouse.publish("review_records", rows, run.label),
        lambda: quarantine(run, "review_table", review_lists=rejected_lists),
    )
    return replace_table(
        run, "review_table", expand_map_column(records, "other_fields")
    )


def load_review_details(run: Run) -> DataFrame:
    """Publish the review detail table."""
    entries = stage(
        reviews.validate_reviews(
            _read_submissions(run), run.landed("review_lists"), ["ID"]
        )
    )
    details = stage(
        reviews.validate_details(accepted(entries), run.landed("review_details"))
    )
    quarantine(
        run,
        "review_detail_table",
        review_lists=get_rejections(entries),
        review_details=get_rejections(details),
    )
    rows = reviews.join_review_details(accepted(entries), details)
    return replace_table(
        run, "review_detail_table", with_row_id(rows, "row_id", start=0)
    )


def load_catalog(run: Run) -> DataFrame:
    """Publish the protocol catalog table, failing if an expected field is missing from all records."""
    records, rejected_batches = _number_and_split(
        catalog.validate_records(run.landed("catalog_batches"))
    )
    quarantine(run, "protocol_catalog_table", catalog_batches=rejected_batches)
    catalog.require_all_fields(records)
    return replace_table(
        run,
        "protocol_catalog_table",
        with_load_timestamp(records.drop("members"), run.now),
    )


def load_oversight(
    run: Run,
    allow_list: DataFrame | None = None,
    fields: Sequence[str] = oversight.FIELDS,
) -> DataFrame:
    """Publish the oversight table for ``allow_list``, which defaults to the active protocols."""
    if allow_list is None:
        allow_list = protocols.active_keys(run.landed("protocol_lists"))
    rows = oversight.filter_allowed_records(
        run.landed("oversight_records"), allow_list, fields
    )
    return replace_table(
        run, "oversight_table", with_load_timestamp(with_row_id(rows), run.now)
    )


def _copy_with_audit_columns(run: Run, table: str) -> DataFrame:
    """Add a zero-based row ID and load timestamp to a source table. Database sources are read once and staged."""
    add_row_ids = (
        with_row_id if table in run.settings.source_tables else number_parquet_rows
    )
    return with_load_timestamp(add_row_ids(run.landed(table), start=0), run.now)


def load_publications(run: Run) -> DataFrame:
    """Publish the publication table."""
    return replace_table(
        run, "publication_table", _copy_with_audit_columns(run, "publications")
    )


def load_reports(run: Run) -> DataFrame:
    """Publish the report table."""
    reports = _copy_with_audit_columns(run, "project_reports")
    columns: list[Column | str] = [f"`{name}`" for name in reports.columns]
    insert_index = [name.lower() for name in reports.columns].index("rpid") + 1
    columns.insert(insert_index, report_number("rpid").alias("RPID_FORMATTED"))
    return replace_table(run, "report_table", reports.select(columns))


def protocol_table(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the listed protocols, one row per protocol and principal investigator.

    Each protocol uses its latest detail call, provided the body reports success. Protocols without a PI are dropped.
    """
    return load_protocols(Run(spark, source, settings))


def investigator_table(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the distinct principal investigators of every listed protocol."""
    return load_investigators(Run(spark, source, settings))


def protocol_table_extended(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the protocols with their nine results-reporting fields and write a dated CSV backup.

    This load uses the HTTP status to determine call success, so partial responses are loaded too.
    """
    return load_extended_protocols(Run(spark, source, settings))


def registry_table(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the registry entry for each valid registry number in the published protocol table.

    The protocol table is loaded first unless ``reuse_published`` is set.
    """
    run = Run(spark, source, settings)
    if not settings.reuse_published:
        load_protocols(run)
    return load_registry(run)


def registry_bulk_table(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load every study on the registry pages reachable through a crawl's page tokens.

    Incomplete crawls are published to ``unfinished_crawls``.
    """
    return load_registry_pages(Run(spark, source, settings))


def irb_study_table(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the IRB record of every study with an initial submission, keeping safety reports as JSON."""
    return irb.with_text_category(load_irb_studies(Run(spark, source, settings)))


def review_table(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load all scientific reviews except discarded ones.

    Returns the fifteen standard fields. The published table also has a column for every additional field found.
    """
    return load_reviews(Run(spark, source, settings)).select("row_id", *reviews.FIELDS)


def review_detail_table(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load review details by joining studies to their reviews and reviews to their detail records.

    A review whose detail call failed is quarantined by this load but remains in the review table.
    """
    return load_review_details(Run(spark, source, settings))


def protocol_catalog_table(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load nineteen fields from each record in a second source system's protocol catalog.

    If a field is missing from all records, the load fails and the published table is left unchanged.
    """
    return load_catalog(Run(spark, source, settings))


def oversight_table(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    allow_list: DataFrame | None = None,
    fields: Sequence[str] = oversight.FIELDS,
) -> DataFrame:
    """Load ``fields`` from the safety oversight export for ``allow_list``, which defaults to the active protocols."""
    return load_oversight(Run(spark, source, settings), allow_list, fields)


def publication_table(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the publications with all source columns, adding a row ID and load timestamp."""
    return load_publications(Run(spark, source, settings))


def report_table(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the annual project reports, adding a row ID, load timestamp and normalized report ID."""
    return load_reports(Run(spark, source, settings))

"""Readers for the landing zone, which holds one Parquet file or directory named ``<table>.parquet`` per raw table.

A full-refresh table, such as a snapshot from another system or the nightly protocol lists, may instead be
versioned under ``<table>`` using the warehouse layout. Jobs then read its current version.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from studyloom.sinks.warehouse import Warehouse

RESPONSE_SCHEMA = (
    "response_id bigint, request_key string, fetched_at timestamp_ntz, http_status int, elapsed_ms int, "
    "body string, error_text string"
)
SUBMISSION_SCHEMA = (
    "submission_id string, parent_study_id string, submission_type string, "
    "submitted_at timestamp_ntz, landed_at timestamp_ntz"
)

RESPONSE_TABLES = (
    "protocol_lists",
    "protocol_details",
    "registry_studies",
    "registry_pages",
    "irb_details",
    "review_lists",
    "review_details",
    "catalog_batches",
)
COPIED_TABLES = ("oversight_records", "project_reports", "publications")
TABLES = (
    *RESPONSE_TABLES,
    "submission_lists",
    "oversight_exports",
    "irb_submissions",
    *COPIED_TABLES,
)

_TABLE_SCHEMAS = {
    **dict.fromkeys((*RESPONSE_TABLES, "submission_lists"), RESPONSE_SCHEMA),
    "oversight_exports": f"{RESPONSE_SCHEMA}, records array<string>",
    "irb_submissions": SUBMISSION_SCHEMA,
}


def table_path(folder: str, table: str) -> str:
    """Return a table's path in the landing zone."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a landed table. The schema is inferred for tables copied from other systems and declared for the rest."""
    version = Warehouse(spark, folder).current(table)
    reader = (
        spark.read.schema(_TABLE_SCHEMAS[table])
        if table in _TABLE_SCHEMAS
        else spark.read
    )
    path = version.path if version else table_path(folder, table)
    # Skip partition discovery for logs, so their day and run directories do not become columns.
    return reader.parquet(path, recursiveFileLookup=table in _TABLE_SCHEMAS)


def stream_table(
    spark: SparkSession, folder: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read a landed table as a file stream. The table must have a declared schema."""
    # The file stream source requires a directory or a glob. A glob also works when the path is a single file.
    pattern = re.sub(r"parquet\Z", "{parquet}", table_path(folder, table))
    reader = spark.readStream.schema(_TABLE_SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The default maxFileAge would skip files more than a week older than the newest file.
    return reader.option("maxFileAge", "36500d").parquet(
        pattern, recursiveFileLookup=True
    )

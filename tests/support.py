"""Test helpers for building small landing zones and comparing results."""

import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from itertools import count

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from studyloom import crosscheck
from studyloom.jobs import all_jobs
from studyloom.sinks.warehouse import Warehouse
from studyloom.sources.landed import TABLES, table_path

# Snapshot timestamp of the test tables.
AS_OF = datetime(2024, 6, 15, 12)

RESPONSES_SCHEMA = pa.schema(
    {
        "response_id": pa.int64(),
        "request_key": pa.string(),
        "fetched_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "elapsed_ms": pa.int32(),
        "body": pa.string(),
        "error_text": pa.string(),
    }
)
SUBMISSIONS_SCHEMA = pa.schema(
    {
        "submission_id": pa.string(),
        "parent_study_id": pa.string(),
        "submission_type": pa.string(),
        "submitted_at": pa.timestamp("us"),
        "landed_at": pa.timestamp("us"),
    }
)

_id_counter = count(10**9)


def at(days, hours=0.0):
    """Return the timestamp at the given offset in days and hours from 1 March 2024."""
    return datetime(2024, 3, 1) + timedelta(days=days, hours=hours)


def call(key, body, when=at(0), status=200):
    """Build a response log row. The body is serialized as JSON unless it is a string or ``None``."""
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "response_id": next(_id_counter),
        "request_key": key,
        "fetched_at": when,
        "http_status": status,
        "body": body_text,
    }


def submission(study, kind="Initial Study", when=at(0), landed=at(1)):
    """Build an IRB submission row."""
    values = f"S{next(_id_counter)}", study, kind, when, landed
    return dict(zip(SUBMISSIONS_SCHEMA.names, values))


def make_protocol_list(*protocol_numbers):
    """Build a protocol list response body."""
    return {"protocols": [{"protocolNumber": number} for number in protocol_numbers]}


def person(first, last, role="PI", middle=""):
    """Build a protocol investigator record."""
    return {"r": role, "n": {"fn": first, "mn": middle, "ln": last}}


def protocol(response_code=200, **fields):
    """Build a protocol detail response body. Defaults to an interventional trial with one fictitious PI."""
    defaults = {
        "study_type": "Interventional",
        "accrual_inst": "A",
        "investigators": [person("Ada", "Quill")],
    }
    return {"responseCode": response_code, "returnedProtocol": {**defaults, **fields}}


def study(nct_id, id_fields=None, **status):
    """Build a registry study record."""
    return {
        "protocolSection": {
            "identificationModule": {"nctId": nct_id, **(id_fields or {})},
            "statusModule": status,
        }
    }


class LandingZone:
    """A landing zone that tests populate one Parquet file at a time."""

    def __init__(self, folder):
        self.folder = folder
        self.path = str(folder)

    def add(self, table, *rows, schema=None):
        schema = schema or (
            SUBMISSIONS_SCHEMA if table == "irb_submissions" else RESPONSES_SCHEMA
        )
        table_dir = self.folder / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write under a name that Spark ignores, then rename, so a running stream never reads a partial file.
        pq.write_table(pa.Table.from_pylist(list(rows), schema), table_dir / "_landing")
        (table_dir / "_landing").rename(table_dir / f"part-{next(_id_counter)}.parquet")


def published(spark, settings, table):
    """Read the current version of a table from the warehouse at ``settings.target``."""
    return Warehouse(spark, settings.target).read(table)


def to_multiset(df, *columns):
    """Collect a DataFrame as a multiset of tuples, selecting only ``columns`` if given."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def run_sql(source, sql):
    """Run a DuckDB query against a landing zone and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in TABLES:
            if table in sql:
                connection.register(table, pq.read_table(table_path(source, table)))
        return pa.table(connection.sql(sql))


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables match on the columns of ``expected``, comparing floats to nine significant digits."""

    def to_row_counts(table):
        columns = [table[name].to_pylist() for name in expected.column_names]
        return Counter(
            tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row)
            for row in zip(*columns)
        )

    actual_rows = to_row_counts(actual)
    expected_rows = to_row_counts(expected)
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}\nmissing: {list(expected_rows - actual_rows)[:3]}"


def assert_matches_sql(job_name, source, actual):
    """Assert that a job's Arrow result matches its reference SQL and its row IDs (omitted by the SQL) are contiguous."""
    expected = run_sql(source, crosscheck.render_sql(job_name))
    row_id_columns = crosscheck.omitted_columns(job_name)
    assert sorted(actual.column_names) == sorted(
        [*expected.column_names, *row_id_columns]
    )
    assert_same_rows(actual, expected)
    for column in row_id_columns:
        start = (
            0
            if column == "row_id" or job_name in ("publication_table", "report_table")
            else 1
        )
        assert sorted(actual[column].to_pylist()) == list(
            range(start, start + actual.num_rows)
        )


def offline_jobs():
    """Return the jobs that depend only on a landing zone."""
    return {
        name: job for name, job in all_jobs().items() if name != "record_export_batches"
    }


def start_jobs(spark, jobs, *args):
    """Run jobs in a thread pool, each in its own session. Yield a dict of Arrow result futures keyed by job name."""

    def run_job(job):
        return job(spark.newSession(), *args).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_job, job) for name, job in jobs.items()}
        pool.shutdown(cancel_futures=True)

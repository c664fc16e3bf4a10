"""Write and restore lossless, date-stamped CSV backups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace
from pyspark.sql.types import StructType

from studyloom import folders

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # If unset, this defaults to NUL, which causes NUL characters next to a quote to be dropped.
    "charToEscapeQuoteEscaping": '"',
    "nullValue": r"\N",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable and are each read by a single task, so cap their size.
_ROWS_PER_FILE = 1_000_000


def backup_path(folder: str, table: str, backup_date: date) -> str:
    """Return the backup path for a table and date: ``<folder>/<table>_<yyyy-MM-dd>``."""
    return f"{folder}/{table}_{backup_date:%Y-%m-%d}"


def write_backup(df: DataFrame, folder: str, table: str, backup_date: date) -> None:
    r"""Write a CSV backup with a header, overwriting only the backup for the same date.

    Nulls are written as ``\N``. Strings that look like this marker are escaped with an extra backslash.
    """
    writer = _replace_in_string_columns(df, r"\A\\+N\z", r"\\$0").write.mode(
        "overwrite"
    )
    writer.options(
        **_CSV_OPTIONS,
        **folders.SUCCESS_MARKER_OPTIONS,
        quoteAll=True,
        maxRecordsPerFile=_ROWS_PER_FILE,
    )
    writer.csv(backup_path(folder, table, backup_date))


def restore_backup(
    spark: SparkSession, folder: str, table: str, backup_date: date, schema: StructType
) -> DataFrame:
    """Read a backup with the given schema. Fails on an incomplete backup, a header mismatch or a malformed row."""
    path = backup_path(folder, table, backup_date)
    if not folders.has_success_marker(spark, path):
        raise FileNotFoundError(f"There is no finished backup at {path}")
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", enforceSchema=False
    )
    header = reader.csv(path).columns
    if header != schema.names:
        raise ValueError(
            f"The header of {path} is {header}, but the schema has {schema.names}"
        )
    return _replace_in_string_columns(
        reader.schema(schema).csv(path), r"\A\\(?=\\+N\z)", ""
    )


def _replace_in_string_columns(
    df: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    pattern_lit = lit(pattern)
    replacement_lit = lit(replacement)
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {
            name: regexp_replace(f"`{name}`", pattern_lit, replacement_lit)
            for name in string_cols
        }
    )

"""Protocol catalog feed from a second source system, delivered as batches of JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_intersect, col, explode_outer, lit, map_keys

from studyloom.feeds.responses import (
    Feed,
    explode_accepted,
    get_latest_calls,
    rejection,
)
from studyloom.functions.json_values import restore_numbers

# Published fields, named as in the source catalog.
FIELDS = (
    "formattedProtocolNumber",
    "shortTitle",
    "active",
    "piFullName",
    "piEmail",
    "piNedId",
    "accrualCeiling",
    "sponsorNumber",
    "sponsor",
    "multiInstitutional",
    "homeCoordinatingSite",
    "externalIrbInvolved",
    "externalIrbName",
    "protocolPhase",
    "protocolStatus",
    "protocolCategory",
    "interventionalModel",
    "masking",
    "riskLevel",
)

BATCHES = Feed("array<map<string, string>>", exact_numbers=True)


def validate_records(batches: DataFrame) -> DataFrame:
    """Validate each batch's latest call and return one row per record, with its JSON keys in ``members``."""
    calls = BATCHES.check(get_latest_calls(batches)).select("doc", rejection())
    record = col("record")
    return explode_accepted(calls, "doc", "record").select(
        *[restore_numbers(record[name]).alias(name) for name in FIELDS],
        map_keys(record).alias("members"),
        "rejection",
    )


def require_all_fields(records: DataFrame) -> None:
    """Raise if an expected field is missing from every record, which indicates schema drift. Empty input passes."""
    field_name = explode_outer(array_intersect("members", lit(list(FIELDS))))
    present = {name for (name,) in records.select(field_name).distinct().collect()}
    missing = [name for name in FIELDS if name not in present]
    if present and missing:
        raise ValueError(f"No catalog record has the field(s) {', '.join(missing)}")

"""Study tables used as report inputs.

Tables are derived from the landed responses, parsing only the fields a report needs, or read from the warehouse
when the ``reuse_published`` setting is enabled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import try_parse_json

from studyloom.feeds import catalog, irb, oversight, protocols, registry, reviews
from studyloom.feeds.responses import accepted
from studyloom.operators.staging import stage
from studyloom.run import Run


def protocol_rows(run: Run, *columns: str, extended: bool = False) -> DataFrame:
    """Return one row per protocol from the standard or extended protocol table. The ``pis`` column holds its PIs."""
    if run.settings.reuse_published and set(columns) <= {
        *protocols.COLUMNS,
        *protocols.RESULTS_COLUMNS,
        "pis",
    }:
        df = protocols.collect_pis_by_protocol(
            run.warehouse.read(
                "protocol_table_extended" if extended else "protocol_table"
            )
        )
    else:
        lists = run.landed("protocol_lists")
        details = run.landed("protocol_details")
        df = protocols.loaded_protocols(
            lists, details, run.settings.as_of, columns, trust_http=extended
        )
    return df.select("protocol_number", *columns)


def protocol_and_registry_rows(run: Run, *columns: str) -> tuple[DataFrame, DataFrame]:
    """Return the protocols with ``nct_number`` and ``columns``, and the registry table for their NCT numbers."""
    loaded_protocols = stage(protocol_rows(run, "nct_number", *columns))
    return loaded_protocols, registry_rows(run, loaded_protocols)


def registry_rows(run: Run, loaded_protocols: DataFrame) -> DataFrame:
    """Return the rows of the registry table."""
    if run.settings.reuse_published:
        return run.warehouse.read("registry_table")
    return accepted(
        registry.validate_lookups(
            loaded_protocols, run.landed("registry_studies"), run.settings.study_url
        )
    )


def irb_rows(run: Run, *fields: str) -> DataFrame:
    """Return the IDs and ``fields`` of the IRB study table, with JSON fields parsed as variants."""
    if run.settings.reuse_published:
        df = irb.with_text_category(run.warehouse.read("irb_study_table"))
        return df.withColumns({name: try_parse_json(name) for name in irb.JSON_FIELDS})
    submissions = run.landed("irb_submissions")
    details = run.landed("irb_details")
    return accepted(irb.check_studies(submissions, details, fields, json_as_text=False))


def review_rows(run: Run, *fields: str) -> DataFrame:
    """Return the requested ``fields`` of the review table."""
    if run.settings.reuse_published:
        return run.warehouse.read("review_table").select(*fields)
    return accepted(
        reviews.validate_reviews(
            run.landed("irb_submissions"), run.landed("review_lists"), fields
        )
    )


def distinct_review_details(run: Run) -> DataFrame:
    """Return the deduplicated rows of the review detail table."""
    if run.settings.reuse_published:
        df = run.warehouse.read("review_detail_table")
    else:
        df = accepted(
            reviews.validate_details(
                review_rows(run, "ID"), run.landed("review_details")
            )
        )
    return df.select(*reviews.DETAIL_FIELDS).distinct()


def catalog_rows(run: Run) -> DataFrame:
    """Return the rows of the protocol catalog table."""
    if run.settings.reuse_published:
        return run.warehouse.read("protocol_catalog_table")
    return accepted(catalog.validate_records(run.landed("catalog_batches")))


def oversight_rows(run: Run) -> DataFrame:
    """Return the rows of the oversight table."""
    if run.settings.reuse_published:
        return run.warehouse.read("oversight_table")
    allow_list = protocols.active_keys(run.landed("protocol_lists"))
    return oversight.filter_allowed_records(run.landed("oversight_records"), allow_list)

"""Load the IRB submission list and the oversight export directly from raw API responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from studyloom.feeds import irb, oversight, protocols
from studyloom.feeds.responses import CALL_ORDER, accepted, get_rejections
from studyloom.operators.ordering import with_row_id
from studyloom.operators.relational import lookup_join
from studyloom.operators.staging import stage
from studyloom.plans import loads
from studyloom.run import Run
from studyloom.settings import DEFAULTS, Settings


def submission_list_table(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load IRB submissions from the latest valid response for each page of the submission list.

    Returns every element of those responses plus every rejected call, with ``reject_reason`` set on rows that were not
    loaded. The published table contains only the loaded rows, in the ``irb_submissions`` schema; with
    ``reuse_published``, the IRB and review loads read their studies from it. Pages with no valid response are
    published to ``unanswered_submission_pages``.
    """
    run = Run(spark, source, settings)
    table = loads.SUBMISSION_TABLE
    validated = stage(irb.validate_submissions(run.landed("submission_lists")))
    is_rejected_call = isnotnull("rejection") & isnull("element_no")
    latest_valid_id = F.max(when(~is_rejected_call, struct(*CALL_ORDER)))[
        "response_id"
    ].alias("response_id")
    pages = validated.groupBy("request_key").agg(latest_valid_id)
    elements = lookup_join(
        validated.filter("element_no IS NOT NULL"),
        pages.select("response_id"),
        "response_id",
        "left_semi",
    )
    rows = stage(elements.unionByName(validated.filter(is_rejected_call)))
    run.side_by_side(
        lambda: loads.quarantine(run, table, submission_lists=get_rejections(rows)),
        lambda: run.warehouse.publish(
            "unanswered_submission_pages", _get_unanswered_keys(pages, "request_key")
        ),
    )
    loads.replace_table(run, table, accepted(rows).select("submission.*"))
    reason = col("rejection.reason").alias("reject_reason")
    return rows.select(
        "response_id", "request_key", "element_no", "submission.*", reason
    )


def oversight_export_table(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    allow_list: DataFrame | None = None,
    fields: Sequence[str] = oversight.FIELDS,
) -> DataFrame:
    """Load oversight forms from raw export responses for ``allow_list``, which defaults to the active protocols.

    Each protocol's forms come from the latest valid response to a request that included it, so a failed or truncated
    response does not add or remove forms; it only marks them ``stale``. Protocols with no valid response are published
    to ``unanswered_oversight_records``.
    """
    run = Run(spark, source, settings)
    table = "oversight_export_table"
    if allow_list is None:
        allow_list = protocols.active_keys(run.landed("protocol_lists"))
    validated = stage(
        oversight.validate_exports(run.landed("oversight_exports"), fields)
    )
    latest_responses = stage(
        oversight.get_latest_usable_responses(validated, allow_list)
    )
    unanswered_keys = _get_unanswered_keys(latest_responses, "number").toDF(
        oversight.RECORD_ID
    )
    rows, *_ = run.side_by_side(
        lambda: with_row_id(oversight.get_current_forms(validated, latest_responses)),
        lambda: loads.quarantine(
            run, table, oversight_exports=get_rejections(validated)
        ),
        lambda: run.warehouse.publish("unanswered_oversight_records", unanswered_keys),
    )
    return loads.replace_table(run, table, loads.with_load_timestamp(rows, run.now))


def _get_unanswered_keys(requests: DataFrame, key: str) -> DataFrame:
    return requests.filter("response_id IS NULL").select(key)

"""Public trial registry feeds: single-study lookups and token-paginated study lists."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    explode_outer,
    isnull,
    lit,
    nullif,
    posexplode,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)

from studyloom.feeds.responses import (
    Feed,
    left_join_latest_calls,
    distinct_keys,
    get_latest_calls,
    rejection,
)
from studyloom.functions.identifiers import is_placeholder
from studyloom.functions.json_values import string_only, text_or_blank
from studyloom.operators.chains import Chains, follow_chains
from studyloom.operators.relational import lookup_join
from studyloom.operators.staging import stage

CRAWL_START_PREFIX = "start-"
RECRUITING = "RECRUITING"

# Parent objects of optional fields are variants, because a null parent and a missing parent are loaded differently.
STUDY_SCHEMA = """struct<protocolSection: struct<
    identificationModule: struct<
        nctId: variant, orgStudyIdInfo: variant, officialTitle: variant,
        secondaryIdInfos: array<struct<id: string>>>,
    statusModule: variant>>"""


def identification_module(study: Column) -> Column:
    """Return the struct containing a study's identifiers and title."""
    return study["protocolSection"]["identificationModule"]


def registry_number(study: Column) -> Column:
    """Return a study's registry number (NCT ID), or null if it is not a string."""
    return string_only(identification_module(study)["nctId"])


def overall_status(study: Column) -> Column:
    """Return a study's overall status as reported by the registry."""
    return text_or_blank(study["protocolSection"]["statusModule"], "overallStatus")


LOOKUP_FEED = Feed(STUDY_SCHEMA, lambda doc: registry_number(doc).isNotNull())
PAGE_FEED = Feed(f"struct<studies: array<{STUDY_SCHEMA}>, nextPageToken: string>")
PAGE_LINK_FEED = Feed("struct<studies: array<struct<>>, nextPageToken: string>")


def study_columns(
    study: Column, study_url: str, blank_first_submit: bool = False
) -> list[Column]:
    """Return the eight published columns of a study. Missing values become ``''`` and JSON nulls stay null.

    A missing ``firstSubmitDate`` is the exception: it is null unless ``blank_first_submit`` is set.
    """
    identification = identification_module(study)
    status = study["protocolSection"]["statusModule"]
    nct_id = registry_number(study)
    if blank_first_submit:
        first_submit = text_or_blank(status, "studyFirstSubmitDate")
    else:
        first_submit = try_variant_get(status, "$.studyFirstSubmitDate", "string")
    return [
        nct_id.alias("nctId"),
        text_or_blank(identification["orgStudyIdInfo"], "id").alias("orgStudyIdInfo"),
        text_or_blank(identification["officialTitle"]).alias("title"),
        concat(lit(study_url), nct_id).alias("clinicalTrialLink"),
        first_submit.alias("firstSubmitDate"),
        text_or_blank(status, "primaryCompletionDateStruct", "date").alias(
            "primaryCompletionDate"
        ),
        text_or_blank(status, "lastUpdateSubmitDate").alias("lastUpdateSubmitDate"),
        text_or_blank(status, "resultsFirstSubmitDate").alias("resultsFirstSubmitDate"),
    ]


def lookup_keys(protocols: DataFrame) -> DataFrame:
    """Return the distinct registry numbers to look up, excluding placeholders."""
    return distinct_keys(
        protocols.filter(~is_placeholder(col("nct_number"))), "nct_number"
    )


def validate_lookups(
    protocols: DataFrame, responses: DataFrame, study_url: str
) -> DataFrame:
    """Validate the latest lookups and return one row per registry number in ``protocols``.

    ``nctId`` comes from the response and may not be unique.
    """
    calls = LOOKUP_FEED.check(left_join_latest_calls(lookup_keys(protocols), responses))
    return calls.select(*study_columns(col("doc"), study_url), rejection())


def extract_page_studies(responses: DataFrame, study_url: str) -> DataFrame:
    """Extract every study with an ID from all usable pages, including pages that no crawl reached.

    Each row includes its call metadata and its position on the page (``place``).
    """
    exploded = PAGE_FEED.usable(responses).select(
        "*", posexplode("doc.studies").alias("place", "study")
    )
    studies = exploded.select(
        "response_id", "fetched_at", "place", *study_columns(col("study"), study_url)
    )
    return studies.filter("nctId IS NOT NULL")


@dataclass(frozen=True)
class Crawls:
    """The latest call for each page token, and the pagination chains formed by those tokens."""

    pages: DataFrame
    chains: Chains

    @classmethod
    def follow(
        cls,
        responses: DataFrame,
        study_url: str | None = None,
        starts: DataFrame | None = None,
    ) -> Crawls:
        """Traverse all pagination chains at once, from the keys in ``starts`` (default: every ``start-`` key).

        If ``study_url`` is given, the pages retain their studies for :meth:`check_studies`.
        """
        is_readable = isnull("reason")
        columns = [
            col("request_key").alias("node"),
            is_readable.alias("readable"),
            when(is_readable, nullif("doc.nextPageToken", lit(""))).alias("next"),
            when(is_readable, array_size("doc.studies")).alias("study_count"),
        ]
        if study_url is not None:
            studies = transform(
                "doc.studies",
                lambda study: struct(*study_columns(study, study_url, True)),
            )
            columns += [
                "response_id",
                "http_status",
                when(is_readable, studies).alias("studies"),
                rejection(),
            ]
        feed = PAGE_LINK_FEED if study_url is None else PAGE_FEED
        pages = stage(feed.check(get_latest_calls(responses)).select(*columns))
        if starts is None:
            nodes = pages.withColumn(
                "is_start", col("node").startswith(CRAWL_START_PREFIX)
            )
        else:
            start_nodes = starts.toDF("node").withColumn("is_start", lit(True))
            nodes = pages.join(start_nodes, "node", "left").fillna(False, "is_start")
        nodes_with_counts = nodes.withColumn("page_count", col("readable").cast("int"))
        return cls(
            pages, follow_chains(nodes_with_counts, ["page_count", "study_count"])
        )

    def outcomes(self) -> DataFrame:
        """Return one row per crawl with its outcome, stop token, page count and study count."""
        crawl_ends = lookup_join(
            self.chains.walks(),
            self.pages.select(col("node").alias("stop"), "readable"),
            "stop",
        )
        is_readable = col("readable")
        failure_reason = (
            when(col("loops"), "loop")
            .when(is_readable.isNull(), "missing")
            .when(~is_readable, "failed")
        )
        return crawl_ends.select(
            col("start").alias("crawl"),
            failure_reason.otherwise("complete").alias("outcome"),
            when(failure_reason.isNotNull(), col("stop")).alias("stop_token"),
            "page_count",
            "study_count",
        )

    def check_studies(self) -> DataFrame:
        """Validate the pages reached by a crawl, returning one row per study and one per unreadable page."""
        reached_pages = self.pages.join(self.chains.reached(), "node", "left_semi")
        exploded = (
            reached_pages.withColumnsRenamed(
                {"node": "request_key", "rejection": "bad_page"}
            )
            .withColumn("study", explode_outer("studies"))
            .filter("study IS NOT NULL OR bad_page IS NOT NULL")
        )
        id_error = rejection(
            when(isnull("study.nctId"), "no_study_id"), body=to_json("study")
        )
        return exploded.select(
            "study.*", coalesce("bad_page", id_error).alias("rejection")
        )

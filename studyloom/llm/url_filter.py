"""URL allowlist and blocklist filtering, evaluated per row with a Bloom filter cascade instead of a join.

Each URL is expanded into candidate rules: its host suffixes combined with its path prefixes, at the depths and lengths
found in the rules. The cascade's universe is every candidate key in the corpus, so lookups are exact for this corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    inline,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    transform,
)

from studyloom.functions.text import ascii_lower
from studyloom.llm.bloom_cascade import Cascade
from studyloom.llm.expressions import nested_literal, text_or_empty
from studyloom.operators.staging import stage

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_CANDIDATE_TYPE = "struct<length:int,host_length:int,verdict:string,rule:string>"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for :func:`evaluate_urls` from a small list of (verdict, host, path) tuples."""
    records = [dict(zip(("verdict", "host", "path"), rule)) for rule in rules]
    rules_array = nested_literal(
        records, "array<struct<verdict:string,host:string,path:string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(rules_array))


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_cascade: int = 1_000_000,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the best matching ``rule`` and the ``verdict`` for each row of ``pages``.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``. A rule matches its host and all subdomains by
    path prefix; a null path matches every path, and rules without a host are ignored. Precedence is longest rule, then
    longest host, then block over allow. If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased; a null URL or one
    without ``://`` has an empty host and path. Rows are evaluated independently, so null and duplicate ids pass through
    and hot hosts cause no skew. Other columns are ignored, and empty input returns no rows. Each cascade is sent to all
    tasks and takes a few bytes per rule; lists longer than ``rules_per_cascade`` are applied in multiple passes.
    """
    host = ascii_lower(text_or_empty("host"))
    path = text_or_empty("path")
    rules = rules.select("verdict", host.alias("host"), path.alias("path")).filter(
        "host != ''"
    )
    is_malformed = ~coalesce(col("verdict").isin("allow", "block"), lit(False)) | ~col(
        "path"
    ).rlike(r"^(/|\z)")
    host_depth = size(split("host", r"\."))
    rule_stats = (
        count("*"),
        count_if(is_malformed),
        collect_set(host_depth),
        collect_set(length("path")),
    )
    n_rules, n_malformed, host_depths, path_lengths = rules.agg(*rule_stats).first()
    if n_malformed:
        raise ValueError(
            "a rule's verdict must be allow or block, and its path must be empty or start with /"
        )
    rule_keys = rules.select(concat("verdict", "host", "path").alias("key"))

    urls = pages.select(
        "page_id",
        ascii_lower(regexp_extract(text_or_empty("url"), _HOST_AND_PATH, 1)).alias(
            "host"
        ),
        regexp_extract(text_or_empty("url"), _HOST_AND_PATH, 2).alias("path"),
    )
    candidates = _candidate_rules(host_depths, path_lengths)
    universe = urls.select(explode(transform(candidates, _rule_key)).alias("key"))
    result = urls.withColumn("best", lit(None).cast(_CANDIDATE_TYPE))
    n_passes = math.ceil(n_rules / rules_per_cascade)
    for pass_index in range(n_passes):
        cascade = Cascade.build(
            rule_keys.filter(pmod(F.hash("key"), lit(n_passes)) == pass_index), universe
        )
        matches = F.filter(
            candidates, lambda candidate: cascade.contains(_rule_key(candidate))
        )
        result = (stage(result) if pass_index else result).withColumn(
            "best", greatest("best", array_max(matches))
        )
    verdict = coalesce("best.verdict", lit(default))
    return result.select(
        "page_id", "host", "path", "best.rule", verdict.alias("verdict")
    )


def _candidate_rules(host_depths: list[int], path_lengths: list[int]) -> Column:
    """Build the row's candidate rules at the given depths and lengths. The highest-precedence candidate sorts last."""
    suffixes = transform(
        nested_literal(host_depths, "array<int>"),
        lambda n: call_function("substring_index", col("host"), lit("."), -n),
    )
    prefixes = transform(
        nested_literal(path_lengths, "array<int>"), lambda n: left("path", n)
    )

    def expand_verdicts(host: Column, path: Column) -> Column:
        rule = concat(host, path)
        candidates = (
            struct(length(rule), length(host), lit(verdict), rule)
            for verdict in ("allow", "block")
        )
        return array(*(candidate.cast(_CANDIDATE_TYPE) for candidate in candidates))

    def expand_paths(host: Column) -> Column:
        return flatten(
            transform(
                array_distinct(prefixes), lambda path: expand_verdicts(host, path)
            )
        )

    return flatten(transform(array_distinct(suffixes), expand_paths))


def _rule_key(candidate: Column) -> Column:
    return concat(candidate["verdict"], candidate["rule"])

"""Detect licenses with ordered signature rules, using only built-in functions and no shuffle.

Rules are prefiltered by keyword, so most documents skip regex matching entirely. The remaining rules produce
detections, each covering a span of words. When detections overlap, the higher-priority kind wins. At equal priority,
a span suppresses any span it contains, and the earlier rule wins for identical spans.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_sort,
    arrays_overlap,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    greatest,
    lit,
    ltrim,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from studyloom.functions.text import ascii_lower
from studyloom.llm.expressions import nested_literal, let, split_words, text_or_empty

NON_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Confidence score for each rule kind, listed in ascending priority order.
CONFIDENCE_BY_KIND = {
    "mention": 0.3,
    "name": 0.7,
    "version": 0.9,
    "text": 1.0,
    "veto": 0.0,
}

_PATTERN_MACROS = {"@l": "licen[sc]e", "@v": "(version |ver |v ?)?", "@w": r"\S+"}
_RULE_TYPE = "array<struct<rule:int,label:string,priority:int,confidence:double,keywords:array<string>,regex:string>>"


@dataclass(frozen=True)
class Rule:
    """A license signature; see ``license_rules.txt`` for the fields. Veto rules have no label."""

    label: str | None
    kind: str
    keywords: tuple[str, ...]
    pattern: str

    @property
    def phrase(self) -> str:
        """The pattern with macros expanded: a regex over words separated by single spaces."""
        pattern = self.pattern
        for macro, expansion in _PATTERN_MACROS.items():
            pattern = pattern.replace(macro, expansion)
        return pattern


def parse_rules(text: str) -> list[Rule]:
    """Parse rules from text in the ``license_rules.txt`` format."""
    lines = (
        line.split(maxsplit=3)
        for line in map(str.strip, text.splitlines())
        if line and line[0] != "#"
    )
    return [
        Rule(None if label == "-" else label, kind, tuple(keywords.split(",")), pattern)
        for label, kind, keywords, pattern in lines
    ]


def load_default_rules() -> list[Rule]:
    """Load the rules bundled with the library."""
    return parse_rules(
        resources.files(__package__)
        .joinpath("license_rules.txt")
        .read_text(encoding="utf-8")
    )


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Scan each document for licenses, returning ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score``.

    Each detection has ``start`` and ``end`` word offsets (zero-based, end-exclusive), a ``rule`` index, a ``label``
    and a ``suppressed`` flag. ``labels`` holds the sorted, distinct labels of unsuppressed detections, and ``score``
    is their highest confidence. Null or empty text has no words, no labels and score 0. Texts are scanned in full,
    in linear time. Rows are processed independently, so null and duplicate IDs pass through. Other columns are
    ignored, and empty input returns no rows.
    """
    rules = load_default_rules() if rules is None else rules
    keywords = nested_literal(
        sorted({keyword for rule in rules for keyword in rule.keywords}),
        "array<string>",
    )
    compiled_rules = nested_literal(
        [_compile_rule(index, rule) for index, rule in enumerate(rules)], _RULE_TYPE
    )

    words_df = docs.select(
        "doc_id", split_words(ascii_lower(text_or_empty()), NON_WORD).alias("words")
    )
    candidate_rules = let(
        array_intersect("words", keywords),
        lambda matched: _prefilter_rules(compiled_rules, matched),
    )
    detections = let(
        candidate_rules,
        lambda candidates: when(
            candidates.isNotNull(), _resolve_overlaps(_detect(col("words"), candidates))
        ),
    )
    scanned_df = words_df.select(
        "doc_id",
        size("words").cast("long").alias("n_words"),
        coalesce(detections, array()).alias("detections"),
    )
    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    return scanned_df.withColumns(
        {
            "labels": array_sort(array_distinct(array_compact(unsuppressed["label"]))),
            "score": coalesce(array_max(unsuppressed["confidence"]), lit(0.0)),
        }
    )


def _compile_rule(index: int, rule: Rule) -> dict:
    """Compile a rule to match text in which each word is prefixed with its position, e.g. `` 7:mit 8:license``."""
    indexed_phrase = rule.phrase.replace(" ", r"(?: \d++:)")
    return {
        "rule": index,
        "label": rule.label,
        "priority": list(CONFIDENCE_BY_KIND).index(rule.kind),
        "confidence": CONFIDENCE_BY_KIND[rule.kind],
        "keywords": rule.keywords,
        "regex": rf" \d++:(?:{indexed_phrase})(?!\S)",
    }


def _prefilter_rules(rules: Column, keywords: Column) -> Column:
    """Return the rules that match any of a document's ``keywords``, or null if it has no keywords."""
    return when(
        size(keywords) > 0,
        F.filter(rules, lambda rule: arrays_overlap(rule["keywords"], keywords)),
    )


def _detect(words: Column, rules: Column) -> Column:
    """Return all rule matches sorted by start offset. Offsets are parsed from each word's position prefix."""

    def build_detection(match: Column, rule: Column) -> Column:
        first = ltrim(match)
        last = substring_index(match, " ", -1)
        first_index, last_index = (
            substring_index(word, ":", 1).cast("long") for word in (first, last)
        )
        rule_fields = (
            rule[field].alias(field)
            for field in ("rule", "label", "priority", "confidence")
        )
        return struct(
            first_index.alias("start"), (last_index + 1).alias("end"), *rule_fields
        )

    def match_rule(text: Column, rule: Column) -> Column:
        return transform(
            regexp_extract_all(text, rule["regex"], 0),
            lambda match: build_detection(match, rule),
        )

    indexed_words = transform(
        words,
        lambda word, index: concat(lit(" "), index.cast("string"), lit(":"), word),
    )
    detections_by_rule = let(
        array_join(indexed_words, ""),
        lambda text: transform(rules, lambda rule: match_rule(text, rule)),
    )
    return sort_array(flatten(detections_by_rule))


def _resolve_overlaps(detections: Column) -> Column:
    """Flag each of the sorted detections as ``suppressed`` if an overlapping detection takes precedence.

    A rule matches at most once per start offset, so overlaps only need to be checked within a fixed array radius.
    """

    def flag_suppressed(candidates: Column, radius: Column) -> Column:
        def flag_detection(detection: Column, index: Column) -> Column:
            nearby = F.slice(
                candidates, greatest(index - radius, lit(0)) + 1, 2 * radius + 1
            )
            return detection.withField(
                "suppressed",
                exists(nearby, lambda other: _suppresses(other, detection)),
            )

        return transform(candidates, flag_detection)

    def compute_radius(candidates: Column) -> Column:
        max_span = array_max(
            transform(
                candidates, lambda detection: detection["end"] - detection["start"]
            )
        )
        return (max_span * size(array_distinct(candidates["rule"]))).cast("int")

    return let(
        detections,
        lambda candidates: let(
            compute_radius(candidates),
            lambda radius: flag_suppressed(candidates, radius),
        ),
    )


def _suppresses(detection: Column, other: Column) -> Column:
    overlaps = (detection["start"] < other["end"]) & (other["start"] < detection["end"])
    contains = (detection["start"] <= other["start"]) & (
        other["end"] <= detection["end"]
    )
    is_longer = detection["end"] - detection["start"] > other["end"] - other["start"]
    higher_priority = detection["priority"] > other["priority"]
    same_priority = detection["priority"] == other["priority"]
    return overlaps & (
        higher_priority
        | (same_priority & contains & (is_longer | (detection["rule"] < other["rule"])))
    )

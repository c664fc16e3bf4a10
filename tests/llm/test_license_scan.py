"""Tests for license rules, the keyword prefilter and suppression of overlapping detections."""

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from studyloom.llm.license_scan import (
    CONFIDENCE_BY_KIND,
    parse_rules,
    scan_licenses,
    load_default_rules,
)
from tests.llm.corpus import frame

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Photo: CC BY-NC-SA 4.0; text: CC-BY.": ["cc-by", "cc-by-nc-sa-4.0"],
    "the GNU Lesser General Public License": ["lgpl"],
    "GNU Affero General Public License v3.0": ["agpl-3.0"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "SPDX-License-Identifier: BSD-3-Clause-Clear": ["bsd-3-clause-clear"],
    "SPDX-License-Identifier: Homebrew": ["unknown"],
    "Released under the Imaginary Garden License.": ["unknown"],
    "Released under the MIT License.": ["mit"],
    "This part is not licensed under the MIT License.": [],
    "Permission is hereby granted, free of charge, to any\n * person obtaining a copy of this software": [
        "mit"
    ],
    "Dual: LGPLv2.1 or MPL 2.0. Tous droits réservés.": [
        "all-rights-reserved",
        "lgpl-2.1",
        "mpl-2.0",
    ],
    "Er kam mit dem Zug, a general public nuisance.": [],
    "": [],
    None: [],
}


def brute_force_matches(text, rules):
    """Return every rule match with its suppression flag, using no prefilter or limit on comparison distance."""
    normalized = " " + " ".join(text.split())
    detections = []
    for rule_index, rule in enumerate(rules):
        for match in re.finditer(rf" (?:{rule.phrase})(?!\S)", normalized):
            start = normalized.count(" ", 0, match.start())
            detections.append(
                (
                    start,
                    start + match[0].count(" "),
                    rule_index,
                    list(CONFIDENCE_BY_KIND).index(rule.kind),
                )
            )

    def is_suppressed(start, end, rule_index, priority):
        return any(
            s < end
            and start < e
            and (p > priority or (p == priority and s <= start and end <= e))
            for s, e, i, p in detections
            if (s, e, p) != (start, end, priority) or i < rule_index
        )

    return sorted(
        (*detection[:3], is_suppressed(*detection)) for detection in detections
    )


def test_notices_get_their_most_specific_label(spark):
    rows_by_id = {
        row.doc_id: row
        for row in scan_licenses(frame(spark, list(enumerate(NOTICES)))).collect()
    }
    assert {
        text: rows_by_id[doc_id].labels for doc_id, text in enumerate(NOTICES)
    } == NOTICES
    assert all(
        (row.score > 0) == bool(row.labels) and row.score <= 1
        for row in rows_by_id.values()
    )


@settings(max_examples=6)
@given(
    st.tuples(
        *(st.from_regex(rule.phrase, fullmatch=True) for rule in load_default_rules())
    )
)
def test_prefilter_has_no_false_negatives_for_default_rules(phrases):
    assert len(phrases) > 200
    for rule, phrase in zip(load_default_rules(), phrases):
        assert set(rule.keywords) & set(phrase.split(" ")), rule


@settings(max_examples=3)
@given(
    st.lists(
        st.lists(st.sampled_from("abc"), max_size=40).map(" ".join),
        min_size=20,
        max_size=20,
    )
)
def test_suppression_matches_brute_force(spark, texts):
    rules = parse_rules("""
        one   name    a    a
        same  name    a,b  a|b b
        pair  name    b    a b|b c
        run   mention c    c( @w){2,9}
        high  version c    c a c
        -     veto    b    b b b
        """)
    for row in scan_licenses(frame(spark, list(enumerate(texts))), rules).collect():
        actual = [
            (detection.start, detection.end, detection.rule, detection.suppressed)
            for detection in row.detections
        ]
        assert actual == brute_force_matches(texts[row.doc_id], rules)


def test_preserves_null_and_duplicate_ids_without_shuffle_or_python_udf(spark):
    rows = [(1, "cc by"), (1, "cc by"), (1, "x"), (None, "x")]
    scanned_df = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter((row.doc_id, *row.labels) for row in scanned_df.collect()) == {
        (1, "cc-by"): 2,
        (1,): 1,
        (None,): 1,
    }
    assert not re.search(
        "Exchange|EvalPython",
        scanned_df._jdf.queryExecution().executedPlan().toString(),
    )

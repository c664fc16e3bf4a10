"""Tests for robust covariance estimation and the quality filter built on it."""

import math

import numpy as np
import pyarrow as pa
import pytest

from studyloom.llm import rows
from studyloom.llm.quality import QualityRules, drop_low_quality, evaluate_quality
from studyloom.llm.queries import quality_verdicts, read_corpus_table
from studyloom.llm.robust_covariance import (
    chi_square_quantile,
    fit_minimum_covariance_determinant,
    with_mahalanobis_distance,
)
from tests.llm.corpus import frame, generate_text
from tests.support import to_multiset


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 7) == pytest.approx(16.013, abs=1e-3)
    assert chi_square_quantile(0.5, 2) == pytest.approx(2 * math.log(2))


def test_estimate_is_robust_to_20_percent_outliers(spark, monkeypatch):
    monkeypatch.setattr(rows, "BROADCAST_CELLS", 0)
    rng = np.random.default_rng(0)
    covariance = np.array([[400.0, 270.0], [270.0, 225.0]])
    inliers = rng.multivariate_normal([50, -20], covariance, 4000)
    outliers = rng.normal([90, -60], 3, (1000, 2))
    points = np.concatenate([inliers, outliers, np.full((50, 2), 7.0)]).round(1)
    strata = np.repeat([1, 2], [5000, 50])
    vectors_df = spark.createDataFrame(
        pa.table({"stratum": strata, "x0": points[:, 0], "x1": points[:, 1]})
    )
    estimates_df, n_strata = fit_minimum_covariance_determinant(vectors_df, 2)
    gaussian_fit, constant_fit = sorted(estimates_df.collect())
    cholesky = np.array(
        [[gaussian_fit.l0_0, 0], [gaussian_fit.l1_0, gaussian_fit.l1_1]]
    )
    assert n_strata == 2
    assert (gaussian_fit.m0, gaussian_fit.m1) == pytest.approx((50, -20), abs=1.5)
    assert cholesky @ cholesky.T == pytest.approx(covariance, rel=0.15)
    assert (
        constant_fit.m0,
        constant_fit.l0_0,
        constant_fit.l1_0,
        constant_fit.l1_1,
    ) == pytest.approx((7, 1, 0, 1))

    row = with_mahalanobis_distance(
        vectors_df.join(estimates_df.filter("stratum = 1"), "stratum"), 2
    ).first()
    centered = np.array([row.x0 - row.m0, row.x1 - row.m1])
    assert row.distance**2 == pytest.approx(
        centered @ np.linalg.inv(cholesky @ cholesky.T) @ centered
    )


def test_detects_outliers_per_source(spark):
    def generate_tabular_text(seed):
        return generate_text(seed).replace(" ", " | ")

    inliers = [(n, generate_text(n), "en", "web") for n in range(60)] + [
        (n, generate_tabular_text(n), "en", None) for n in range(60, 72)
    ]
    outliers = [
        (100, generate_tabular_text(100), "en", "web"),
        (101, generate_text(101), "en", None),
    ]
    small_group_docs = [
        (102, generate_text(102).upper(), "en", "rare"),
        (103, generate_text(103), None, "rare"),
    ]
    duplicate_id_docs = [
        inliers[0],
        (None, generate_text(104), "en", "web"),
        (None, None),
        outliers[0],
        (60, generate_tabular_text(60), "en", "web"),
    ]
    docs_df = frame(spark, inliers + outliers + small_group_docs + duplicate_id_docs)
    rules = QualityRules(min_group=10)
    expected_rejected = {(100,): 2, (101,): 1, (102,): 1, (None,): 1, (60,): 1}
    assert (
        to_multiset(evaluate_quality(docs_df, rules).filter("NOT kept"), "doc_id")
        == expected_rejected
    )
    filtered_df = drop_low_quality(docs_df, rules)
    assert filtered_df.dtypes == docs_df.dtypes
    assert (
        to_multiset(docs_df, "doc_id") - to_multiset(filtered_df, "doc_id")
        == expected_rejected
    )


def test_rejects_heavily_duplicated_low_quality_documents(spark):
    # The low-quality documents are synthetic.
    uppercase_text = generate_text("junk").upper()
    clean_docs = [(n, generate_text(n), "en", "web") for n in range(60)] + [
        (n, generate_text(0), "en", "web") for n in range(60, 120)
    ]
    low_quality_docs = [
        (n, uppercase_text, "en", "web" if n < 1060 else "mirror")
        for n in range(1000, 1080)
    ]
    rejected_df = evaluate_quality(
        frame(spark, clean_docs + low_quality_docs), QualityRules(min_group=10)
    ).filter("NOT kept")
    assert to_multiset(rejected_df, "doc_id") == {
        (doc_id,): 1 for doc_id, *_ in low_quality_docs
    }


def test_verdicts_agree_with_quality_labels(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    verdicts_df = quality_verdicts(spark, corpus_dir).filter("NOT base_failed")
    confusion_matrix = to_multiset(
        verdicts_df.join(read_corpus_table(spark, corpus_dir, "labels"), "doc_id"),
        "quality",
        "kept",
    )
    assert confusion_matrix[1, True] > 100 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 20 * confusion_matrix[0, True]

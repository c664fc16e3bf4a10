"""Tests that models beat their baselines on held-out data, with metrics computed independently of the jobs."""

import shutil
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from studyloom import Settings, crosscheck
from studyloom.jobs import all_jobs
from tests.support import (
    call,
    person,
    protocol,
    published,
    run_sql,
    start_jobs,
    submission,
)

MODELS = {
    name: job
    for name, job in all_jobs().items()
    if job.__module__.startswith("studyloom.models")
}


@pytest.fixture(scope="module")
def source(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def settings(tmp_path_factory):
    return Settings(target=str(tmp_path_factory.mktemp("models")))


@pytest.fixture(scope="module")
def results(spark, source, settings):
    yield from start_jobs(spark, MODELS, source, settings)


@pytest.fixture(scope="module")
def protocols(source):
    return (
        run_sql(source, crosscheck.render_sql("loaded_protocols"))
        .to_pandas()
        .set_index("protocol_number")
    )


def assert_reported(spark, settings, name, model_metric, baseline_metric):
    report = published(spark, settings, f"{name}_quality").first()
    assert (report.model, report.baseline) == pytest.approx(
        (model_metric, baseline_metric), abs=1e-3
    )
    assert any(Path(settings.target, "models", name).iterdir())


def area_under_roc(scores, labels):
    pairwise_diffs = scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()
    return (np.sign(pairwise_diffs).mean() + 1) / 2


def test_late_results_model_beats_baseline(spark, source, settings, results):
    trials = run_sql(
        source, crosscheck.render_sql("results_reporting_status")
    ).to_pandas()
    trials = trials[~trials.standing.isin(["unregistered", "no_deadline"])]
    predictions = (
        results["late_results_model"]
        .result()
        .to_pandas()
        .merge(trials, how="outer", validate="1:1")
    )
    deadline = predictions.deadline.astype(str)
    expected_splits = np.select(
        [deadline < "2022", deadline < "2024-06-15"], ["train", "test"], "score"
    )
    assert (predictions.data_split == expected_splits).all()
    assert (
        predictions.risk.between(0, 1).all()
        and predictions[predictions.data_split == "score"].missed.isna().all()
    )
    train, test = (
        predictions[predictions.data_split == split].astype({"missed": bool})
        for split in ("train", "test")
    )
    assert (test.missed == (test.standing != "on_time")).all()
    miss_rates = train.missed.groupby(train.ic.fillna("null")).mean()
    baseline_auc = area_under_roc(
        test.ic.fillna("null").map(miss_rates).fillna(train.missed.mean()), test.missed
    )
    assert area_under_roc(test.risk, test.missed) > baseline_auc
    assert_reported(
        spark,
        settings,
        "late_results_model",
        area_under_roc(test.risk, test.missed),
        baseline_auc,
    )


def test_risk_level_model_beats_baseline(spark, source, settings, results):
    predictions = results["risk_level_model"].result().to_pandas()
    records = run_sql(source, crosscheck.render_sql("irb_study_table")).to_pandas()
    titled_records = records[records.title.str.len() > 0]
    assert len(predictions) == len(
        titled_records.drop_duplicates(["parentStudyID", "title", "riskLevel"])
    )
    train, test = (
        predictions[predictions.data_split == split] for split in ("train", "test")
    )
    assert (
        test.parentStudyID.str.endswith(("0", "5")).all()
        and predictions.predicted_level.isin(train.riskLevel).all()
    )
    model_accuracy, baseline_accuracy = (
        (test.riskLevel == y_pred).mean()
        for y_pred in (test.predicted_level, train.riskLevel.mode()[0])
    )
    assert model_accuracy > baseline_accuracy + 0.1
    assert_reported(
        spark, settings, "risk_level_model", model_accuracy, baseline_accuracy
    )


def test_enrollment_model_beats_baseline(spark, settings, results, protocols):
    predictions = (
        results["enrollment_model"]
        .result()
        .to_pandas()
        .join(protocols.plannedEnrollment, on="protocol_number")
    )
    assert (
        len(predictions) == (protocols.plannedEnrollment > 0).sum()
        and predictions.expected_enrollment.between(0, 1e9).all()
    )
    train, test = (
        predictions[predictions.data_split == split] for split in ("train", "test")
    )
    fill_rate = train.currentEnrollment.sum() / train.plannedEnrollment.sum()
    estimates = test.expected_enrollment, test.plannedEnrollment * fill_rate
    model_error, baseline_error = (
        np.abs(np.log1p(y_pred) - np.log1p(test.currentEnrollment)).mean()
        for y_pred in estimates
    )
    assert model_error < baseline_error
    assert_reported(spark, settings, "enrollment_model", model_error, baseline_error)


def test_name_variants_with_same_email_resolve_to_one_person(
    spark, source, settings, results
):
    identities = results["investigator_identity_resolution"].result().to_pandas()
    assert (
        not identities.duplicated(["source", "spelling"]).any()
        and identities.source.nunique() == 5
    )
    person_by_name = (
        identities[identities.source == "ethics"].set_index("spelling").person
    )
    people_by_email = defaultdict(set)
    emails_by_person = defaultdict(set)
    for record in run_sql(source, crosscheck.render_sql("irb_study_table")).to_pylist():
        if record["piEmail"] and record["piFirstName"] and record["piLastName"]:
            given_names = " ".join(
                filter(None, (record["piFirstName"], record["piMiddleName"]))
            )
            person_id = person_by_name[f"{record['piLastName']}, {given_names}"]
            people_by_email[record["piEmail"]].add(person_id)
            emails_by_person[person_id].add(record["piEmail"])
    assert (
        np.mean(
            [
                len(matches) == 1
                for matches in (*people_by_email.values(), *emails_by_person.values())
            ]
        )
        > 0.995
    )
    holdout_metrics = published(
        spark, settings, "investigator_identity_model_quality"
    ).first()
    assert holdout_metrics.test_rows > 100 and holdout_metrics.model > 0.99


def test_distinct_people_sharing_name_or_email_are_not_merged(spark, empty, landing):
    # All names and email addresses are synthetic.
    same_name_people = [
        ("John", "Alan", "Smith", "alan@a.example"),
        ("John", "Zed", "Smith", "zed@a.example"),
    ]
    same_email_people = [
        (first_name, "", "Quill", "office@a.example")
        for first_name in ("Ada", "Bertram", "Cordelia", "Dmitri")
    ]
    fields = "piFirstName", "piMiddleName", "piLastName", "piEmail"
    shutil.copytree(empty, landing.folder)
    records = [
        dict(zip(fields, values), parentStudyID="S")
        for values in same_name_people + same_email_people
    ]
    landing.add(
        "irb_details", *[call(str(i), record) for i, record in enumerate(records)]
    )
    investigators = [person("John", "Smith", middle="A."), person("John", "Smith")]
    landing.add("protocol_details", call("P", protocol(investigators=investigators)))
    identities = {
        row.spelling: row
        for row in MODELS["investigator_identity_resolution"](
            spark, landing.path
        ).collect()
    }
    assert (
        identities["Smith, John A."].person
        == identities["Smith, John Alan"].person
        != identities["Smith, John Zed"].person
    )
    assert identities["Smith, John"].matched_by == "ambiguous"
    assert (
        len(
            {row.person for name, row in identities.items() if name.startswith("Quill")}
        )
        == 4
    )


def test_single_class_risk_model_predicts_even_for_title_without_tokens(spark, landing):
    records = {"S1": ("Sleep", "Minimal"), "S2": ("Pain", "Minimal"), "S3": ("?", None)}
    landing.add("irb_submissions", *map(submission, records))
    bodies = [
        {"parentStudyID": key, "title": title, "riskLevel": level}
        for key, (title, level) in records.items()
    ]
    landing.add("irb_details", *[call(body["parentStudyID"], body) for body in bodies])
    assert [
        row.predicted_level
        for row in MODELS["risk_level_model"](spark, landing.path).collect()
    ] == ["Minimal"] * 3

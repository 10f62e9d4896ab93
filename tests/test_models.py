"""Tests for model quality on held-out data, saved artifacts and label leakage."""

import json
from collections import Counter
from pathlib import Path
from random import Random
from statistics import fmean

import numpy
import pytest

from patchloom.models.clusters import product_risk_clusters
from patchloom.models.exploitation import exploitation_model
from patchloom.models.topics import note_topics
from patchloom.models.wording import score_estimation, weakness_classifier
from tests.builders import (
    to_multiset,
    make_bulletin,
    entry,
    query_shared_relations,
    write_tables,
)

LABEL_SQL_BY_MODEL = {
    exploitation_model: """
        list_max([
            CASE WHEN 'exploited:yes' IN text THEN true WHEN 'exploited:no' IN text THEN false END
            FOR text IN [replace(lower(t.Description.Value), ' ', '') FOR t IN e.Threats IF t.Type = 1]
        ])
    """,
    score_estimation: "list_max([s.BaseScore FOR s IN e.CVSSScoreSets IF s.BaseScore BETWEEN 0 AND 10])",
    weakness_classifier: "e.CWE.ID",
}
parametrize_models = pytest.mark.parametrize(
    "model", LABEL_SQL_BY_MODEL, ids=lambda model: model.__name__
)


def query_labels(model, data_dir, held_out):
    predicate = f"is_current AND starts_with(doc_key, '2024') = {held_out}"
    return query_shared_relations(
        data_dir,
        f"SELECT doc_id, entry_index, {LABEL_SQL_BY_MODEL[model]} FROM entries WHERE {predicate}",
    )


def run_model(spark, model, data_dir, output_dir):
    """Run the model and return its labeled held-out (label, prediction) pairs, training labels and reported metrics."""
    rows = model(spark, data_dir, str(output_dir)).collect()
    assert Counter(row[:3] for row in rows) == Counter(
        query_labels(model, data_dir, held_out=True)
    )
    assert None not in [row[3] for row in rows]
    artifacts = (
        ["classes/_SUCCESS", "tokens/_SUCCESS"]
        if model is weakness_classifier
        else ["stages"]
    )
    assert all(Path(output_dir, "model", artifact).exists() for artifact in artifacts)
    (metrics,) = [
        json.loads(line)
        for file in output_dir.glob("metrics/*.json")
        for line in file.read_text().splitlines()
    ]
    train_labels = [
        label
        for *_, label in query_labels(model, data_dir, held_out=False)
        if label is not None
    ]
    return [row[2:] for row in rows if row[2] is not None], train_labels, metrics


@pytest.mark.parametrize(
    ("data", "least_area"), [("medium_dir", 0.65), ("large_dir", 0.75)]
)
def test_exploitation_model_meets_minimum_auc(
    spark, request, tmp_path, data, least_area
):
    rows, _, metrics = run_model(
        spark, exploitation_model, request.getfixturevalue(data), tmp_path
    )
    positive_scores, negative_scores = (
        numpy.array([score for label, score in rows if label is target])
        for target in (True, False)
    )
    auc = (numpy.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= least_area
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)


def test_score_estimation_beats_median_baseline(spark, medium_dir, tmp_path):
    rows, train_labels, metrics = run_model(
        spark, score_estimation, medium_dir, tmp_path
    )
    mae = fmean(abs(label - estimate) for label, estimate in rows)
    baseline_mae = fmean(abs(label - numpy.median(train_labels)) for label, _ in rows)
    assert mae <= 0.9 * baseline_mae
    assert all(0 <= estimate <= 10 for _, estimate in rows)
    assert (metrics["mean_absolute_error"], metrics["baseline_error"]) == pytest.approx(
        (mae, baseline_mae), abs=0.01
    )


def test_weakness_classifier_beats_majority_class_baseline(spark, medium_dir, tmp_path):
    rows, train_labels, metrics = run_model(
        spark, weakness_classifier, medium_dir, tmp_path
    )
    majority_class = min(
        set(train_labels), key=lambda label: (-train_labels.count(label), label)
    )
    accuracy = fmean(label == predicted for label, predicted in rows)
    baseline_accuracy = fmean(label == majority_class for label, _ in rows)
    assert accuracy >= baseline_accuracy + 0.3
    assert {predicted for _, predicted in rows} <= set(train_labels)
    assert (metrics["accuracy"], metrics["baseline_accuracy"]) == pytest.approx(
        (accuracy, baseline_accuracy)
    )


def marked(model, is_high):
    """Build an entry in which only the model's label depends on `is_high`."""
    if model is exploitation_model:
        return entry(
            "A",
            Threats=[
                {
                    "Type": 1,
                    "Description": {"Value": f"Exploited:{'Yes' if is_high else 'No'}"},
                }
            ],
        )
    if model is score_estimation:
        return entry("A", score=9.0 if is_high else 1.0)
    return entry("A", CWE={"ID": f"CWE-{is_high}", "Value": f"class {is_high}"})


@parametrize_models
def test_label_does_not_leak_into_prediction(spark, tmp_path, model):
    labeled_entries = [marked(model, True), marked(model, False)]
    documents = [
        make_bulletin(1, labeled_entries * 10),
        make_bulletin(2, [*labeled_entries, None], doc_key="2024-Jan"),
    ]
    high_row, low_row, unlabeled_row = sorted(
        model(spark, write_tables(tmp_path, bulletins=documents)).collect()
    )
    assert high_row[2] != low_row[2] and high_row[3] == low_row[3]
    assert unlabeled_row[2] is None and unlabeled_row[3] is not None


@parametrize_models
def test_held_out_labels_are_excluded_from_training(spark, tmp_path, model):
    documents = [
        make_bulletin(1, [marked(model, False)]),
        make_bulletin(2, [marked(model, True)] * 9, doc_key="2024-Jan"),
    ]
    predictions = {
        row[3]
        for row in model(spark, write_tables(tmp_path, bulletins=documents)).collect()
    }
    assert predictions == {
        {
            exploitation_model: 0.0,
            score_estimation: 1.0,
            weakness_classifier: "CWE-False",
        }[model]
    }


@parametrize_models
def test_prediction_falls_back_to_default_without_training_labels(
    spark, tmp_path, model
):
    documents = [
        make_bulletin(1, [None]),
        make_bulletin(2, [marked(model, True)], doc_key="2024-Jan"),
    ]
    (row,) = model(spark, write_tables(tmp_path, bulletins=documents)).collect()
    assert (
        row[3]
        == {exploitation_model: 0.5, score_estimation: 5.0, weakness_classifier: None}[
            model
        ]
    )


def test_clustering_reduces_variance_and_writes_centroids(spark, medium_dir, tmp_path):
    sql = """
        SELECT DISTINCT a.feed_id, product_id, e.CWE.ID, a.cve FROM affected a JOIN entries USING (doc_id, entry_index)
        WHERE a.is_current AND e.CWE.ID IS NOT NULL
    """
    findings = query_shared_relations(medium_dir, sql)
    product_counts = Counter(row[:2] for row in findings)
    product_cwe_counts = Counter(row[:3] for row in findings)
    cwe_ids = sorted({row[2] for row in findings})
    rows = product_risk_clusters(spark, medium_dir, str(tmp_path)).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, count) for key, count in product_counts.items() if count >= 5
    )

    profiles = numpy.array(
        [
            [product_cwe_counts[*row[:2], cwe_id] / row.findings for cwe_id in cwe_ids]
            for row in rows
        ]
    )
    assignments = numpy.array([row.cluster_id for row in rows])
    assert set(assignments) == {0, 1, 2, 3}
    centroids = numpy.array(
        [profiles[assignments == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.95
    assert ((profiles - centroids[assignments]) ** 2).sum() <= 0.85 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    for cluster_row in spark.read.parquet(f"{tmp_path}/clusters").collect():
        assert cluster_row.products == (assignments == cluster_row.cluster_id).sum()
        assert cluster_row.share == pytest.approx(
            centroids[cluster_row.cluster_id, cwe_ids.index(cluster_row.cwe_id)]
        )


def test_topic_model_recovers_synthetic_themes_per_month(spark, tmp_path):
    rng = Random(1)

    def make_themed_entry(theme):
        words = [f"theme{theme}word{i}" for i in rng.sample(range(10), 7)]
        return {
            "Notes": [
                {"Value": f"<p>The flaw concerns {' '.join(words)}</p>"},
                None,
                {"Value": ""},
            ]
        }

    themes_by_month = {"2022-Jan": range(4), "2022-Feb": range(4, 8)}
    documents = [
        make_bulletin(
            doc_id,
            [make_themed_entry(theme) for theme in themes for _ in range(30)],
            doc_key=key,
        )
        for doc_id, (key, themes) in enumerate(themes_by_month.items())
    ]
    rows = note_topics(
        spark, write_tables(tmp_path, bulletins=documents), topics=16
    ).collect()
    for key, themes in themes_by_month.items():
        month_rows = [row for row in rows if row.doc_key == key]
        assert (
            sum(row.notes for row in month_rows),
            sum(row.share for row in month_rows),
        ) == (120, pytest.approx(1))
        assert (
            sum(
                row.share
                for row in month_rows
                if int(row.top_terms[len("theme")]) in themes
            )
            > 0.7
        )
    assert all(
        term.startswith("theme") for row in rows for term in row.top_terms.split(", ")
    )


def test_notes_without_informative_terms_get_null_topic(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        bulletins=[make_bulletin(1, [{"Notes": [{"Value": "the same words"}] * 3}])],
    )
    assert to_multiset(note_topics(spark, data_dir)) == {
        ("2022-Apr", None, None, 3, 1.0): 1
    }


def test_topic_model_recovers_few_high_frequency_themes(spark, tmp_path):
    notes = [
        {"Value": " ".join(f"theme{i % 3}word{word}" for word in range(8))}
        for i in range(600)
    ]
    rows = note_topics(
        spark, write_tables(tmp_path, bulletins=[make_bulletin(1, [{"Notes": notes}])])
    ).collect()
    actual = sorted(
        (sorted({term[:6] for term in row.top_terms.split(", ")}), row.notes)
        for row in rows
    )
    assert actual == [([f"theme{theme}"], 200) for theme in range(3)]


def predict_with_long_tail_classes(spark, tmp_path, model, entries, samples_per_class):
    documents = [
        make_bulletin(1, entries * samples_per_class),
        make_bulletin(2, entries, doc_key="2024-Jan"),
    ]
    return [
        row[2:]
        for row in model(spark, write_tables(tmp_path, bulletins=documents)).collect()
    ]


def test_weakness_classifier_uses_tokens_of_rare_classes(spark, tmp_path):
    entries = [
        {"Title": {"Value": f"flaw kind{i}"}, "CWE": {"ID": f"CWE-{i}"}}
        for i in range(250)
    ]
    assert all(
        label == predicted
        for label, predicted in predict_with_long_tail_classes(
            spark, tmp_path, weakness_classifier, entries, 20
        )
    )


def test_score_estimation_uses_rare_cwes_as_features(spark, tmp_path):
    entries = [entry("A", score=i / 12, CWE={"ID": f"CWE-{i}"}) for i in range(120)]
    rows = predict_with_long_tail_classes(
        spark, tmp_path, score_estimation, entries, 40
    )
    assert fmean(abs(label - estimate) for label, estimate in rows) < 1


def test_clustering_handles_high_cardinality_cwe_ids(spark, tmp_path):
    entries = [
        entry(f"CVE-{i}", [str(i % 8)], CWE={"ID": f"dirty {i}"}) for i in range(10_400)
    ]
    clusters_df = product_risk_clusters(
        spark, write_tables(tmp_path, bulletins=[make_bulletin(1, entries)])
    )
    assert to_multiset(clusters_df, "findings") == {(1300,): 8}

"""Tests for the Naive Bayes classifier against a reference implementation of the textbook formula."""

from collections import Counter, defaultdict
from math import log
from random import Random

import pytest

from patchloom.models.naive_bayes import (
    SMOOTHING,
    fit_naive_bayes,
    predict_naive_bayes,
    join_token_weights,
)
from patchloom.models.training import BIAS_TOKEN


def predict_reference_label(train_rows, tokens):
    counts_by_label = defaultdict(Counter)
    vocabulary = {token for _, _, row_tokens in train_rows for token in row_tokens}
    for _, label, row_tokens in train_rows:
        counts_by_label[label].update(row_tokens)

    def score(token_counts):
        total = token_counts.total() + SMOOTHING * len(vocabulary)
        return log(token_counts[BIAS_TOKEN]) + sum(
            log((token_counts[token] + SMOOTHING) / total)
            for token in vocabulary & {*tokens}
        )

    return min(
        counts_by_label,
        key=lambda label: (-round(score(counts_by_label[label]), 9), label),
    )


@pytest.mark.parametrize("classes", [3, 400])
def test_predictions_match_reference_and_join_yields_one_row_per_token(
    spark, tmp_path, classes
):
    rng = Random(classes)
    words = [f"w{i}" for i in range(30)]
    train_rows = [
        (row_id, f"c{row_id % classes}", [*rng.sample(words, 12), BIAS_TOKEN])
        for row_id in range(1000)
    ]
    test_rows = [
        (row_id, None, [*rng.sample(words, row_id % 20), "novel", BIAS_TOKEN])
        for row_id in range(60)
    ]
    schema = "id int, label string, tokens array<string>"
    train_df, test_df = (
        spark.createDataFrame(rows, schema) for rows in (train_rows, test_rows)
    )
    model = fit_naive_bayes(train_df, str(tmp_path))
    expected = {
        row_id: predict_reference_label(train_rows, tokens)
        for row_id, _, tokens in test_rows
    }
    assert dict(predict_naive_bayes(model, test_df, ["id"]).collect()) == expected
    assert join_token_weights(model, test_df, ["id"]).count() == sum(
        row_id % 20 for row_id in range(60)
    )

"""Test the quality and language classifiers on unseen synthetic documents."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from patchloom.llm import languages, quality
from patchloom.llm.languages import (
    LanguageModel,
    codewords,
    decode,
    fit_language_model,
    identify_languages,
)
from patchloom.llm.quality import (
    SIMILARITY_EXPONENT,
    QualityModel,
    fit_quality_model,
    score_quality,
    predict_knn_scores,
)
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_words,
    make_materialized_df,
    text,
)

LABELS_SCHEMA = "doc_id long, label int"
DOCS_WITH_LANG_SCHEMA = "doc_id long, text string, lang string"


def test_knn_score_is_weighted_mean_of_neighbours_including_ties():
    rng = np.random.default_rng(6)
    points = rng.normal(size=(120, 5))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    model = QualityModel(
        np.eye(5),
        np.repeat(points[:100], 2, axis=0),
        rng.integers(2, size=200).astype(float),
    )
    for point, score in zip(
        points[100:], predict_knn_scores(points[100:], model, neighbours=7)
    ):
        nearest = np.argsort(-model.neighbours @ point)[:8]
        weights = (model.neighbours[nearest] @ point) ** SIMILARITY_EXPONENT
        assert score == pytest.approx(
            np.average(model.labels[nearest], weights=weights)
        )


def test_scores_quality_of_unlabelled_documents(spark):
    # Deliberately low-quality styles: all caps, navigation menus and a repeated phrase.
    low_quality_styles = [
        lambda words: "!! ".join(words).upper(),
        " | ".join,
        lambda words: " ".join(words[:6] * 20),
    ]
    styles = [*low_quality_styles, *[" ".join] * 4]
    rows = [
        (doc_id, styles[doc_id % 7](generate_words(doc_id, 30 + doc_id % 90)))
        for doc_id in range(700)
    ]
    labels = [(doc_id, int(doc_id % 7 > 2)) for doc_id in range(500)] + [
        (3, 1),
        (3, 0),
        (None, 1),
        (4, None),
        (-1, 0),
    ]
    docs = make_materialized_df(spark, rows + make_edge_case_rows())
    model = fit_quality_model(
        docs, make_materialized_df(spark, labels, LABELS_SCHEMA), max_examples=300
    )
    scored_rows = score_quality(docs, model).drop("text").collect()
    assert len(model.labels) == 300 and all(0 <= row.score <= 1 for row in scored_rows)
    assert all(
        row.predicted == (row.doc_id % 7 > 2)
        for row in scored_rows
        if row.doc_id in range(500, 700)
    )

    scores = {row.doc_id: row.score for row in scored_rows}
    for doc_id, doc_text in rows[500::9]:
        latent = (
            next(
                quality._iter_term_vectors(
                    pa.array([doc_text]), quality._build_char_shape_table()
                )
            )[0]
            @ model.projection
        )
        cosines = [
            (example @ latent / np.linalg.norm(latent), label)
            for example, label in zip(*model[1:])
        ]
        similarities, neighbour_labels = np.array(sorted(cosines)[-15:]).T
        assert scores[doc_id] == pytest.approx(
            np.average(neighbour_labels, weights=similarities**SIMILARITY_EXPONENT),
            abs=1e-4,
        )


def test_quality_score_is_neutral_without_training_examples(spark):
    docs = make_materialized_df(spark, make_edge_case_rows())
    model = fit_quality_model(docs, make_materialized_df(spark, [], LABELS_SCHEMA))
    assert score_quality(docs, model).select(
        "score", "predicted"
    ).distinct().collect() == [(0.5, 1)]


@pytest.mark.parametrize("count", [4, 7, 40])
def test_decode_corrects_single_bit_error(count):
    codebook = codewords(count)
    model = LanguageModel(
        [str(i) for i in range(count)],
        codebook,
        np.empty(0),
        np.ones_like(codebook) / codebook.shape[1],
    )
    assert (
        min(
            np.count_nonzero(left != right) for left, right in combinations(codebook, 2)
        )
        >= 4
    )
    for i, codeword in enumerate(codebook):
        assert (
            decode(
                3 * codeword * np.where(np.arange(len(codeword)) == i, -1, 1), model
            ).argmax()
            == i
        )


def test_decode_downweights_unreliable_bits():
    codebook = np.array([[1.0, 1.0], [-1.0, -1.0]])
    margins = np.array([1.0, -2.0])
    uniform_model, weighted_model = (
        LanguageModel(["a", "b"], codebook, np.empty(0), np.array([w, w]))
        for w in ([0.5, 0.5], [0.9, 0.1])
    )
    assert (
        decode(margins, uniform_model).argmax(),
        decode(margins, weighted_model).argmax(),
    ) == (1, 0)


def test_overfitted_bits_have_low_reliability(spark):
    # The first two languages are identical, so a classifier can only separate their examples by overfitting.
    doc_specs = (
        [("a", "abcdefgh")] * 160 + [("b", "abcdefgh")] * 40 + [("c", "stuvwxyz")] * 100
    )
    rows = [
        (doc_id, text(doc_id, 8, letters=letters), lang)
        for doc_id, (lang, letters) in enumerate(doc_specs)
    ]
    model = fit_language_model(make_materialized_df(spark, rows, DOCS_WITH_LANG_SCHEMA))
    differing_bits = model.codewords[0] != model.codewords[1]
    assert (
        model.reliability[1][differing_bits].max()
        < model.reliability[1][~differing_bits].min() / 4
    )


def test_identifies_languages_of_unseen_documents(spark):
    alphabets = {
        f"l{start}": "abcdefghijklmnopqrstuvwxyzαβγδεζ"[3 * start :][:8]
        for start in range(9)
    }
    doc_langs = ["l0"] * 600 + list(alphabets) * 20
    rows = [
        (doc_id, text(doc_id, 40, letters=alphabets[lang]), lang)
        for doc_id, lang in enumerate(doc_langs)
    ]
    rows += [(-1, "no label", None), (-2, None, "mute"), (-3, "123", "mute")]
    model = fit_language_model(
        make_materialized_df(spark, rows, DOCS_WITH_LANG_SCHEMA), max_examples=180
    )
    assert model.languages == list(alphabets)

    unseen_rows = [
        (1, text(lang, 8, letters=letters).upper(), lang)
        for lang, letters in alphabets.items()
    ]
    unseen_rows += [(2, doc_text, "und") for doc_text in (None, "", "12 + 3 🙂")] + [
        (3, "漢字 漢字", None)
    ]
    for row in identify_languages(
        make_materialized_df(spark, unseen_rows, DOCS_WITH_LANG_SCHEMA), model
    ).collect():
        assert row.lang in (row.lang_pred, None) and 0 <= row.score <= 1
        assert row.ambiguous == (row.doc_id > 1)
        if row.doc_id == 1:
            margins = sum(
                feature["value"] * model.weights[feature["slot"]]
                for feature in languages._extract_features(row.text)
            )
            losses = [
                sum(
                    weight * np.log1p(np.exp(-bit * margin))
                    for weight, bit, margin in zip(weights, codeword, margins)
                )
                for weights, codeword in zip(model.reliability, model.codewords)
            ]
            assert [row.lang_pred, row.runner_up] == [
                model.languages[i] for i in np.argsort(losses)[:2]
            ]


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0)), ([(1, "some words", "en")], ("en", 1.0))]
)
def test_handles_fewer_than_two_languages(spark, rows, expected):
    model = fit_language_model(make_materialized_df(spark, rows, DOCS_WITH_LANG_SCHEMA))
    assert (
        identify_languages(make_materialized_df(spark, [(1, "text")]), model)
        .select("lang_pred", "score")
        .first()
        == expected
    )

"""Tests for the corpus queries and pipeline, run on the sample tables."""

import zlib
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from patchloom.llm import queries
from patchloom.llm.documents import load_table
from patchloom.llm.equivalent_sql import get_corpus_sql
from patchloom.sources.scratch import materialize
from tests.builders import to_multiset
from tests.llm.corpora import (
    make_edge_case_rows,
    make_materialized_df,
    add_conflicting_columns,
    split_words,
)


def join_with_input_table(result_df, data_dir, table_name):
    return result_df.toPandas().merge(
        pd.read_parquet(f"{data_dir}/{table_name}.parquet"), on="doc_id"
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.archive_pages,
        queries.repeated_passages,
        queries.near_duplicate_groups,
        queries.nearest_embeddings,
        queries.top_collocations,
    ],
)
def test_query_matches_equivalent_sql(spark, medium_dir, query):
    connection = duckdb.connect()
    for table_name in ("documents", "pages", "embeddings"):
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{medium_dir}/{table_name}.parquet'"
        )
    expected = connection.execute(get_corpus_sql(query))
    result_df = query(spark, medium_dir)
    assert result_df.columns == [column[0] for column in expected.description]
    assert to_multiset(result_df) == Counter(expected.fetchall())


def test_approximate_neighbours_have_high_recall(spark, large_dir):
    vectors = (
        pd.read_parquet(f"{large_dir}/embeddings.parquet").set_index("vec_id").embedding
    )
    points = np.stack(vectors).astype(float)
    neighbours = queries.approximate_neighbours(spark, large_dir).toPandas()
    assert sorted(neighbours.query_id) == sorted(
        vectors.index[vectors.index % 100 == 0].repeat(10)
    )
    true_positives = 0
    for query_id, hits in neighbours.sort_values("rank").groupby("query_id"):
        distances = pd.Series(
            np.linalg.norm(points - vectors[query_id], axis=1), vectors.index
        ).drop(query_id)
        assert hits.score.tolist() == pytest.approx(
            sorted(distances[hits.vec_id]), rel=1e-14
        )
        true_positives += hits.vec_id.isin(distances.nsmallest(10).index).sum()
    assert true_positives >= 0.9 * len(neighbours)


def test_packed_piece_checksums_match_reference_tokenizer(spark, small_dir):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path("byte_bpe_50k.json"))
    pieces = join_with_input_table(
        queries.packed_pieces(spark, small_dir), small_dir, "documents"
    )
    for piece in pieces.itertuples():
        ids = np.array(
            [*tokenizer.encode(piece.text, add_special_tokens=False).ids, 0], "<u4"
        )
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(ids),
            zlib.crc32(ids[piece.start :][: piece.length]),
        )
    assert pieces.length.sum() > 0.98 * 1024 * pieces.sequence_id.nunique()


def test_token_counts_match_sentencepiece(spark, medium_dir):
    processor = SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path("piece_bpe_32k.model")
    )
    for row in join_with_input_table(
        queries.document_tokens(spark, medium_dir), medium_dir, "documents"
    ).itertuples():
        count = len(processor.encode(row.text))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (
            len(row.text.encode()),
            count,
            count > 4096,
        )


def test_quality_classifier_accuracy_on_held_out_set(spark, medium_dir):
    held_out = join_with_input_table(
        queries.document_quality(spark, medium_dir), medium_dir, "labels"
    ).query("held_out")
    assert all(zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in held_out.doc_id)
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9


def test_language_classifier_accuracy_on_held_out_set(spark, medium_dir):
    held_out = join_with_input_table(
        queries.document_languages(spark, medium_dir), medium_dir, "documents"
    ).query("held_out")
    assert all(zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in held_out.doc_id)
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.95


@pytest.mark.parametrize(
    "query, name, column, wrong, fold, folds",
    [
        (queries.document_quality, "labels", "quality", 0, 0, 5),
        (queries.document_languages, "documents", "lang", "xx", 2, 4),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, small_dir, tmp_path, query, name, column, wrong, fold, folds
):
    for table_name in ("documents", "labels"):
        rows = pd.read_parquet(f"{small_dir}/{table_name}.parquet")
        if table_name == name:
            rows.loc[
                [
                    zlib.crc32(str(doc_id).encode()) % folds == fold
                    for doc_id in rows.doc_id
                ],
                column,
            ] = wrong
        rows.to_parquet(tmp_path / f"{table_name}.parquet")
    assert to_multiset(query(spark, str(tmp_path))) == to_multiset(
        query(spark, small_dir)
    )


def test_detects_licences_without_false_positives(spark, medium_dir):
    family_by_marker = {
        "Apache": "Apache",
        "BY-NC": "CC-BY-NC",
        "GNU": "GPL",
        "MIT License": "MIT",
        "rights res": "proprietary",
    }
    for row in join_with_input_table(
        queries.document_licences(spark, medium_dir), medium_dir, "documents"
    ).itertuples():
        assert row.families == ",".join(
            family for marker, family in family_by_marker.items() if marker in row.text
        )


def test_detects_verbatim_benchmark_leaks(spark, medium_dir):
    benchmark_items = [
        " ".join(split_words(item))
        for item in pd.read_parquet(f"{medium_dir}/benchmark.parquet").text
    ]
    flagged = join_with_input_table(
        queries.benchmark_leaks(spark, medium_dir), medium_dir, "documents"
    )
    is_verbatim = flagged.text.map(
        lambda value: any(
            item in " ".join(split_words(value)) for item in benchmark_items
        )
    )
    assert is_verbatim.any() and (flagged.similarity[is_verbatim] == 1).all()
    assert flagged.contaminated[~is_verbatim].mean() < 0.02


def test_each_stage_removes_its_injected_defects(spark, medium_dir):
    samples = join_with_input_table(
        load_table(spark, medium_dir, "labels").where("quality = 1"),
        medium_dir,
        "documents",
    )
    word_pool = split_words(" ".join(samples.query("lang == 'en'").text))
    text_a, text_b, text_c, text_d, passage = (
        " ".join(word_pool[start::97][:250]) for start in range(5)
    )
    benchmark_item = pd.read_parquet(f"{medium_dir}/benchmark.parquet").text[2]
    texts = [
        text_a,
        f"{text_b} {passage}",
        "!! ".join(text_d.upper().split()),
        text_a,
        f"{text_a} end",
        f"{text_c}\n{passage}",
    ]
    docs_df = make_materialized_df(
        spark, list(enumerate([*texts, f"{text_d} {benchmark_item}"]))
    ).selectExpr("*", "0L AS n_chars", "7 AS score")

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, medium_dir))
        stage_outputs.append({row.doc_id: row for row in docs_df.collect()})
    assert [sorted(rows) for rows in stage_outputs] == [
        [0, 1, 3, 4, 5, 6],
        [0, 1, 5, 6],
        [0, 1, 5, 6],
        [0, 1, 5],
        [0, 1, 5],
    ]
    assert sorted(stage_outputs[3].values()) == [
        (doc_id, text, len(text), 7)
        for doc_id, text in ((0, text_a), (1, texts[1]), (5, text_c))
    ]


def test_stages_preserve_columns_with_conflicting_names(spark, small_dir):
    docs_df = add_conflicting_columns(load_table(spark, small_dir, "documents"))
    docs_df = docs_df.selectExpr(
        "*",
        "'a' AS predicted",
        "'b' AS n_words",
        "'c' AS contaminated",
        "'d' AS has_words",
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, small_dir))
        assert result_df.dtypes == docs_df.dtypes and result_df.first()[-4:] == tuple(
            "abcd"
        )


@pytest.mark.parametrize(
    "rows", [[], make_edge_case_rows()], ids=["no documents", "odd documents"]
)
def test_pipeline_runs_with_empty_labels_and_benchmark(spark, tmp_path, rows):
    make_materialized_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    make_materialized_df(spark, [], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    make_materialized_df(spark, [], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path)).where("start = 0")
    assert Counter(row.doc_id for row in packed_df.collect()) == Counter(
        doc_id for doc_id, _ in set(rows)
    )

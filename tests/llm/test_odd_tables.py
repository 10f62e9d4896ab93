"""Test that every document operator handles empty input and extra columns of any name or type."""

import pytest
from pyspark.sql.functions import lit

from patchloom.llm.decontamination import flag_contamination
from patchloom.llm.languages import fit_language_model, identify_languages
from patchloom.llm.licences import scan_licences
from patchloom.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from patchloom.llm.packing import assemble_sequences, pack_documents
from patchloom.llm.quality import fit_quality_model, score_quality
from patchloom.llm.queries import resolve_tokenizer_path
from patchloom.llm.substrings import remove_repeated_passages
from patchloom.llm.token_counts import count_tokens
from tests.llm.corpora import make_materialized_df, text, add_conflicting_columns

OPERATORS = [
    remove_repeated_passages,
    group_near_duplicates,
    drop_near_duplicates,
    flag_contamination,
    score_quality,
    identify_languages,
    scan_licences,
    count_tokens,
]


@pytest.fixture(scope="module")
def docs(spark):
    # The last row's text is deliberately invalid UTF-8.
    invalid_utf8_df = spark.range(4, 5).selectExpr(
        "id", "CAST(X'61FF2062C3' AS string)"
    )
    return make_materialized_df(
        spark, [(1, text(1, 30)), (2, text(2, 9000)), (None, None)]
    ).union(invalid_utf8_df)


@pytest.fixture(scope="module")
def arguments(spark, docs, licence_model):
    return {
        flag_contamination: [
            make_materialized_df(
                spark, [(1, text(1, 20))], "item_id long, text string"
            ).withColumn("key", lit(1))
        ],
        score_quality: [
            fit_quality_model(
                add_conflicting_columns(docs), docs.selectExpr("doc_id", "1 AS label")
            )
        ],
        identify_languages: [
            fit_language_model(
                add_conflicting_columns(docs).withColumn("lang", lit("xx"))
            )
        ],
        scan_licences: [licence_model],
        count_tokens: [resolve_tokenizer_path("piece_bpe_32k.model")],
        pack_documents: [resolve_tokenizer_path("byte_bpe_50k.json")],
    }


@pytest.mark.parametrize("operator", OPERATORS)
def test_extra_columns_pass_through_unless_overwritten_by_output_columns(
    docs, arguments, operator
):
    empty_result_df = operator(docs.limit(0), *arguments.get(operator, []))
    assert empty_result_df.isEmpty()

    wide_df = add_conflicting_columns(docs)
    added_columns_df = empty_result_df.drop(*docs.columns)
    result_df = operator(
        wide_df.withColumns({name: lit(b"") for name in added_columns_df.columns}),
        *arguments.get(operator, [])
    )
    assert sorted(result_df.dtypes) == sorted(wide_df.dtypes + added_columns_df.dtypes)
    passthrough_rows = [
        {name: row[name] for name in wide_df.drop("text").columns}
        for row in result_df.orderBy("doc_id").collect()
    ]
    assert passthrough_rows == [
        row.asDict() for row in wide_df.drop("text").orderBy("doc_id").collect()
    ]


def test_packing_ignores_extra_columns(docs, arguments):
    empty_result_df = pack_documents(docs.limit(0), *arguments[pack_documents])
    assert empty_result_df.isEmpty() and assemble_sequences(empty_result_df).isEmpty()
    packed_df = pack_documents(
        add_conflicting_columns(docs), *arguments[pack_documents]
    )
    assert {row.doc_id for row in packed_df.collect()} == {1, 2, 4, None}

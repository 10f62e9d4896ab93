"""Queries that run each operator on the tables in a data directory and select columns that are easy to audit."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    col,
    crc32,
    get,
    octet_length,
    regexp_replace,
    sha2,
    trim,
    zeroifnull,
)

from patchloom.llm.collocations import mine_collocations
from patchloom.llm.decontamination import flag_contamination
from patchloom.llm.documents import load_table
from patchloom.llm.languages import fit_language_model, identify_languages
from patchloom.llm.licence_model import fit_licence_model
from patchloom.llm.licences import scan_licences
from patchloom.llm.minhash import MinHashMatcher
from patchloom.llm.near_duplicates import group_near_duplicates
from patchloom.llm.neighbours import (
    build_index,
    find_nearest_neighbours,
    filter_valid_vectors,
)
from patchloom.llm.packing import pack_documents
from patchloom.llm.quality import QualityModel, fit_quality_model, score_quality
from patchloom.llm.search import quantize, top_inner_products
from patchloom.llm.substrings import remove_repeated_passages
from patchloom.llm.token_counts import count_tokens
from patchloom.llm.warc import (
    index_records,
    read_archives,
    resolve_revisits,
    write_archives,
)
from patchloom.sources.scratch import create_scratch_folder

CONTEXT_TOKENS = 4096


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in ``fold``, based on the CRC-32 of its id as a string. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to deduplicated WARC archives, then read them back and return each page's index record."""
    archive_dir = output_dir or f"{create_scratch_folder(spark, 'warc')}/archives"
    captures_df = load_table(spark, data_dir, "pages").selectExpr(
        "page_id", "url", "CAST(html AS binary) AS payload"
    )
    write_archives(resolve_revisits(captures_df), archive_dir)
    index_df = index_records(read_archives(spark, archive_dir))
    return index_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents, and return word counts and a digest of each remaining text."""
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    cleaned_df = remove_repeated_passages(_load_texts(spark, data_dir), window=13)
    return cleaned_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences, and return each piece's position and a checksum of its token ids."""
    pieces_df = pack_documents(
        _load_texts(spark, data_dir),
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family, the supporting evidence, and all families found in its notices."""
    scanned_df = scan_licences(
        _load_texts(spark, data_dir), fit_licence_model(spark)
    ).withColumn("best", get("notices", 0))
    families = array_join(array_sort(array_distinct("notices.family")), ",").alias(
        "families"
    )
    return scanned_df.select(
        "doc_id",
        "license",
        "best.probability",
        "best.similarity",
        "best.paragraph",
        families,
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a copy of a benchmark item, and return the closest match for each."""
    flagged_df = flag_contamination(
        _load_texts(spark, data_dir), load_table(spark, data_dir, "benchmark")
    )
    best_match_df = flagged_df.withColumn("best", get("matches", 0)).select(
        "doc_id", "contaminated", "best.*"
    )
    return best_match_df.fillna({"similarity": 0.0})


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model for a data directory, excluding the labels of the 20% holdout set."""
    labels_df = (
        load_table(spark, data_dir, "labels")
        .filter(~_in_fold(0, 5))
        .selectExpr("doc_id", "quality AS label")
    )
    return fit_quality_model(_load_texts(spark, data_dir), labels_df)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    scored_df = score_quality(
        _load_texts(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 4,096-token context window."""
    counts_df = count_tokens(
        _load_texts(spark, data_dir),
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir),
    )
    n_bytes = zeroifnull(octet_length("text")).cast("long").alias("n_bytes")
    return counts_df.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it is in the 25% holdout set."""
    docs = load_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, 4)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using two-word shingles and a similarity threshold of 0.8."""
    grouped_df = group_near_duplicates(
        _load_texts(spark, data_dir), MinHashMatcher(shingle_words=2, threshold=0.8)
    )
    return grouped_df.select("doc_id", "n_shingles", "component_id", "kept")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by integer inner product for each embedding whose id is divisible by 50."""
    vectors_df = quantize(load_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors_df, vectors_df.filter("vec_id % 50 = 0"), k=5)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search a posting-list index for the 10 nearest neighbours of each embedding whose id is divisible by 100."""
    vectors_df = filter_valid_vectors(load_table(spark, data_dir, "embeddings"))
    return find_nearest_neighbours(
        build_index(vectors_df, k=10), vectors_df.filter("vec_id % 100 = 0"), k=10
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 most strongly associated bigrams and trigrams per language."""
    return mine_collocations(
        load_table(spark, data_dir, "documents"), top=2000, min_count=10, max_words=3
    )

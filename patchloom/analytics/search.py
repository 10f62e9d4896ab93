"""Queries over the free-text fields excluded from the report: titles, notes and acknowledgments."""

import math
import re
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    regexp_extract_all,
    year,
    zeroifnull,
)

from patchloom.functions.periods import month_start
from patchloom.functions.text import TEXT_FIELDS, normalized, concat_entry_text
from patchloom.plans.flat_tables import entries
from patchloom.sources.scratch import materialize
from patchloom.sources.tables import load_latest_copies

DEFAULT_TERMS = ("heap", "buffer", "network")

# Standard BM25 parameters: k1 controls term frequency saturation and b controls document length normalization.
BM25_K1 = 1.2
BM25_B = 0.75

_TOKEN_PATTERN = "[A-Za-z0-9]+"


def _count_terms(bulletins: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return each entry's token count (``tokens``) and term frequencies (``term_0``, ``term_1`` and so on)."""
    # Tokenize before lowercasing, because some non-ASCII letters lowercase to ASCII ones.
    tokens = regexp_extract_all(concat_entry_text(), lit(_TOKEN_PATTERN), 0)
    tokenized = entries(bulletins).select(
        "doc_id", "entry_index", col("CVE").alias("cve"), tokens.alias("words")
    )
    delimited = tokenized.selectExpr(
        "*",
        "size(words) AS tokens",
        "lower('<' || array_join(words, '><') || '>') AS text",
    )
    count_exprs = (
        f"(octet_length(text) - octet_length(replace(text, '<{term}>'))) DIV {len(term) + 2} AS term_{index}"
        for index, term in enumerate(terms)
    )
    return delimited.selectExpr("doc_id", "entry_index", "cve", "tokens", *count_exprs)


def search_entries(bulletins: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return the entries whose title or notes contain any of the terms, with their BM25 ``relevance``.

    The text is scanned once, and only a few corpus-level aggregates are shuffled.
    """
    if not terms or not all(re.fullmatch(_TOKEN_PATTERN, term) for term in terms):
        raise ValueError(
            f"search terms must be one or more runs of ASCII letters and digits, got {terms!r}"
        )
    terms = list(dict.fromkeys(term.lower() for term in terms))
    term_counts = materialize(_count_terms(bulletins, terms))
    term_freqs = [col(f"term_{index}") for index in range(len(terms))]
    num_docs, avg_doc_length, *doc_freqs = term_counts.agg(
        count("*"),
        avg("tokens"),
        *(count_if(term_freq > 0) for term_freq in term_freqs),
    ).first()
    length_norm = BM25_K1 * (
        1 - BM25_B + BM25_B * col("tokens") / (avg_doc_length or 1.0)
    )

    def score_term(term_freq: Column, doc_freq: int) -> Column:
        idf = math.log(1 + (num_docs - doc_freq + 0.5) / (doc_freq + 0.5))
        return idf * (BM25_K1 + 1) * term_freq / (term_freq + length_norm)

    return term_counts.select(
        "doc_id",
        "entry_index",
        "cve",
        reduce(add, ((term_freq > 0).cast("int") for term_freq in term_freqs)).alias(
            "matched_terms"
        ),
        reduce(add, map(score_term, term_freqs, doc_freqs)).alias("relevance"),
    ).filter("matched_terms > 0")


def note_search(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = DEFAULT_TERMS
) -> DataFrame:
    """Search the titles and notes of current vulnerabilities for keywords, and score the matches by relevance."""
    return search_entries(
        load_latest_copies(spark, data_dir, ("CVE", *TEXT_FIELDS)), terms
    )


def rank_researchers(bulletins: DataFrame) -> DataFrame:
    """Count distinct CVEs and feeds per year and credited researcher, and rank by CVE count.

    Ties share the same ``place``. Ranks are computed from a histogram of the counts to avoid sorting all of a
    year's researchers in a single task.
    """
    credits = (
        entries(bulletins.withColumn("credit_year", year(month_start("doc_key"))))
        .withColumn("researcher", explode("Acknowledgments.Name"))
        .withColumn("researcher", normalized("researcher"))
        .filter(
            "credit_year IS NOT NULL AND CVE IS NOT NULL AND researcher NOT IN ('', 'anonymous')"
        )
        .groupBy("credit_year", "researcher")
        .agg(
            count_distinct("CVE").alias("cves"),
            count_distinct("feed_id").alias("feeds"),
        )
        .transform(materialize)
    )
    rank_window = (
        Window.partitionBy("credit_year")
        .orderBy(desc("cves"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = (zeroifnull(F.sum("count").over(rank_window)) + 1).cast("int").alias("place")
    rank_lookup = (
        credits.groupBy("credit_year", "cves")
        .count()
        .select("credit_year", "cves", rank)
    )
    # Safe to broadcast: n credits in a year yield fewer than sqrt(2n) distinct counts, about 45,000 for a billion.
    ranked = credits.join(broadcast(rank_lookup), ["credit_year", "cves"])
    return ranked.select("credit_year", "researcher", "cves", "feeds", "place")


def researcher_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a yearly ranking of the researchers credited in acknowledgments, which the report excludes."""
    return rank_researchers(
        load_latest_copies(spark, data_dir, ("CVE", "Acknowledgments"))
    )

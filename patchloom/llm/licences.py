"""Detect licence notices in documents with a trained paragraph classifier and validate them against templates.

Each licence family has two kinds of template, both sensitive to word order: its *names* next to wording that grants
a licence, and *passages* from its published text. The scan uses built-in DataFrame functions only.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    exists,
    exp,
    explode,
    expr,
    format_string,
    greatest,
    lit,
    posexplode,
    sort_array,
    split,
)

from patchloom.llm.documents import join_results, row_key, sanitized_text
from patchloom.llm.licence_model import (
    END,
    FAMILIES,
    START,
    LicenceModel,
    create_literal_df,
    log_softmax_at,
    ngrams,
    words,
)
from patchloom.llm.licence_texts import NAMES, OPTIONAL_WORDS, PASSAGES, UNKNOWN
from patchloom.operators.nested import with_column_evaluated_once
from patchloom.sources.scratch import materialize

_MARGIN = r"[\h#*/;>-]*+"
# A newline ends a paragraph after sentence-ending punctuation or a blank line, and before a tag such as "Author:".
# Otherwise it is treated as a line wrap if the next line, ignoring comment markers, starts in lower case, or starts
# with any word and follows a line of at least 50 characters.
PARAGRAPH_BREAK = (
    rf"\n(?:(?<=[.!?\n]\r?\n)|(?={_MARGIN}\p{{Lu}}[\p{{L}}-]*+:\h)"
    rf"|(?!{_MARGIN}\p{{Ll}})(?:(?<![^\n]{{50}}\n)|(?!{_MARGIN}[\p{{L}}\p{{N}}(])))"
)
# Weight of a grant by name, in matched passage words. High enough to outweigh a boilerplate "All rights reserved".
_NAME_EVIDENCE = 8
_GRANT_PREFIX_PATTERN = (
    r" (?:under|licens(?:e|es|ed|ing)|(?:covered|governed) by|subject to)(?: \S+){0,7}"
)
_TITLE_SUFFIX_PATTERN = (
    rf"(?: (?:{'|'.join(OPTIONAL_WORDS)}))+(?: \S+)? (?:{END}|copyright) "
)


def _tokenize(text: str) -> list[str]:
    return [word for word in re.findall("cc0|[a-z]+", text.lower()) if word != "the"]


def _tokenize_family_names(family: str) -> list[list[str]]:
    return [
        [word for word in _tokenize(name) if word not in OPTIONAL_WORDS]
        for name in NAMES[family]
    ]


def _passages(family: str) -> list[list[str]]:
    return list(map(_tokenize, PASSAGES.get(family, ())))


def _get_required_keyword(template: list[str]) -> str:
    """Return the template's longest word, which a paragraph must contain in order to match."""
    return max(template, key=len)


def _build_templates(spark: SparkSession) -> DataFrame:
    """Build one row per ``label`` with a ``grant`` regex for its names and its ``passages`` as word trigrams."""

    def build_template_row(family: str) -> dict:
        name_pattern = f" (?:{'|'.join(map(' '.join, _tokenize_family_names(family)))})"
        grant_pattern = f"{_GRANT_PREFIX_PATTERN}{name_pattern} |{name_pattern}(?: clause)? licensed | {START}(?: \\S+ clause)?{name_pattern}{_TITLE_SUFFIX_PATTERN}"
        passages = [
            {
                "word": f" {_get_required_keyword(tokens)} ",
                "runs": [
                    f" {' '.join(trigram)} "
                    for trigram in zip(tokens, tokens[1:], tokens[2:])
                ],
            }
            for tokens in _passages(family)
        ]
        return {
            "label": FAMILIES.index(family),
            "grant": grant_pattern,
            "passages": passages,
        }

    schema = "label: int, grant: string, passages: array<struct<word: string, runs: array<string>>>"
    return create_literal_df(spark, list(map(build_template_row, FAMILIES)), schema)


def _extract_candidate_paragraphs(docs: DataFrame, separator: str) -> DataFrame:
    """Return the ``words`` of each paragraph that contains a template keyword.

    Other paragraphs cannot match any template, so they are filtered out before the shuffle.
    """
    keywords = {
        _get_required_keyword(template)
        for family in FAMILIES
        for template in _tokenize_family_names(family) + _passages(family)
    }
    paragraphs = docs.select(
        row_key().alias("key"), sanitized_text().alias("text")
    ).select("key", posexplode(split("text", separator)).alias("paragraph", "text"))
    tokenized = with_column_evaluated_once(paragraphs, "words", words("text")).drop(
        "text"
    )
    return materialize(
        tokenized.filter(
            exists("words", lambda word: word.isin(sorted(keywords)))
        ).distinct()
    )


def _classify_paragraphs(paragraphs: DataFrame, model: LicenceModel) -> DataFrame:
    """Predict the most likely ``label`` and its ``probability`` for each paragraph.

    Weights are decimals, so the sums do not depend on aggregation order.
    """
    logit_names = [f"logit_{label}" for label in range(len(FAMILIES))]
    logit_aggs = [
        (F.sum(col("weights")[i]) + model.intercepts[i]).alias(name)
        for i, name in enumerate(logit_names)
    ]
    logits = [col(name) for name in logit_names]
    label = array_position(array(*logits), greatest(*logits)).cast("int") - 1
    probability = exp(log_softmax_at(logits, greatest(*logits)))
    return (
        paragraphs.select("key", "paragraph", explode(ngrams("words")).alias("ngram"))
        .join(broadcast(model.weights), "ngram")
        .groupBy("key", "paragraph")
        .agg(*logit_aggs)
        .select(
            "key", "paragraph", label.alias("label"), probability.alias("probability")
        )
    )


def _best_match(min_similarity: float) -> Column:
    """Return the ``words`` count and ``similarity`` of the longest template match in ``text``, or null if none."""
    next_position = "locate(run, text, seen.at + 1)"
    merge_fn = f"(seen, run) -> if({next_position} > 0, struct({next_position} AS at, seen.found + 1 AS found), seen)"
    finish_fn = "seen -> struct(seen.found + 2 AS words, seen.found / size(own.runs) AS similarity)"
    passage_score = (
        f"aggregate(own.runs, struct(0 AS at, 0 AS found), {merge_fn}, {finish_fn})"
    )
    passage_scores = f"transform(filter(passages, own -> contains(text, own.word)), own -> {passage_score})"
    name_score = (
        f"struct({_NAME_EVIDENCE} AS words, double(text RLIKE `grant`) AS similarity)"
    )
    return expr(
        f"array_max(filter(array_append({passage_scores}, {name_score}), own -> own.similarity >= {min_similarity}))"
    )


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.7,
    separator: str = PARAGRAPH_BREAK,
) -> DataFrame:
    """Add the validated ``notices`` and a ``license`` column: the family with the most total evidence, or ``unknown``.

    Text is split into paragraphs on the ``separator`` regex, which by default splits on newlines but keeps wrapped
    lines together. A notice is a ``paragraph`` (identified by index) that the classifier assigns to a ``family`` with
    a ``probability`` of at least ``min_probability`` and that matches one of that family's templates. ``similarity``
    is 1 for a grant by name. For a passage, it is the fraction of the passage's trigrams found in order in the
    paragraph, and must be at least ``min_similarity``. ``evidence`` is the probability times the number of matched
    words. A grant of a named licence outside the listed families is an ``unknown`` notice, scored like any other.

    Ties between families are broken by name, ascending. Notices are sorted by family rank, then by descending
    evidence, then by paragraph. Null or empty text yields ``unknown``, and long text is never truncated. IDs may be
    null or duplicated, and duplicate rows get identical results. Empty input returns no rows.
    """
    paragraphs = _extract_candidate_paragraphs(docs, separator)
    predictions = _classify_paragraphs(paragraphs, model).filter(
        col("probability") >= min_probability
    )
    candidates = predictions.join(paragraphs, ["key", "paragraph"]).join(
        broadcast(_build_templates(docs.sparkSession)), "label"
    )
    candidates = with_column_evaluated_once(
        candidates, "text", format_string(" %s ", array_join("words", " "))
    ).drop("words")
    sortable_notice = expr(
        "struct(-evidence, paragraph, struct(family, paragraph, probability, similarity, evidence) notice)"
    )
    negated_total_evidence = (
        "aggregate(own, 0D, (sum, notice) -> sum - notice.evidence)"
    )
    notices = (
        with_column_evaluated_once(candidates, "best", _best_match(min_similarity))
        .filter("best IS NOT NULL")
        .select(
            "key",
            "paragraph",
            "probability",
            "best.*",
            lit(FAMILIES)[col("label")].alias("family"),
        )
        .withColumn("evidence", col("probability") * col("words"))
        .groupBy("key", "family")
        .agg(sort_array(collect_list(sortable_notice))["notice"].alias("own"))
        .groupBy("key")
        .agg(
            expr(
                f"flatten(sort_array(collect_list(struct({negated_total_evidence}, family, own))).own) AS notices"
            )
        )
    )
    top_family = coalesce(col("notices")[0]["family"], lit(UNKNOWN))
    return join_results(docs, row_key(), notices).withColumns(
        {"license": top_family, "notices": coalesce("notices", array())}
    )

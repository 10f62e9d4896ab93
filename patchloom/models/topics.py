"""Topic modelling of vulnerability notes with TF-IDF and k-means."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    log,
    split,
    unwrap_udt,
    zeroifnull,
)

from patchloom.functions.text import distinct_words
from patchloom.models.training import NUM_HASH_FEATURES, assign_kmeans_clusters
from patchloom.operators.nested import with_column_evaluated_once
from patchloom.operators.ranking import top_n_per_group
from patchloom.plans.flat_tables import entries
from patchloom.sources.scratch import materialize, materialize_with_count
from patchloom.sources.tables import load_latest_copies

DEFAULT_NUM_TOPICS = 12
NUM_TOP_TERMS = 8


def tokenize_notes(bulletins: DataFrame) -> DataFrame:
    """Return one row per note with at least one word: its month and its ``words``, with English stop words removed."""
    texts = entries(bulletins).select("doc_key", explode("Notes.Value").alias("text"))
    stop_words = split(
        lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    tokenized = with_column_evaluated_once(
        texts, "words", distinct_words(col("text"))
    ).filter("size(words) > 0")
    return tokenized.select("doc_key", array_except("words", stop_words).alias("words"))


def _assign_topics(notes: DataFrame, topics: int) -> DataFrame:
    """Add ``topic_id``, the k-means cluster of each note's normalized TF-IDF vector, or null for a zero vector."""
    null_topic = lit(None).cast("int")
    if notes.isEmpty():
        return notes.withColumn("topic_id", null_topic)
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="present",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        IDF(inputCol="present", outputCol="weights"),
        Normalizer(inputCol="weights", outputCol="features"),
    ]
    features_df = Pipeline(stages=stages).fit(notes).transform(notes)
    is_nonzero = zeroifnull(array_max(unwrap_udt("weights")["values"])) > 0
    clustered = assign_kmeans_clusters(
        features_df.filter(is_nonzero), topics, "topic_id", steps=15
    )
    return clustered.select(*notes.columns, "topic_id").union(
        features_df.filter(~is_nonzero).select(*notes.columns, null_topic)
    )


def _get_top_terms(notes: DataFrame, num_notes: int) -> DataFrame:
    """Return each topic's ``top_terms``, ranked by frequency within the topic times IDF across all notes."""
    word_counts = (
        notes.selectExpr("topic_id", "explode(words) AS word")
        .groupBy("topic_id", "word")
        .count()
    )
    idf = log(num_notes / F.sum("count").over(Window.partitionBy("word")))
    weighted = word_counts.withColumn("weight", col("count") * idf).filter("weight > 0")
    terms = top_n_per_group(
        weighted, ["topic_id"], [desc("weight"), "word"], NUM_TOP_TERMS, "place"
    ).groupBy("topic_id")
    return terms.agg(
        expr(
            "array_join(array_sort(collect_list(struct(place, word))).word, ', ') AS top_terms"
        )
    )


def monthly_topics(bulletins: DataFrame, topics: int = DEFAULT_NUM_TOPICS) -> DataFrame:
    """Cluster all notes into at most ``topics`` topics and return one row per observed (month, topic) pair.

    ``top_terms`` describes the topic, ``notes`` counts its notes in that month, and ``share`` is their fraction of
    the month's notes. Every word is used, counted once per note and weighted by inverse document frequency. Notes
    containing only stop words and words that occur in every note are counted under a null topic.
    """
    notes, num_notes = materialize_with_count(tokenize_notes(bulletins), count("*"))
    clustered = materialize(_assign_topics(notes, topics))
    monthly_counts = clustered.groupBy("doc_key", "topic_id").agg(
        count("*").alias("notes")
    )
    share = col("notes") / F.sum("notes").over(Window.partitionBy("doc_key"))
    with_terms = monthly_counts.join(
        _get_top_terms(clustered, num_notes), "topic_id", "left"
    )
    return with_terms.select(
        "doc_key", "topic_id", "top_terms", "notes", share.alias("share")
    )


def note_topics(
    spark: SparkSession, data_dir: str, topics: int = DEFAULT_NUM_TOPICS
) -> DataFrame:
    """Discover recurring topics in the notes of current vulnerabilities and track their monthly share."""
    return monthly_topics(load_latest_copies(spark, data_dir, ("Notes.Value",)), topics)

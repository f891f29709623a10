"""Campaign queries: TF-IDF vectors, near-duplicate detection, clustering and topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threatsift.jobs.campaigns import track_campaigns
from threatsift.operators import dataset, learning, messages, tfidf
from threatsift.operators.clustering import Corpus
from threatsift.plans.inputs import Inputs
from threatsift.sources import batches
from threatsift.sources.scratch import materialize


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 most frequent terms in dated stored messages, with counts and IDF."""
    inputs = Inputs(spark, data_dir)
    return tfidf.fit_vocabulary(
        tfidf.to_clean_text(inputs.dated()), inputs.table("stop_words")
    )


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights, one row per dated stored message and term."""
    inputs = Inputs(spark, data_dir)
    texts_df = tfidf.to_clean_text(inputs.dated())
    return tfidf.Vectorizer(texts_df, inputs.table("stop_words")).weight_rows(texts_df)


def similar_message_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all near-duplicate stored message pairs, collapsing duplicates to their first row."""
    return _load_corpus(spark, data_dir).similar_pairs()


def similar_message_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find most near-duplicate stored message pairs at a bounded cost per message."""
    return _load_corpus(spark, data_dir).likely_similar_pairs()


def cluster_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each dated stored message to a cluster, or -1 if it has no similar messages."""
    corpus = _load_corpus(spark, data_dir)
    return corpus.row_clusters(corpus.clusters())


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per cluster, including noise, and flag the largest cluster."""
    corpus = _load_corpus(spark, data_dir)
    return corpus.cluster_sizes(corpus.clusters())


def campaign_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each cluster as a campaign: reach, duration, first poster, threat and top terms."""
    inputs = Inputs(spark, data_dir)
    corpus = _load_corpus(spark, data_dir)
    return corpus.campaign_profiles(
        corpus.clusters(), inputs.dated(), inputs.base_scorer()
    )


def dense_message_clusters(
    spark: SparkSession, data_dir: str, min_points: int = 5
) -> DataFrame:
    """Cluster with a higher density threshold to keep only heavily repeated campaigns."""
    corpus = _load_corpus(spark, data_dir)
    return corpus.label_rows(corpus.dense_clusters(min_points))


def match_messages_to_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's keyword matches that belong to a campaign in the stored dataset."""
    inputs = Inputs(spark, data_dir)
    corpus = _load_corpus(spark, data_dir)
    matches_df = messages.get_latest_matches(
        inputs.fetches(), inputs.keywords(), "text"
    )
    return corpus.match(
        corpus.clusters(),
        matches_df.selectExpr(*messages.MESSAGE_KEY, "text AS message"),
    )


def track_campaigns_across_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored dataset before and after appending batches; report campaign changes."""
    inputs = Inputs(spark, data_dir)
    stored_df = inputs.dated()
    stop_words = inputs.table("stop_words")
    state_dir = inputs.output("state")
    track_campaigns(stored_df, stop_words, state_dir)
    files_df = batches.parse_files(inputs.table("batch_files", spread=True))
    records_df = dataset.dated(batches.to_records(files_df, keep_files=True))
    sort_cols = ["file_id", "record_no"]
    combined_df = dataset.append_records(
        stored_df, materialize(records_df.select(*sort_cols, "message")), sort_cols
    )
    return track_campaigns(combined_df, stop_words, state_dir)


def message_topics(
    spark: SparkSession, data_dir: str, topic_count: int = 8
) -> DataFrame:
    """Assign a topic to each stored message with vocabulary terms and score how well it fits."""
    return learning.cluster_topics(_load_corpus(spark, data_dir), topic_count)


def _load_corpus(spark: SparkSession, data_dir: str) -> Corpus:
    inputs = Inputs(spark, data_dir)
    return Corpus(inputs.dated(), inputs.table("stop_words"))

"""Sentiment queries: lexicon scoring, score explanations and model training on stored scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threatsift.jobs.classifier import run_classifier
from threatsift.operators import learning, scoring
from threatsift.operators.messages import FETCH_KEY
from threatsift.operators.scoring import SCORE_COLUMNS
from threatsift.plans.inputs import Inputs


def sentiment_token_valences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the context-adjusted valence of each lexicon token in each stored message."""
    inputs = Inputs(spark, data_dir)
    return (
        inputs.base_scorer()
        .explain(inputs.stored())
        .selectExpr("row_id", "inline(valences)")
    )


def message_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sentiment of each stored message using the base lexicon."""
    inputs = Inputs(spark, data_dir)
    return inputs.base_scorer()(inputs.stored()).select("row_id", *SCORE_COLUMNS)


def security_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sentiment of each fetch, with security terms overriding the base lexicon."""
    inputs = Inputs(spark, data_dir)
    texts_df = inputs.fetches().selectExpr(*FETCH_KEY, "text AS message")
    return inputs.security_scorer()(texts_df).drop("message")


def sentiment_with_phrase_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stored message with and without phrase rules."""
    inputs = Inputs(spark, data_dir)
    scorer = inputs.base_scorer()
    baseline_df = scorer(inputs.stored()).withColumnRenamed(
        "compound", "plain_compound"
    )
    return scorer(baseline_df, phrase_rules=True).select(
        "row_id", "plain_compound", "compound"
    )


def sentiment_with_idioms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stored message with and without idioms, applying phrase rules in both cases."""
    inputs = Inputs(spark, data_dir)
    baseline_df = inputs.base_scorer()(inputs.stored(), phrase_rules=True)
    lexicon_df = scoring.with_idioms(inputs.table("lexicon"), inputs.table("idioms"))
    explained_df = scoring.LexiconScorer(lexicon_df).explain(
        baseline_df.withColumnRenamed("compound", "phrase_compound"), phrase_rules=True
    )
    return explained_df.select("row_id", "phrase_compound", "compound", "idiom_words")


def threat_level_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure threat level drift between stored collection scores and analysis scores."""
    inputs = Inputs(spark, data_dir)
    return scoring.compute_level_drift(inputs.stored(), inputs.base_scorer())


def threat_driver_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lexicon term's contribution to the scores to guide lexicon tuning."""
    inputs = Inputs(spark, data_dir)
    return scoring.compute_term_contributions(inputs.stored(), inputs.base_scorer())


def high_threat_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a high-threat classifier on earlier stored scores; rank messages without a lexicon."""
    inputs = Inputs(spark, data_dir)
    return run_classifier(inputs.stored(), inputs.output("model"))


def learn_term_valences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each frequent term's effect on the stored score to suggest lexicon additions."""
    inputs = Inputs(spark, data_dir)
    valences_df = learning.fit_term_valences(inputs.dated(), inputs.table("stop_words"))
    lexicon_df = (
        inputs.table("lexicon")
        .filter("kind IN ('base', 'security')")
        .select("token")
        .distinct()
    )
    return valences_df.join(
        lexicon_df, valences_df.term == lexicon_df.token, "left"
    ).selectExpr(
        "term",
        "training_rows",
        "token IS NOT NULL AS in_lexicon",
        "coefficient",
        "intercept",
    )

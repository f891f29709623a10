"""Lexicon-based sentiment scoring for messages."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.functions import sentiment
from threatsift.functions.levels import analysis_level, collection_level, is_high

# Any function that adds SCORE_COLUMNS to a DataFrame with a nullable ``message`` column.
Scorer = Callable[[DataFrame], DataFrame]
SCORE_COLUMNS = ("neg", "neu", "pos", "compound")

# Lexicon size is independent of message volume. This is about 60 MB, far above any published one.
MAX_LEXICON_ENTRIES = 2_000_000

_SCORE_FIELDS = "neg double, neu double, pos double, compound double"
_VALENCES_FIELD = "valences array<struct<position int, token string, valence double>>"
_LEXICON_ENTRY_TYPE = pa.struct(
    [("token", pa.string()), ("kind", pa.string()), ("valence", pa.float64())]
)


class LexiconScorer:
    """The default :data:`Scorer`.

    ``lexicon`` has the columns token, kind and valence. With ``security_terms``, entries of kind
    ``security`` are treated as base words and override the base valence of the same token.

    The lexicon is broadcast, which makes scoring a projection that also works on streams. A lexicon
    with more than ``max_entries`` rows raises ``ValueError``.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        security_terms: bool = False,
        max_entries: int = MAX_LEXICON_ENTRIES,
    ) -> None:
        entries = lexicon.select(*_LEXICON_ENTRY_TYPE.names)
        if not security_terms:
            entries = entries.filter("kind != 'security'")
        rows = entries.take(max_entries + 1)
        if len(rows) > max_entries:
            raise ValueError(
                f"The lexicon has more than {max_entries:,} entries to broadcast"
            )
        self._lexicon = lexicon.sparkSession.sparkContext.broadcast(
            pa.array(rows, _LEXICON_ENTRY_TYPE)
        )

    def __call__(self, messages: DataFrame, phrase_rules: bool = False) -> DataFrame:
        """Add or replace the neg, neu and pos proportions and the compound score from -1 to 1.

        ``phrase_rules`` also handles the special phrases 'never so', 'least' and 'kind of', and
        any lexicon entries of kind ``idiom`` or ``softener``.
        """
        return self._apply(
            messages, sentiment.polarity_scores, _SCORE_FIELDS, phrase_rules
        )

    def explain(self, messages: DataFrame, phrase_rules: bool = False) -> DataFrame:
        """Add scores and ``valences``: the (position, token, valence) of each sentiment word.

        ``idiom_words`` counts the words whose valence was overridden by an idiom.
        """
        schema = f"{_SCORE_FIELDS}, {_VALENCES_FIELD}, idiom_words int"
        return self._apply(messages, sentiment.explained_scores, schema, phrase_rules)

    def _apply(
        self, messages: DataFrame, score_fn: Callable, schema: str, phrase_rules: bool
    ) -> DataFrame:
        broadcast_lexicon = self._lexicon

        def apply_rules(texts: pa.Array) -> pa.Array:
            return score_fn(texts, broadcast_lexicon.value, phrase_rules)

        # inline acts as an optimizer barrier; without it, a filter on a score would rerun the UDF.
        scores = F.arrow_udf(apply_rules, schema)(F.make_valid_utf8("message"))
        return messages.drop(*SCORE_COLUMNS).select("*", F.inline(F.array(scores)))


def with_idioms(lexicon: DataFrame, idioms: DataFrame) -> DataFrame:
    """Append ``(phrase, valence)`` rows to the lexicon as idioms, used with ``phrase_rules``."""
    return lexicon.unionByName(
        idioms.selectExpr("phrase AS token", "'idiom' AS kind", "valence")
    )


def compute_level_drift(records: DataFrame, scorer: Scorer) -> DataFrame:
    """Count messages for each transition from stored threat level to rescored threat level."""
    stored_level = F.coalesce(collection_level("compound"), F.lit("Unscored"))
    transitions = (
        scorer(records.select(stored_level.alias("stored_level"), "message"))
        .groupBy("stored_level", analysis_level("compound").alias("new_level"))
        .agg(F.count("*").alias("messages"))
    )
    return transitions.selectExpr(
        "*", "messages / sum(messages) OVER (PARTITION BY stored_level) AS share"
    )


def compute_term_contributions(messages: DataFrame, scorer: LexiconScorer) -> DataFrame:
    """Compute occurrence, message and high-threat counts and valence totals per lexicon token."""
    explained = scorer.explain(messages)
    # Emit one row per occurrence and one per distinct token in each message, so that a single
    # aggregation counts both occurrences and messages.
    token_rows = explained.select(
        is_high("compound").alias("is_high"),
        F.expr("""inline(concat(
            transform(valences, use -> struct(lower(use.token) AS token, use.valence AS valence)),
            transform(array_distinct(transform(valences, use -> lower(use.token))),
                      word -> struct(word AS token, double(NULL) AS valence))))"""),
    )
    return token_rows.groupBy("token").agg(
        F.expr("count(valence) AS occurrences"),
        F.expr("count_if(valence IS NULL) AS messages"),
        F.expr("count_if(valence IS NULL AND is_high) AS high_messages"),
        F.expr("sum(least(valence, 0D)) AS negative_total"),
        F.expr("sum(greatest(valence, 0D)) AS positive_total"),
    )

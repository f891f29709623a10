"""Reference results for sentiment scores, their explanations and exactly checkable model outputs."""

from collections import Counter

from tests.brute_force import rules
from tests.brute_force.rules import group, select_fields


def sentiment_token_valences(world):
    for row in world.stored:
        for position, token, valence in world.base.valences(row["message"]):
            yield dict(
                row_id=row["row_id"], position=position, token=token, valence=valence
            )


def message_sentiment(world):
    return [
        select_fields(row, "row_id") | world.base.scores(row["message"])
        for row in world.stored
    ]


def security_sentiment(world):
    for row in world.raw:
        scores = world.security.scores(row["text"])
        yield select_fields(row, "channel_id", "message_id", "fetched_at") | scores


def sentiment_with_phrase_rules(world):
    for row in world.stored:
        yield dict(
            row_id=row["row_id"],
            plain_compound=world.base.compound(row["message"]),
            compound=world.base.scores(row["message"], phrases=True)["compound"],
        )


def threat_level_drift(world):
    old_levels = [
        rules.classify_collection_level(row["compound"]) or "Unscored"
        for row in world.stored
    ]
    new_levels = [
        rules.classify_analysis_level(world.base.compound(row["message"]))
        for row in world.stored
    ]
    for (old, new), count in Counter(zip(old_levels, new_levels)).items():
        yield dict(
            stored_level=old,
            new_level=new,
            messages=count,
            share=count / old_levels.count(old),
        )


def threat_driver_terms(world):
    high_threat_ids = {
        row["row_id"] for row in message_sentiment(world) if row["compound"] <= -0.5
    }
    occurrences_by_token = group(
        sentiment_token_valences(world), lambda row: row["token"].lower()
    )
    for token, occurrences in occurrences_by_token.items():
        row_ids = {row["row_id"] for row in occurrences}
        yield dict(
            token=token,
            occurrences=len(occurrences),
            messages=len(row_ids),
            high_messages=len(row_ids & high_threat_ids),
            negative_total=sum(min(row["valence"], 0.0) for row in occurrences),
            positive_total=sum(max(row["valence"], 0.0) for row in occurrences),
        )


def high_threat_classifier(world):
    for row in world.dated:
        label = (
            int(row["compound"] <= -0.5) if rules.has_score(row["compound"]) else None
        )
        yield dict(
            row_id=row["row_id"],
            label=label,
            is_training=label is not None and row["date_text"] < "2024-10-01",
        )


def training_rows(world):
    return [
        row
        for row in world.dated
        if row["compound"] is not None and -1 <= row["compound"] <= 1
    ]


def learn_term_valences(world):
    doc_counts = Counter(
        term
        for row in training_rows(world)
        for term in world.space.counts[row["row_id"]]
    )
    return [
        dict(term=t, training_rows=doc_counts[t], in_lexicon=t in world.security.base)
        for t in world.space.terms
    ]


def sentiment_with_idioms(world):
    lexicon = rules.Lexicon(world.table("lexicon"), False, world.table("idioms"))
    for row in world.stored:
        tokens = rules.tokens(row["message"])
        first_indices = (
            tokens.index(token) for _, token, _ in lexicon.valences(row["message"])
        )
        scored_indices = [
            i for i in first_indices if " ".join(tokens[i : i + 2]).lower() != "kind of"
        ]
        yield dict(
            row_id=row["row_id"],
            phrase_compound=world.base.scores(row["message"], phrases=True)["compound"],
            compound=lexicon.scores(row["message"], phrases=True)["compound"],
            idiom_words=sum(
                lexicon.idiom(tokens, i) is not None for i in scored_indices
            ),
        )

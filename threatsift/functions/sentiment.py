"""Vectorized VADER sentiment scoring (Hutto and Gilbert, ICWSM 2014) over an Arrow batch.

A word's valence depends on the words around it. Applying each rule to all tokens in a batch at
once avoids shuffles and is several times faster than Spark's higher-order array functions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threatsift.functions.words import split_words

# VADER scoring constants.
ALL_CAPS_INCREMENT = 0.733
NEGATION_FACTOR = -0.74
BOOSTER_INCREMENT = 0.293
BOOSTER_DECAY_BY_DISTANCE = {1: 1.0, 2: 0.95, 3: 0.9}
EXCLAMATION_BONUS = 0.292
QUESTION_BONUS = 0.18
MANY_QUESTIONS_BONUS = 0.96
NORMALIZATION_ALPHA = 15

# Strip one leading or trailing punctuation sequence from words with no other punctuation.
_PUNCTUATION_CHARACTERS = """-.!?,;:'\""""
_PUNCTUATION_PATTERN = (
    rf"(?:[{_PUNCTUATION_CHARACTERS}]|!!|!!!|\?\?|\?\?\?|\?!\?|!\?!|\?!\?!|!\?!\?)"
)
_PUNCTUATED_WORD_PATTERN = rf"^(?:{_PUNCTUATION_PATTERN}([^[:punct:]]{{2,}})|([^[:punct:]]{{2,}}){_PUNCTUATION_PATTERN})$"

# Idiom windows as (offset from the scored word, length). Later matches take precedence.
_IDIOM_WINDOWS = ((-3, 2), (-3, 3), (-2, 2), (-2, 3), (-1, 2), (0, 2), (0, 3))

_TOLERANCE = 1e-9


class _Tokens:
    """A batch's tokens, flattened and dictionary-encoded as indices into ``spellings``."""

    def __init__(self, texts: pa.Array) -> None:
        self.text, raw_ids, raw_vocabulary = split_words(texts)
        stripped = pc.replace_substring_regex(
            raw_vocabulary, _PUNCTUATED_WORD_PATTERN, r"\1\2"
        )
        encoded = stripped.dictionary_encode()
        # The empty string at index -1 is a sentinel for positions outside a text.
        self.spellings = pa.concat_arrays(
            [encoded.dictionary, pa.array([""], stripped.type)]
        )
        self.words = _lowercase(self.spellings)
        self.spelling = _to_numpy(encoded.indices)[raw_ids]
        self.count = np.bincount(self.text, minlength=len(texts))
        self.position = (
            np.arange(len(self.text)) - (np.cumsum(self.count) - self.count)[self.text]
        )

    def spelling_near(self, token_idx: np.ndarray, offset: int) -> np.ndarray:
        """Return the vocabulary ID at ``offset`` from each token, or -1 if outside its text."""
        position = self.position[token_idx] + offset
        in_bounds = (position >= 0) & (position < self.count[self.text[token_idx]])
        return np.where(
            in_bounds, self.spelling.take(token_idx + offset, mode="clip"), -1
        )

    def is_near(
        self, token_idx: np.ndarray, offset: int, *terms: str, any_case: bool = False
    ):
        """Check whether the word at ``offset`` from each token is one of ``terms``."""
        matches = pc.is_in(self.words if any_case else self.spellings, pa.array(terms))
        return _to_numpy(matches)[self.spelling_near(token_idx, offset)]

    def starts_phrase(
        self, token_idx: np.ndarray, offset: int, *phrases: str
    ) -> np.ndarray:
        """Check whether any of the phrases starts at ``offset`` from each token (case-sensitive)."""
        has_match = np.zeros(len(token_idx), bool)
        for phrase in phrases:
            words = enumerate(phrase.split(), offset)
            has_match |= np.all(
                [
                    self.is_near(token_idx, word_offset, word)
                    for word_offset, word in words
                ],
                axis=0,
            )
        return has_match

    def valence_by_spelling(self, lexicon: pa.StructArray, kind: str) -> np.ndarray:
        """Look up each vocabulary term's valence in lexicon entries of ``kind``; NaN if absent."""
        entries = lexicon.filter(pc.equal(lexicon.field("kind"), kind))
        return _to_numpy(
            entries.field("valence").take(
                pc.index_in(self.words, entries.field("token"))
            )
        )


def polarity_scores(
    texts: pa.Array, lexicon: pa.StructArray, phrase_rules: bool
) -> pa.Array:
    """Return a ``(neg, neu, pos, compound)`` struct per text; all zeros if it has no tokens."""
    tokens = _Tokens(texts)
    scored_idx, valence, _ = _compute_valences(tokens, lexicon, phrase_rules)
    return pa.record_batch(
        _scores(texts, tokens, scored_idx, valence)
    ).to_struct_array()


def explained_scores(
    texts: pa.Array, lexicon: pa.StructArray, phrase_rules: bool
) -> pa.Array:
    """Return the scores with each scored word's ``(position, token, valence)`` in ``valences``."""
    tokens = _Tokens(texts)
    scored_idx, valence, in_idiom = _compute_valences(tokens, lexicon, phrase_rules)
    token_details = {
        "position": tokens.position[scored_idx].astype(np.int32),
        "token": tokens.spellings.take(tokens.spelling[scored_idx]),
        "valence": valence,
    }
    offsets = np.searchsorted(
        tokens.text[scored_idx], np.arange(len(texts) + 1)
    ).astype(np.int32)
    valences = pa.ListArray.from_arrays(
        offsets, pa.record_batch(token_details).to_struct_array()
    )
    scores = _scores(texts, tokens, scored_idx, valence)
    idiom_word_counts = np.bincount(
        tokens.text[scored_idx[in_idiom]], minlength=len(texts)
    )
    explanation = {
        "valences": valences,
        "idiom_words": idiom_word_counts.astype(np.int32),
    }
    return pa.record_batch(scores | explanation).to_struct_array()


def _scores(
    texts: pa.Array, tokens: _Tokens, scored_idx: np.ndarray, valence: np.ndarray
) -> dict[str, np.ndarray]:
    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(tokens.text[scored_idx], values, len(texts))

    bonus = _compute_punctuation_bonus(texts)
    total = sum_per_text(valence)
    total = np.where(np.abs(total) > _TOLERANCE, total + np.sign(total) * bonus, 0.0)
    compound = np.round(total / np.sqrt(total * total + NORMALIZATION_ALPHA), 4)

    pos_sum = sum_per_text(np.where(valence > _TOLERANCE, valence + 1, 0.0))
    neg_sum = sum_per_text(np.where(valence < -_TOLERANCE, 1 - valence, 0.0))
    neu = tokens.count - sum_per_text(np.abs(valence) > _TOLERANCE)
    pos = pos_sum + bonus * (pos_sum > neg_sum + _TOLERANCE)
    neg = neg_sum + bonus * (neg_sum > pos_sum + _TOLERANCE)
    weight = np.maximum(pos + neg + neu, 1.0)
    return {
        "neg": neg / weight,
        "neu": neu / weight,
        "pos": pos / weight,
        "compound": compound,
    }


def _compute_valences(
    tokens: _Tokens, lexicon: pa.StructArray, phrase_rules: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sentiment token indices, context-adjusted valences and a mask of idiom overrides."""
    security = tokens.valence_by_spelling(lexicon, "security")
    base = np.where(
        np.isnan(security), tokens.valence_by_spelling(lexicon, "base"), security
    )
    booster = tokens.valence_by_spelling(lexicon, "booster")
    is_negator = ~np.isnan(tokens.valence_by_spelling(lexicon, "negator"))
    is_negator |= _to_numpy(pc.match_substring(tokens.words, "n't"))
    is_all_caps = _to_numpy(pc.utf8_is_upper(tokens.spellings))

    scored_idx = np.flatnonzero((~np.isnan(base) & np.isnan(booster))[tokens.spelling])
    first_idx = _find_first_occurrences(tokens, scored_idx)
    is_mixed_case = np.bincount(tokens.text, ~is_all_caps[tokens.spelling]) > 0
    caps_boost = ALL_CAPS_INCREMENT * is_mixed_case[tokens.text[first_idx]]

    valence = _amplify_valence(
        base[tokens.spelling[first_idx]],
        caps_boost * is_all_caps[tokens.spelling[first_idx]],
    )
    in_idiom = np.zeros(len(first_idx), bool)
    for distance, decay in BOOSTER_DECAY_BY_DISTANCE.items():
        prev_ids = tokens.spelling_near(first_idx, -distance)
        boosted = _amplify_valence(
            valence,
            np.nan_to_num(booster[prev_ids] + caps_boost * is_all_caps[prev_ids])
            * decay,
        )
        adjusted = np.where(is_negator[prev_ids], boosted * NEGATION_FACTOR, boosted)
        should_adjust = (prev_ids >= 0) & np.isnan(base[prev_ids])
        if phrase_rules:
            adjusted = _adjust_negation_for_phrases(
                tokens, first_idx, distance, boosted, adjusted
            )
        if phrase_rules and distance == 3:
            idiom_valence = _lookup_idiom_valences(tokens, first_idx, lexicon)
            in_idiom = should_adjust & ~np.isnan(idiom_valence)
            adjusted = np.where(
                in_idiom, idiom_valence, adjusted
            ) - BOOSTER_INCREMENT * _has_preceding_dampener(tokens, first_idx, lexicon)
        valence = np.where(should_adjust, adjusted, valence)
    if phrase_rules:
        factor = _compute_phrase_factor(tokens, first_idx, base)
        valence = valence * factor
        in_idiom = in_idiom & (factor != 0)
    return scored_idx, valence * _compute_contrast_factor(tokens, scored_idx), in_idiom


def _find_first_occurrences(tokens: _Tokens, scored_idx: np.ndarray) -> np.ndarray:
    """Map each token to its first occurrence in the same text, which sets its scoring context."""
    token_keys = (
        tokens.text[scored_idx] * len(tokens.spellings) + tokens.spelling[scored_idx]
    )
    _, first_idx, inverse_idx = np.unique(
        token_keys, return_index=True, return_inverse=True
    )
    return scored_idx[first_idx][inverse_idx]


def _amplify_valence(valence: np.ndarray, boost: np.ndarray) -> np.ndarray:
    return np.where(valence > 0, valence + boost, valence - boost)


def _adjust_negation_for_phrases(
    tokens: _Tokens,
    token_idx: np.ndarray,
    distance: int,
    boosted: np.ndarray,
    adjusted: np.ndarray,
) -> np.ndarray:
    """Treat 'never so' and 'never this' as intensifiers rather than negations."""
    if distance == 1:
        return adjusted
    is_intensified = tokens.starts_phrase(
        token_idx, -distance, "never so", "never this"
    )
    if distance == 2:
        return np.where(is_intensified, boosted * 1.5, adjusted)
    return np.where(
        is_intensified | tokens.is_near(token_idx, -1, "so", "this"),
        boosted * 1.25,
        adjusted,
    )


def _lookup_idiom_valences(
    tokens: _Tokens, token_idx: np.ndarray, lexicon: pa.StructArray
) -> np.ndarray:
    """Return the valence of the idiom containing or preceding each token; NaN if none matches."""
    idioms = lexicon.filter(pc.equal(lexicon.field("kind"), "idiom"))
    valence = np.full(len(token_idx), np.nan)
    vocabulary = tokens.spellings.cast(pa.string())
    for offset, length in _IDIOM_WINDOWS if len(idioms) else ():
        window_ids = (
            tokens.spelling_near(token_idx, word_offset)
            for word_offset in range(offset, offset + length)
        )
        words = (vocabulary.take(pa.array(ids, mask=ids < 0)) for ids in window_ids)
        phrases = pc.binary_join_element_wise(*words, " ")
        idiom_idx = pc.index_in(phrases, idioms.field("token"), skip_nulls=True)
        window_valence = _to_numpy(idioms.field("valence").take(idiom_idx))
        valence = np.where(np.isnan(window_valence), valence, window_valence)
    return valence


def _has_preceding_dampener(
    tokens: _Tokens, token_idx: np.ndarray, lexicon: pa.StructArray
) -> np.ndarray:
    """Check whether a dampener such as 'kind of' starts two or three words before each token."""
    dampeners = (
        lexicon.filter(pc.equal(lexicon.field("kind"), "softener"))
        .field("token")
        .to_pylist()
    )
    return np.any(
        [
            tokens.starts_phrase(token_idx, offset, "kind of", *dampeners)
            for offset in (-3, -2)
        ],
        axis=0,
    )


def _compute_phrase_factor(
    tokens: _Tokens, token_idx: np.ndarray, base: np.ndarray
) -> np.ndarray:
    """Return the valence multiplier for the 'kind of' and 'least' rules.

    The 'kind' in 'kind of' is neutral; 'least' negates unless it follows 'at' or 'very'.
    """

    def has_word_at(offset: int, *terms: str) -> np.ndarray:
        return tokens.is_near(token_idx, offset, *terms, any_case=True)

    follows_least = has_word_at(-1, "least") & np.isnan(
        base[tokens.spelling_near(token_idx, -1)]
    )
    return np.select(
        [
            has_word_at(0, "kind") & has_word_at(1, "of"),
            follows_least & ~has_word_at(-2, "at", "very"),
        ],
        [0, NEGATION_FACTOR],
        1,
    )


def _compute_contrast_factor(tokens: _Tokens, scored_idx: np.ndarray) -> np.ndarray:
    """Return a multiplier of 0.5 before a text's first 'but', 1.5 after it, and 1 otherwise."""
    but_idx = np.flatnonzero(_to_numpy(pc.equal(tokens.words, "but"))[tokens.spelling])
    text_idx, first_idx = np.unique(tokens.text[but_idx], return_index=True)
    first_but_idx = np.full(len(tokens.count), np.nan)
    first_but_idx[text_idx] = but_idx[first_idx]
    pivot = first_but_idx[tokens.text[scored_idx]]
    return np.select([scored_idx < pivot, scored_idx > pivot], [0.5, 1.5], 1.0)


def _compute_punctuation_bonus(texts: pa.Array) -> np.ndarray:
    exclamation_count = _to_numpy(pc.count_substring(texts, "!").fill_null(0))
    question_count = _to_numpy(pc.count_substring(texts, "?").fill_null(0))
    return EXCLAMATION_BONUS * np.minimum(exclamation_count, 4) + np.select(
        [question_count > 3, question_count > 1],
        [MANY_QUESTIONS_BONUS, QUESTION_BONUS * question_count],
        0.0,
    )


def _lowercase(strings: pa.Array) -> pa.Array:
    """Lowercase strings using full Unicode case mapping.

    Arrow's per-character mapping is wrong only for U+0130 and U+03A3, so strings containing
    either fall back to Python.
    """
    needs_fallback = pc.match_substring_regex(strings, "[İΣ]")
    corrected = pa.array(
        [text.lower() for text in strings.filter(needs_fallback).to_pylist()],
        strings.type,
    )
    return pc.replace_with_mask(pc.utf8_lower(strings), needs_fallback, corrected)


def _to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)

"""Tokenize an Arrow batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts on whitespace, keeping tokens of at least two characters in order.

    Returns each token's source text index, each token's vocabulary ID, and the vocabulary.
    """
    # Trim trailing whitespace first: it makes Arrow read past the text, which can break the split.
    token_lists = pc.utf8_split_whitespace(pc.utf8_rtrim_whitespace(texts))
    tokens = pc.list_flatten(token_lists)
    has_min_length = pc.greater(pc.utf8_length(tokens), 1)
    encoded = tokens.filter(has_min_length).dictionary_encode()
    text_idx = pc.list_parent_indices(token_lists).filter(has_min_length)
    return text_idx.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary

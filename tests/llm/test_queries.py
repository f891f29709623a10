"""Test the built-in queries, comparing them with their reference SQL where available."""

from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm import corpus
from tests.llm.test_spot_signatures import compute_expected_signatures
from threatsift.llm import queries, sql, stages
from threatsift.llm.spot_signatures import SpotSigs
from threatsift.llm.tokens import tokenizer_file


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def docs(folder):
    return {
        doc["doc_id"]: doc
        for doc in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.ngram_jaccard_classes,
        queries.embedding_classes,
        queries.repeated_passages,
        queries.nearest_vectors,
        queries.spelling_variants,
        queries.vector_codes,
    ],
)
def test_query_matches_reference_sql(spark, folder, query):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    expected = connection.sql(getattr(sql, query.__name__.upper()))
    actual_df = query(spark, folder)
    assert actual_df.columns == expected.columns
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected.fetchall())


def test_token_counts_match_reference_tokenizer(spark, folder, docs):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.COUNTING_TOKENIZER))
    token_counts = {
        doc_id: len(tokenizer.encode(doc["text"])) for doc_id, doc in docs.items()
    }
    assert sorted(map(tuple, queries.token_counts(spark, folder).collect())) == [
        (i, len(docs[i]["text"].encode()), token_counts[i], token_counts[i] > 1024)
        for i in sorted(docs)
    ]


def test_packed_pieces_cover_every_document(spark, folder, docs):
    tokenizer = Tokenizer.from_file(tokenizer_file(stages.PACKING_TOKENIZER))
    lengths = Counter()
    for piece in queries.packed_pieces(spark, folder).collect():
        lengths[piece.doc_id] += piece.length
    assert lengths == {
        i: len(tokenizer.encode(doc["text"], add_special_tokens=False)) + 1
        for i, doc in docs.items()
    }


def test_source_mix_preserves_total_word_count(spark, folder, docs):
    actual = corpus.collect_by_id(queries.source_mix(spark, folder))
    word_counts = {
        doc_id: len(corpus.split_words(doc["text"])) for doc_id, doc in docs.items()
    }
    assert {doc_id: row["size"] for doc_id, row in actual.items()} == word_counts
    assert all(row["taken"] <= 3 * row["size"] for row in actual.values())
    assert sum(row["taken"] for row in actual.values()) == pytest.approx(
        sum(word_counts.values()), 0.05
    )


def test_toxicity_scores_cover_every_document_and_meet_accuracy_threshold(
    spark, folder, docs
):
    actual = corpus.collect_by_id(queries.toxicity_scores(spark, folder))
    labels = pq.read_table(f"{folder}/labels.parquet").to_pylist()
    assert actual.keys() == docs.keys()
    assert sum(
        actual[row["doc_id"]]["toxic"] == row["toxic"] for row in labels
    ) > 0.85 * len(labels)


def test_spot_signature_classes_match_brute_force(spark, folder, docs):
    signatures = {
        doc_id: compute_expected_signatures(doc["text"], SpotSigs())
        for doc_id, doc in docs.items()
    }
    actual = corpus.collect_by_id(queries.spot_signature_classes(spark, folder))
    expected = corpus.find_connected_components(
        signatures, corpus.similar_pairs(signatures)
    )
    assert {i: row["component_id"] for i, row in actual.items()} == {
        i: expected[i][0] for i in docs
    }

"""Predefined queries on a training corpus. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatsift.llm import chat, stages
from threatsift.llm.codes import ProductQuantizer, code_to_hex
from threatsift.llm.embeddings import CosineJoin
from threatsift.llm.jaccard import JaccardJoin
from threatsift.llm.mixing import Mixer, assign_cyclic_weights
from threatsift.llm.packing import SequenceLimits, Packer, build_piece_manifest
from threatsift.llm.repeats import RepeatFinder, remove_spans
from threatsift.llm.search import ExactSearch
from threatsift.llm.spelling import VariantGrouper, extract_words
from threatsift.llm.spot_signatures import SpotSigs
from threatsift.llm.tables import read_table, with_group_aggregates
from threatsift.llm.tokens import Tokenization, tokenizer_file
from threatsift.llm.vectors import filter_valid_embeddings
from threatsift.sources.scratch import materialize

COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
QUERY_SPACING = 100
CHAT_TOKENIZER = "byte_bpe_50k.json"
CHAT_END_OF_TEXT = 50256
CHAT_LIMITS = SequenceLimits(tokens=2048, segments=16, loss_tokens=768)


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by their prose, ignoring surrounding boilerplate."""
    return SpotSigs().classes(read_table(spark, data_dir, "documents"))


def ngram_jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word 5-grams have a Jaccard similarity of at least 0.75."""
    return JaccardJoin().components(read_table(spark, data_dir, "documents"))


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity >= 0.95 and pick one to keep per cluster."""
    return CosineJoin().classes(read_table(spark, data_dir, "embeddings"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    tokenization = Tokenization(tokenizer_file(COUNTING_TOKENIZER))
    return tokenization.count(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document duplicates earlier ones and hash the remaining text."""
    marked = RepeatFinder().mark(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return marked.select(
        "doc_id",
        F.expr("bigint(nvl(octet_length(text), 0)) AS n_bytes"),
        F.expr(
            "aggregate(spans, 0L, (sum, span) -> sum + span.end - span.start) AS n_removed"
        ),
        F.expr("bigint(size(spans)) AS n_spans"),
        F.sha2(remove_spans(F.col("text"), F.col("spans")), 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix with the target source weights."""
    docs = read_table(spark, data_dir, "documents")
    return Mixer().plan(docs, assign_cyclic_weights(docs, stages.SOURCE_WEIGHTS))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in packed 2,048-token training sequences."""
    return stages.pack(spark, read_table(spark, data_dir, "documents"), data_dir)


def packed_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each reply and its context in packed instruction-tuning sequences.

    Only the reply and its end marker contribute to the loss, so a sequence can hit either the token
    limit or the loss token limit. Each piece identifies its reply by ``conv_id`` and ``n_turns``.
    """
    turns = read_table(spark, data_dir, "conversations")
    formatted = chat.build_prefix_examples(turns, train_end_mark=True)
    examples = materialize(chat.split_prompts_and_replies(formatted))
    packer = Packer(
        Tokenization(tokenizer_file(CHAT_TOKENIZER)), CHAT_END_OF_TEXT, CHAT_LIMITS
    )
    return build_piece_manifest(
        packer.sequences(examples, "prompt", keys=("conv_id", "n_turns"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity and flag those to reject as toxic."""
    docs = read_table(spark, data_dir, "documents")
    scored = stages.severity_model(spark, docs, data_dir).score(docs)
    return scored.select("doc_id", "severity", "p_toxic", "toxic")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors by inner product of every 100th embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return ExactSearch().search(
        embeddings.filter(f"vec_id % {QUERY_SPACING} = 0"), embeddings
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus vocabulary, mapping each word to its more frequent spelling variant."""
    return VariantGrouper().group(
        extract_words(read_table(spark, data_dir, "documents"))
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each embedding in four bytes and report quantization error per vector and label."""
    embeddings = read_table(spark, data_dir, "embeddings")
    compressed = ProductQuantizer().compress(embeddings)
    labels = filter_valid_embeddings(embeddings, "label").drop("embedding")
    labeled_codes = materialize(compressed.codes.join(labels, "vec_id"))
    with_label_error = with_group_aggregates(
        labeled_codes,
        compressed.count,
        ["label"],
        "label_size",
        label_error=F.sum("error"),
    )
    return with_label_error.select(
        *("vec_id", code_to_hex("entries").alias("code"), "error", "label_error"),
        F.lit(compressed.digest()).alias("codebooks_sha256"),
    )

"""Pipeline stages that turn raw documents into training sequences, with production settings.

A stage is a function of ``(spark, docs, data_dir)``. Every stage except packing preserves its input
columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatsift.llm.jaccard import JaccardJoin
from threatsift.llm.mixing import Mixer, assign_cyclic_weights
from threatsift.llm.packing import Packer, build_piece_manifest
from threatsift.llm.repeats import RepeatFinder
from threatsift.llm.tables import read_table
from threatsift.llm.tokens import Tokenization, tokenizer_file
from threatsift.llm.toxicity import SeverityModel
from threatsift.sources import folders
from threatsift.sources.scratch import materialize_scoped, scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

SOURCE_WEIGHTS = (1, 2, 3)
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str
) -> DataFrame:
    """Run the stages on ``documents`` in order, materializing each output to shared storage."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in stages:
        docs = materialize_scoped(spark, partial(stage, spark, docs, data_dir))
    return docs


def save_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> DataFrame:
    """Like :func:`run_stages`, but checkpoint each output in ``output_dir`` under its stage name.

    An output is published only when complete and is never recomputed, so rerunning after a failure
    resumes from the failed stage. Use a separate output directory for each corpus.
    """

    def write_stage(stage: Stage, docs: DataFrame, path: str) -> None:
        with scope(spark):
            stage(spark, docs, data_dir).write.parquet(path)

    docs = read_table(spark, data_dir, "documents")
    for name, stage in stages:
        stage_path = folders.write_once(
            spark, output_dir, name, partial(write_stage, stage, docs)
        )
        docs = spark.read.parquet(stage_path)
    return docs


def severity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> SeverityModel:
    """Fit a severity model on ``labels.toxic``: 0 is harmless and higher grades are more severe."""
    grades = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    return SeverityModel.fit(docs, grades)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability of at least 0.5, scoring each row on its text."""
    return severity_model(spark, docs, data_dir).keep_harmless(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, plus all documents with no words.

    From this stage on, ids must be non-null and each id identifies a single document.
    """
    return JaccardJoin().deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that occur in earlier documents, and drop documents that become empty.

    Texts that were already null or empty are kept. ``n_chars`` is recomputed for non-null texts.
    """
    deduplicated = RepeatFinder().remove(docs)
    if "n_chars" not in deduplicated.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents, up to three copies each, to match the target source weights.

    Copies keep their id. Documents with no words are dropped, and null counts as its own source.
    """
    return Mixer().mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def training_sequences(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Pack all rows, including duplicates, into token id sequences ready for training."""
    return Packer(
        Tokenization(tokenizer_file(PACKING_TOKENIZER)), END_OF_DOCUMENT
    ).sequences(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return the piece manifest.

    A null text contributes only its end-of-document token.
    """
    return build_piece_manifest(training_sequences(spark, docs, data_dir))

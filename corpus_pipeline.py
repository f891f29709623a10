"""Build training sequences from raw documents: filter, deduplicate, mix and pack."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from threatsift.llm import stages
from threatsift.session import build_session

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.drop_near_duplicates),
    ("repeated_passages", stages.cut_repeated_passages),
    ("mixing", stages.mix_sources),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments."""
    return stages.run_stages(spark, STAGES, sf_dir)


def save(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write each stage's output, ending with the ``sequences`` and their token IDs."""
    output_stages = [*STAGES[:-1], ("sequences", stages.training_sequences)]
    return stages.save_stages(spark, output_stages, data_dir, output_dir)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run :func:`save` from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder, or that of a stopped run"
    )
    options = parser.parse_args(arguments)
    sequences_df = save(spark or build_session(), options.data, options.output)
    print(f"{sequences_df.count()} sequences in {options.output}/sequences")


if __name__ == "__main__":
    main()

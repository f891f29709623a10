"""Load input tables from a data directory and prepare them for operators and jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from threatsift.operators import dataset
from threatsift.operators.crawl import CrawlSettings
from threatsift.operators.keywords import Keywords
from threatsift.operators.scoring import LexiconScorer
from threatsift.sources import tables, whole_files
from threatsift.sources.scratch import scratch_path
from threatsift.streaming.runner import stream_messages


@dataclass(frozen=True)
class Inputs:
    """Loader for a directory that stores each input table as ``<name>.parquet``."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str, spread: bool = False) -> DataFrame:
        """Read a table by name; see :func:`threatsift.sources.tables.read_table`."""
        return tables.read_table(self.spark, self.data_dir, name, spread)

    def fetches(self) -> DataFrame:
        """Read the raw message archive, partitioned for text processing."""
        return self.table("raw_messages", spread=True)

    def fetch_stream(self) -> DataFrame:
        """Read the archive as a stream. The glob matches either a file or a directory."""
        return stream_messages(
            self.spark, tables.table_path(self.data_dir, "{raw_messages}")
        )

    def stored(self) -> DataFrame:
        """Read the stored dataset, partitioned for text processing."""
        return self.table("stored_messages", spread=True)

    def dated(self) -> DataFrame:
        """Return the stored records that have a valid date."""
        return dataset.dated(self.stored())

    def cleaned(self) -> DataFrame:
        """Return the stored dataset, cleaned and rescored for analysis."""
        return dataset.clean(self.stored(), self.base_scorer())

    def keywords(self) -> Keywords:
        """Read the watchlist keywords."""
        return tables.read_keywords(self.spark, self.data_dir)

    def crawl_settings(self) -> CrawlSettings:
        """Return the default crawl settings for the watchlist keywords."""
        return CrawlSettings(self.keywords())

    def base_scorer(self) -> LexiconScorer:
        """Build the base lexicon scorer used for analysis."""
        return LexiconScorer(self.table("lexicon"))

    def security_scorer(self) -> LexiconScorer:
        """Build the security-aware scorer used for collection."""
        return LexiconScorer(self.table("lexicon"), security_terms=True)

    def batch_folder(self) -> str:
        """Write ``batch_files`` rows as CSV files to a scratch directory and return its path."""
        return self.unpacked(self.table("batch_files", spread=True), "file_id", "csv")

    def unpacked(
        self, files_df: DataFrame, id_col: str, extension: str | Column
    ) -> str:
        """Write each row of ``files_df`` as a file to a scratch directory and return its path."""
        output_dir = self.output("files")
        whole_files.write_files(files_df, output_dir, id_col, extension)
        return output_dir

    def output(self, purpose: str) -> str:
        """Return a new scratch directory path."""
        return scratch_path(self.spark, purpose)

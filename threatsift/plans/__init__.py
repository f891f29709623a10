"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries run the operators and jobs with their default settings. Any output files go to the shared
scratch directory; to keep them, call the job directly with an output directory.
"""

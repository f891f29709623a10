"""Training data preparation for language models: filtering, deduplication, mixing and packing.

Nothing else in the library depends on this subpackage.
"""

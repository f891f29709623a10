"""Row-level functions: column expressions and two helpers that operate on Arrow batches."""

"""Readers and writers for tables, CSV batches, JSON exports and reports, and STIX bundles."""

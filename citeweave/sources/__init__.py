"""Readers of the raw inputs, the cleaning rules that turn them into clean tables,
and the writer of job outputs."""

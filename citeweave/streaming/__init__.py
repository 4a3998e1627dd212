"""Structured Streaming jobs: citation edges, paper upserts, in-degrees, monthly
counts, snapshot-line parsing and query scoring, each resuming from its
checkpoint after a stop without losing or repeating a row."""

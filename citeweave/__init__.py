"""citeweave: citation-link inference on Spark.

The package turns raw paper records, citation listings and labelled paper pairs
into clean tables, text and graph features for pairs of papers, similarity
joins, trained link classifiers and their scores.  Every operator is a function
from DataFrames to DataFrames; the jobs in ``citeweave.plans`` and
``citeweave.streaming`` read a folder of Parquet tables and return results.
"""

__version__ = "0.1.0"

"""Declared schemas of the raw input tables.

Raw tables are always read with these schemas, never with inference, so a
changed file layout fails loudly instead of silently retyping a column.
"""

from pyspark.sql import types as T

PAPERS = T.StructType([
    T.StructField("paper_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("authors", T.StringType()),
    T.StructField("journal", T.StringType()),
    T.StructField("abstract", T.StringType()),
    T.StructField("revised_at", T.TimestampType()),
])

CITATIONS = T.StructType([
    T.StructField("citing_id", T.LongType()),
    T.StructField("cited_id", T.LongType()),
    T.StructField("listed_at", T.TimestampType()),
])

EDGE_FILE_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

PAIR_LABELS = T.StructType([
    T.StructField("id1", T.LongType()),
    T.StructField("id2", T.LongType()),
    T.StructField("label", T.IntegerType()),
])

PAIR_QUERIES = T.StructType([
    T.StructField("id1", T.LongType()),
    T.StructField("id2", T.LongType()),
    T.StructField("asked_at", T.TimestampType()),
])

RAW_TABLES = {
    "papers": PAPERS,
    "citations": CITATIONS,
    "edge_file_lines": EDGE_FILE_LINES,
    "pair_labels": PAIR_LABELS,
    "pair_queries": PAIR_QUERIES,
}

# Columns of the headerless node CSV file: id, year, title, authors, journal, abstract.
NODE_FILE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("authors", T.StringType()),
    T.StructField("journal", T.StringType()),
    T.StructField("abstract", T.StringType()),
])

"""Jobs over a folder of raw tables.

Every public function here takes a Spark session and the folder holding the
raw Parquet tables (papers, citations, edge_file_lines, pair_labels,
pair_queries) and returns a DataFrame.  Jobs that write tables put them in the
warehouse folder of :mod:`citeweave.session` and replace earlier output.
"""

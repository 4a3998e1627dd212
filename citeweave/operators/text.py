"""Text vectors: tokens, hashed term counts, inverse document frequencies,
sparse TF-IDF in long form and mean word embeddings.

Terms are counted within the row of their document.  Sparse vectors come in long form
``(paper_id, bucket, weight)`` or as one row of arrays per document.  The IDF table has at
most ``num_features`` rows, which bounds the broadcast that attaches it.
"""

from __future__ import annotations

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.functions.text import murmur_bucket, tokens


def tokenize(docs: DataFrame, text_col: str, out: str = "tokens", id_col: str = "paper_id") -> DataFrame:
    """(id, tokens) with the white-space tokenizer of :func:`citeweave.functions.text.tokens`."""
    return docs.select(id_col, tokens(F.col(text_col)).alias(out))


def counted_terms(docs: DataFrame, text_col: str, num_features: int, id_col: str = "paper_id") -> DataFrame:
    """(id, terms): the sorted hashed buckets of each document's tokens, each with its count tf.

    Counting takes place within a document's row, so a task never holds a table of all (document, bucket) pairs.
    Colliding tokens add up, as do rows that share an id."""
    hashed = F.transform(tokens(F.col(text_col)), lambda t: murmur_bucket(t, num_features))
    bags = docs.select(id_col, hashed.alias("_b")).groupBy(id_col).agg(F.collect_list("_b").alias("_b"))
    bags = bags.select(id_col, F.sort_array(F.flatten("_b")).alias("_b"))
    # each step reads arrays of the step before, so that none is worked out anew for each element
    following = F.slice("_b", 2, F.size("_b"))
    runs = F.zip_with("_b", following, lambda b, after: F.struct(b.alias("bucket"), (after.isNull() | (b != after)).alias("last")))
    ends = F.transform(runs, lambda r, i: F.struct(r["bucket"].alias("bucket"), r["last"].alias("last"), (i + 1).alias("end")))
    ended = bags.select(id_col, F.filter(ends, lambda r: r["last"]).alias("_e"))
    return ended.select(id_col, F.transform("_e", lambda r, i: F.struct(
        r["bucket"].alias("bucket"),
        (r["end"] - F.coalesce(F.get("_e", i - 1)["end"], F.lit(0))).cast("bigint").alias("tf"))).alias("terms"))


def term_counts(docs: DataFrame, text_col: str, num_features: int, id_col: str = "paper_id") -> DataFrame:
    """(id, bucket, tf): how many of a document's tokens fall in each hashed bucket.

    Colliding tokens add up; a document without tokens has no row."""
    return in_long_form(counted_terms(docs, text_col, num_features, id_col), id_col)


def in_long_form(terms: DataFrame, id_col: str = "paper_id") -> DataFrame:
    """(id, bucket, tf): a row for each of the ``terms`` of :func:`counted_terms`.

    A plain inline would first filter by the number of terms, and Spark would work them out
    anew for each of their elements there."""
    return terms.select(id_col, F.inline_outer("terms")).filter(F.col("bucket").isNotNull())


def document_count(docs: DataFrame) -> DataFrame:
    """One-row table holding N, the number of documents."""
    return docs.agg(F.count(F.lit(1)).alias("n_docs"))


def inverse_document_frequency(tf: DataFrame, n_docs: DataFrame) -> DataFrame:
    """(bucket, df, idf) with idf = ln((N + 1) / (df + 1)).

    ``n_docs`` is the one-row table of :func:`document_count`; N counts every
    document, also those without tokens.  The result has at most one row per
    bucket, so it is small whatever the number of documents."""
    df = tf.groupBy("bucket").agg(F.count("tf").alias("df"))
    return df.crossJoin(F.broadcast(n_docs)).select(
        "bucket",
        "df",
        F.log((F.col("n_docs") + 1) / (F.col("df") + 1)).alias("idf"),
    )


def apply_idf(tf: DataFrame, idf: DataFrame, id_col: str = "paper_id") -> DataFrame:
    """(id, bucket, weight = tf * idf), leaving out zero weights.

    The IDF table is bounded by the vector width, so it is broadcast."""
    joined = tf.join(F.broadcast(idf.select("bucket", "idf")), "bucket")
    return joined.select(id_col, "bucket", (F.col("tf") * F.col("idf")).alias("weight")).filter(
        F.col("weight") != 0
    )


def tfidf(docs: DataFrame, text_col: str, num_features: int = 1000, id_col: str = "paper_id") -> DataFrame:
    """Sparse TF-IDF of one text column in long form (id, bucket, weight).

    Null text counts as ''; IDF is fitted on every row of ``docs``.  Weights
    are not normalised."""
    tf = term_counts(docs, text_col, num_features, id_col)
    idf = inverse_document_frequency(tf, document_count(docs))
    return apply_idf(tf, idf, id_col)


def tfidf_arrays(docs: DataFrame, text_col: str, num_features: int = 1000, id_col: str = "paper_id") -> DataFrame:
    """The vectors of :func:`tfidf` with one row for each id: (id, buckets, weights), two arrays in
    the order of the buckets.  A document without weights has empty ones."""
    terms = counted_terms(docs, text_col, num_features, id_col)
    idf = inverse_document_frequency(in_long_form(terms, id_col), document_count(docs))
    every = docs.sparkSession.range(num_features).select(F.col("id").cast("int").alias("bucket")).join(
        F.broadcast(idf), "bucket", "left")
    by_bucket = every.agg(F.sort_array(F.collect_list(F.struct("bucket", F.coalesce("idf", F.lit(0.0)).alias("idf"))))["idf"].alias("_idf"))
    weighted = terms.crossJoin(F.broadcast(by_bucket)).select(id_col, F.filter(
        F.transform("terms", lambda t: F.struct(t["bucket"].alias("bucket"), (t["tf"] * F.get("_idf", t["bucket"])).alias("weight"))),
        lambda t: t["weight"] != 0).alias("_t"))
    return weighted.select(id_col, F.col("_t.bucket").alias("buckets"), F.col("_t.weight").alias("weights"))


#: Tasks that train word vectors side by side; their vectors are averaged after each iteration.
TRAINING_PARTITIONS = 4


def word2vec_embed(docs: DataFrame, text_col: str, size: int = 20, window: int = 5, min_count: int = 0,
                   seed: int = 42, num_partitions: int = TRAINING_PARTITIONS, max_iter: int = 1,
                   id_col: str = "paper_id") -> tuple[DataFrame, object]:
    """Skip-gram word vectors learned from the documents' tokens, and per document
    the mean vector of its tokens (repeats weighted by count, zeros for no tokens).

    Rows with null text take no part.  Returns ``(vectors, model)`` with
    ``vectors`` as (id, vector array<double>).  ``num_partitions`` sets the
    training parallelism of MLlib's Word2Vec: more suit larger corpora.  Only in one
    partition do the same seed and input give the same model, so jobs that need the same
    vectors should share written ones."""
    sentences = docs.filter(F.col(text_col).isNotNull()).select(
        id_col, tokens(F.col(text_col)).alias("_words")
    )
    # training depends on the order of its input, so that is fixed by id
    ordered = sentences.repartition(num_partitions, id_col).sortWithinPartitions(id_col)
    w2v = Word2Vec(
        vectorSize=size, windowSize=window, minCount=min_count, seed=seed, inputCol="_words",
        outputCol="_vec", numPartitions=num_partitions, maxIter=max_iter,
    )
    model = w2v.fit(ordered)
    vectors = model.transform(sentences).select(id_col, vector_to_array("_vec").alias("vector"))
    return vectors, model

"""Text jobs over current papers: tokens, term counts, TF-IDF, word vectors and hashes."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.operators import similarity, text
from citeweave.plans.inputs import Inputs
from citeweave.sources.sinks import committed_folders, write_table

WORD2VEC_SEED = 42
WORD2VEC_ITERATIONS = 5


def title_vectors_w2v(inp: Inputs) -> DataFrame:
    """20-dimensional mean word vectors of current titles (non-null titles only).

    Distributed training never repeats exactly, so vectors are trained once for a set of
    titles and written; every later job over the same titles reads them."""
    titles = inp.current.filter("title is not null").select("paper_id", "title")
    digest = titles.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("paper_id", "title")).alias("a"),
                        F.sum(F.hash("paper_id", "title").cast("long")).alias("b")).first()
    folder, name = inp.out("title_word_vectors"), f"titles_{digest.n}_{digest.a}_{digest.b}"
    if name not in committed_folders(inp.spark, folder):
        vectors, _ = text.word2vec_embed(inp.current, "title", size=20, window=5, min_count=0,
                                         seed=WORD2VEC_SEED, max_iter=WORD2VEC_ITERATIONS)
        return write_table(vectors, posixpath.join(folder, name))
    return inp.spark.read.parquet(posixpath.join(folder, name))


def title_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased white-space tokens of every current title."""
    return text.tokenize(Inputs(spark, tables_dir).current, "title")


def title_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed term counts of titles, width 1000."""
    return text.term_counts(Inputs(spark, tables_dir).current, "title", 1000)


def abstract_idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverse document frequency per abstract bucket, width 1000."""
    cur = Inputs(spark, tables_dir).current
    tf = text.term_counts(cur, "abstract", 1000)
    return text.inverse_document_frequency(tf, text.document_count(cur))


def abstract_tfidf_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form TF-IDF of abstracts, width 1000."""
    return text.tfidf(Inputs(spark, tables_dir).current, "abstract", 1000)


def title_tfidf_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form TF-IDF of titles, width 1000."""
    return text.tfidf(Inputs(spark, tables_dir).current, "title", 1000)


def title_word2vec_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned 20-dimensional mean word vectors of titles."""
    return title_vectors_w2v(Inputs(spark, tables_dir))


def title_minhash_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifteen min-hash values per paper over its title bucket set."""
    vec = text.tfidf(Inputs(spark, tables_dir).current, "title", 1000)
    return similarity.minhash_signatures(similarity.bucket_sets(vec), 15)


def abstract_projection_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projection bucket of each paper's width-10 abstract TF-IDF vector."""
    cur = Inputs(spark, tables_dir).current
    vec = text.tfidf(cur, "abstract", 10)
    h = similarity.projection_hashes(vec, 10, 1.0, 1, nodes=cur)
    return h.select("paper_id", F.col("hashes")[0].alias("hash"))

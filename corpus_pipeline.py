"""From raw documents to training tokens.

Toxic documents go, then lines that many documents repeat, then near duplicates; what is
left is mixed to the sources' target weights and encoded.  Each stage takes what the one
before it has kept, in the columns of ``documents``.

Null texts count as empty ones, which every stage keeps, as it does rows without an id.
Of near duplicates the one with the smallest id stays; rows that share an id are one
document there and stay together.  Without labels no document is toxic.  An empty table
gives an empty result at every stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm import bpe, line_dedup, mixing, near_duplicates, toxicity
from citeweave.llm.common import read
from citeweave.session import delete_written, shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that don't score as toxic, by what ``labels`` teach."""
    return toxicity.drop_toxic(docs, read(spark, sf_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts lose their repeated lines; a length column follows."""
    kept = line_dedup.drop_repeated_lines(docs)
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast("bigint")}
    return kept.select([new.get(c, F.col("rest")[c]).alias(c) for c in docs.columns])


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A document is there as many times as the mix takes it."""
    return mixing.take(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, ids``: what a model is trained on."""
    return bpe.encode(docs, bpe.read_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_near_duplicate),
    ("source mix", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder and read again.

    A stage's output goes once the next one is written; the last one stays."""
    docs, folder = read(spark, sf_dir, "documents"), f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
        if i:
            delete_written(spark, f"{folder}/{i - 1}")
    return docs

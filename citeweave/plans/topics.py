"""Research topics of papers, learned from their abstracts, since the records name no field."""

from __future__ import annotations

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.functions.text import tokens
from citeweave.plans.inputs import Inputs
from citeweave.sources.sinks import write_table

TOPICS = 20
LEADING_WORDS = 10
#: Words that topics are told apart by: the commonest ones that at most a fifth of the abstracts hold.
VOCABULARY, MOST_ABSTRACTS = 50_000, 0.2


def learn_topics(abstracts: DataFrame, topics: int = TOPICS, seed: int = 18) -> tuple[DataFrame, LDAModel, list[str]]:
    """Latent Dirichlet allocation over the texts of ``paper_id, abstract``.

    Returns the word counts ``paper_id, counts``, the model and its vocabulary."""
    words = abstracts.select("paper_id", F.filter(tokens(F.col("abstract")), lambda w: w != "").alias("words"))
    vocabulary = CountVectorizer(inputCol="words", outputCol="counts", vocabSize=VOCABULARY, maxDF=MOST_ABSTRACTS).fit(words)
    counts = vocabulary.transform(words).select("paper_id", "counts")
    lda = LDA(k=topics, seed=seed, maxIter=40, subsamplingRate=0.2, featuresCol="counts", topicDistributionCol="parts")
    return counts, lda.fit(counts), vocabulary.vocabulary


def main_topics(counts: DataFrame, model: LDAModel) -> DataFrame:
    """``paper_id, topic, share``: the topic with the largest part of each abstract, and that part.

    An abstract with none of the words that tell topics apart has equal parts of all, and so topic 0."""
    parts = model.transform(counts).select("paper_id", vector_to_array("parts").alias("parts"))
    share = F.greatest(F.array_max("parts"), F.lit(1.0 / model.getK()))
    return parts.select("paper_id", (F.array_position("parts", F.array_max("parts")) - 1).cast("int").alias("topic"),
                        F.least(share, F.lit(1.0)).alias("share"))


def paper_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main topic of every current paper with an abstract.  Writes each topic's leading words."""
    inp = Inputs(spark, tables_dir)
    abstracts = inp.current.filter(F.col("abstract").rlike(r"[^ \t\n\x0B\f\r]")).select("paper_id", "abstract")
    counts, model, vocabulary = learn_topics(write_table(abstracts, inp.out("topic_abstracts")))
    leading = [(r.topic, rank, vocabulary[i], float(weight)) for r in model.describeTopics(LEADING_WORDS).collect()
               for rank, (i, weight) in enumerate(zip(r.termIndices, r.termWeights, strict=True), 1)]
    write_table(spark.createDataFrame(leading, "topic int, rank int, word string, weight double"), inp.out("topic_words"))
    return write_table(main_topics(counts, model), inp.out("paper_topics"))

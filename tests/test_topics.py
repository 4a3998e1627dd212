"""Topics of abstracts: their laws on a citation network, and equal words in another order."""

from collections import Counter

from pyspark.sql import functions as F

from citeweave.plans import topics
from citeweave.plans.impact import clean_edges
from citeweave.plans.inputs import Inputs


def test_papers_cite_within_their_topic(spark, sf001):
    rows = topics.paper_topics(spark, sf001).collect()
    inp = Inputs(spark, sf001)
    wanted = {r.paper_id for r in inp.current.select("paper_id", "abstract").collect() if (r.abstract or "").strip(" \t\n\x0b\f\r")}
    topic = {r.paper_id: r.topic for r in rows}
    assert set(topic) == wanted and len(rows) == len(wanted)
    assert all(0 <= r.topic < 20 and 0.05 <= r.share <= 1 for r in rows)
    edges = [(topic[r.citing_id], topic[r.cited_id]) for r in clean_edges(inp).collect() if r.citing_id in topic and r.cited_id in topic]
    citing, cited = Counter(a for a, _ in edges), Counter(b for _, b in edges)
    chance = sum(citing[t] * cited[t] for t in range(20)) / len(edges) ** 2
    assert sum(a == b for a, b in edges) / len(edges) > chance
    words = spark.read.parquet(inp.out("topic_words"))
    assert words.groupBy("topic").count().filter("count = 10").count() == 20


def test_order_and_case_of_words_do_not_matter(spark):
    subjects = ["star orbit planet comet", "gene cell enzyme protein", "bond stock price market"]
    texts = [(i, " ".join([subjects[i % 3]] * (1 + i % 4)) + f" w{i}") for i in range(30)] + [(99, "unseen")]
    docs = spark.createDataFrame(texts, "paper_id bigint, abstract string")
    turned = docs.select("paper_id", F.upper(F.concat_ws("  ", F.reverse(F.split("abstract", " ")))).alias("abstract"))
    both = docs.union(turned.withColumn("paper_id", F.col("paper_id") + 1000))
    counts, model, _ = topics.learn_topics(both, topics=3)
    found = {r.paper_id: (r.topic, r.share) for r in topics.main_topics(counts, model).collect()}
    assert len(found) == 62 and all(found[i] == found[i + 1000] for i, _ in texts)

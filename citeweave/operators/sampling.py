"""Drawing papers at random, with equal chances and the same result on every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeweave.session import cut_lineage

#: Papers in one drawer, on average.
DRAWER = 1_000


def _draw(seed: int, what: str, *of: Column | str) -> Column:
    return F.xxhash64(F.lit(f"{what}:{seed}"), *of)


def draw_others(wanted: DataFrame, papers: DataFrame, barred: DataFrame, seed: int) -> DataFrame:
    """(id1, id2): for each row of ``wanted`` (id1, n), n different papers other than id1 and those that
    ``barred`` (id1, id2, each pair once) rules out; all that are left if fewer.

    Papers lie in drawers by a hash of their ids, at numbered places.  A draw picks a drawer
    and a place, each with equal chances, and counts only if a paper lies there, so every
    paper is as likely as any other and a draw is a plain join.  Draws hang on ids and the
    seed alone.  Ids that are still short of papers draw again, twice as often each time."""
    spark = papers.sparkSession
    papers = papers.select("paper_id").distinct()
    count = papers.count()
    drawers = -(-count // DRAWER) or 1
    drawer = F.pmod(_draw(seed, "drawer", "paper_id"), F.lit(drawers)).cast("int")
    placed = papers.select(F.col("paper_id").alias("id2"), drawer.alias("drawer"))
    placed = cut_lineage(placed.withColumn("place", F.row_number().over(Window.partitionBy("drawer").orderBy("id2")) - 1))
    places = (placed.agg(F.max("place")).first()[0] or 0) + 1
    ruled_out = barred.filter(F.col("id1") != F.col("id2")).groupBy("id1").agg(F.count(F.lit(1)).alias("out"))
    left = F.lit(count - 1) - F.coalesce("out", F.lit(0))
    short = cut_lineage(wanted.join(ruled_out, "id1", "left").select("id1", F.least("n", left).alias("n")).filter("n > 0"))
    done, more = spark.createDataFrame([], "id1 bigint, id2 bigint"), 2
    while not short.isEmpty():
        # all draws of an id so far, in their order, so that a later round only adds to an earlier one
        tries = short.select("id1", "n", F.explode(F.sequence(F.lit(0), F.col("n") * more + 20 * more)).alias("k"))
        tries = tries.withColumn("drawer", F.pmod(_draw(seed, "which drawer", "id1", "k"), F.lit(drawers)).cast("int"))
        tries = tries.withColumn("place", F.pmod(_draw(seed, "which place", "id1", "k"), F.lit(places)).cast("int"))
        hits = tries.join(placed, ["drawer", "place"]).filter(F.col("id1") != F.col("id2"))
        hits = hits.groupBy("id1", "n", "id2").agg(F.min("k").alias("k")).join(barred, ["id1", "id2"], "left_anti")
        order = Window.partitionBy("id1").orderBy("k")
        taken = cut_lineage(hits.withColumn("at", F.row_number().over(order)).filter(F.col("at") <= F.col("n")))
        full = taken.filter(F.col("at") == F.col("n")).select("id1")
        done = done.unionByName(taken.join(full, "id1", "left_semi").select("id1", "id2"))
        short, more = cut_lineage(short.join(full, "id1", "left_anti")), more * 2
    return done

"""Pairs of items that occur together in groups: papers in one reference list, authors
of one paper."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.session import cut_lineage

#: Items of one group that a join key holds at most, on average.
BLOCK = 256


def pairs_together(rows: DataFrame, group: str, item: str, carry: tuple[str, ...] = (), block: int = BLOCK) -> DataFrame:
    """(item_a, item_b, together): for every two different items that share a group, in how
    many groups they occur both; item_a is the lesser one.

    ``rows`` holds each (group, item) once.  Columns in ``carry`` belong to the item; they
    come back with the suffixes _a and _b.  A group of n items has n(n-1)/2 pairs, and all
    of them count, so a long group is dealt into blocks and every two blocks meet under a
    key of their own: no task has to pair more than two blocks, however long the group."""
    sizes = rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_blocks"))
    dealt = rows.join(sizes.filter(F.col("_blocks") > 1), group, "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
    dealt = cut_lineage(dealt.withColumn("_own", F.pmod(F.xxhash64(item), F.col("_blocks")).cast("int")))
    own = F.struct(F.col(item).alias("item"), *carry)
    first = dealt.select(group, own.alias("_a"), F.col("_own").alias("_i"), F.explode(F.sequence("_own", F.col("_blocks") - 1)).alias("_j"))
    second = dealt.select(group, own.alias("_b"), F.explode(F.sequence(F.lit(0), "_own")).alias("_i"), F.col("_own").alias("_j"))
    met = first.join(second, [group, "_i", "_j"]).filter((F.col("_i") < F.col("_j")) | (F.col("_a.item") < F.col("_b.item")))
    ordered = F.col("_a.item") < F.col("_b.item")
    pairs = met.select(F.when(ordered, F.col("_a")).otherwise(F.col("_b")).alias("_a"), F.when(ordered, F.col("_b")).otherwise(F.col("_a")).alias("_b"))
    named = [(f"_{side}.{column}", f"{name}_{side}") for column, name in (("item", "item"), *((c, c) for c in carry)) for side in "ab"]
    return pairs.select(*[F.col(source).alias(name) for source, name in named]).groupBy(*[name for _, name in named]).agg(
        F.count(F.lit(1)).alias("together"))

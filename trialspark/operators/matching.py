"""Names that are probably spellings of one another, found by the rare parts that they share.

A name's parts are its distinct sequences of three characters, and a part weighs
more the fewer names have it.  Two names are as similar as the weight of their
common parts over that of all parts of either.

Names are not compared in pairs.  Similar names share one of their rarest parts:
of the parts in a fixed order, rarest first, each name needs only so many
that the rest could no longer reach the least similarity (prefix filter;
Chaudhuri et al., "A Primitive Operator for Similarity Joins", 2006).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = 3
# Rounding of sums must not lose a pair that just reaches the limit.
SLACK = 1e-9


def plain_name(name: Column) -> Column:
    """A name in lower case, without commas, full stops and needless spaces."""
    return F.regexp_replace(F.trim(F.translate(F.lower(name), ",.", "")), " +", " ")


def similar_names(names: DataFrame, least: float = 0.7) -> DataFrame:
    """``(name_a, name_b, similarity)`` of every pair of names with at least the given similarity.

    ``names`` has one column.  Names equal in :func:`plain_name` are one; null
    names and those shorter than a part take no part.
    """
    names = names.select(plain_name(F.col(names.columns[0])).alias("name")).where(F.char_length("name") >= PART).distinct()
    total = names.agg(F.count("*")).scalar()
    starts = F.sequence(F.lit(1), F.char_length("name") - F.lit(PART - 1))
    parts = names.select("name", F.explode(F.array_distinct(F.transform(starts, lambda i: F.substring("name", i, PART)))).alias("part"))
    weights = parts.groupBy("part").agg(F.count("*").alias("holders")).withColumn("weight", F.ln(total / F.col("holders")))
    weighted = parts.join(weights.drop("holders"), "part")

    rarest_first = Window.partitionBy("name").orderBy(F.desc("weight"), "part")
    onwards = rarest_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ranked = weighted.withColumns({"rest": F.sum("weight").over(onwards), "whole": F.sum("weight").over(Window.partitionBy("name"))})
    telling = ranked.where(F.col("rest") >= least * F.col("whole") - SLACK)

    a, b = telling.alias("a"), telling.alias("b")
    # What both names have from the shared part on must suffice for the similarity.
    enough = F.least("a.rest", "b.rest") * (1 + least) >= least * (F.col("a.whole") + F.col("b.whole")) - SLACK
    pairs = a.join(b, (F.col("a.part") == F.col("b.part")) & (F.col("a.name") < F.col("b.name")) & enough)
    pairs = pairs.select(F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b")).distinct()

    sets = weighted.groupBy("name").agg(F.collect_list(F.struct("part", "weight")).alias("parts"), F.sum("weight").alias("whole"))
    both = pairs.join(sets.toDF("name_a", "parts_a", "whole_a"), "name_a").join(sets.toDF("name_b", "parts_b", "whole_b"), "name_b")
    common = F.aggregate(F.array_intersect("parts_a", "parts_b"), F.lit(0.0), lambda sum_, part: sum_ + part.weight)
    similarity = F.try_divide("common", F.col("whole_a") + F.col("whole_b") - F.col("common"))
    found = both.withColumn("common", common).select("name_a", "name_b", F.coalesce(similarity, F.lit(0.0)).alias("similarity"))
    return found.where(F.col("similarity") >= least)

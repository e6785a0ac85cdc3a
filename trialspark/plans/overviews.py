"""Overviews built from all staged rows: studies, publications and revisions of listings."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialspark.functions.joins import join_hot_keys
from trialspark.functions.text import folded
from trialspark.plans.previews import UNPUBLISHED_CITATION
from trialspark.tables import KEY

# The count in which each child table's rows appear.
COUNTED_AS = {
    "arm_groups": "arms",
    "interventions": "interventions",
    "collaborators": "collaborators",
    "locations": "sites",
    "primary_outcomes": "outcomes",
    "secondary_outcomes": "outcomes",
    "other_outcomes": "outcomes",
    "clinical_results": "results",
}

# Columns that tell listings apart rather than describe the study.
LISTING_IDS = (KEY, "rank", "serialid", "source_serialid")
# Serial ids that one task puts in order.
SERIALS_PER_BLOCK = 1_000_000


def summarize_studies(studies: DataFrame, children: Mapping[str, DataFrame]) -> DataFrame:
    """One row per curated study with counts of its staged child rows and its site countries.

    Rows of one table that share a ``serialid`` are copies and count once.  All
    child tables go through one grouping by row id, which spreads a study with
    very many rows over all tasks, and one by study.
    """

    def narrow(table: str) -> DataFrame:
        rows = children[table]
        safety = F.col("safety_issue") if COUNTED_AS[table] == "outcomes" else F.lit(None).cast("boolean")
        country = F.col("facility_country") if table == "locations" else F.lit(None).cast("string")
        return rows.select(KEY, F.lit(table).alias("child"), "serialid", safety.alias("safety"), country.alias("country"))

    rows = reduce(DataFrame.unionByName, [narrow(table) for table in COUNTED_AS]).where(F.col(KEY).isNotNull())
    distinct = rows.groupBy(KEY, "child", "serialid").agg(F.max("safety").alias("safety"), F.max("country").alias("country"))
    tables = {count: [t for t, c in COUNTED_AS.items() if c == count] for count in COUNTED_AS.values()}
    counts = {count: F.count_if(F.col("child").isin(names)) for count, names in tables.items()}
    counts["safety_outcomes"] = F.count_if("safety")
    per_study = distinct.groupBy(KEY).agg(
        *[count.alias(name) for name, count in counts.items()], F.array_sort(F.collect_set("country")).alias("countries")
    )
    count = {name: F.coalesce(name, F.lit(0).cast("bigint")).alias(name) for name in counts}
    country_list = F.when(F.size("countries") > 0, F.array_join("countries", ", ")).alias("country_list")
    return (
        studies.select(KEY, "overall_status", "phase", "lead_sponsor_agency")
        .join(per_study, KEY, "left")
        .select(
            KEY, "overall_status", "phase", "lead_sponsor_agency",
            count["arms"], count["interventions"], count["collaborators"], count["sites"], country_list,
            count["outcomes"], count["safety_outcomes"], count["results"],
        )
    )


def publication_catalogue(references: DataFrame, results: DataFrame) -> DataFrame:
    """One row per publication in both citation extracts, with the studies that cite it.

    ``references`` are publications that a study builds on (``cited_by``),
    ``results`` those that report it (``reported_by``).  A citation without PubMed
    id takes the lowest id given with the same text, case and spacing aside; one
    that has none anywhere is a publication of its own.  Stock sentences for
    unpublished studies are left out.
    """
    both = references.select(KEY, "citation", "pmid", F.lit(True).alias("cites")).unionByName(
        results.select(KEY, "citation", "pmid", F.lit(False).alias("cites"))
    )
    rows = (
        both.withColumn("text", folded("citation"))
        .where(F.coalesce(F.col("text") != UNPUBLISHED_CITATION.lower(), F.col("pmid").isNotNull()))
        .groupBy(KEY, "text", "pmid", "cites")
        .agg(F.min("citation").alias("citation"))
    )
    known = rows.where("text IS NOT NULL AND pmid IS NOT NULL").groupBy("text").agg(F.min("pmid").alias("found"))
    filled = join_hot_keys(rows.where("pmid IS NULL"), known, "text", "left").withColumn("pmid", F.col("found")).drop("found")
    publications = rows.where("pmid IS NOT NULL").unionByName(filled)
    # A publication is its PubMed id, or its text where it has none.
    text = F.when(F.col("pmid").isNull(), F.col("text")).alias("text")
    per_study = publications.groupBy("pmid", text, KEY).agg(
        F.min("citation").alias("citation"),
        F.bool_or("cites").alias("cites"),
        F.bool_or(~F.col("cites")).alias("reports"),
    )
    listed = F.col(KEY).isNotNull()
    return (
        per_study.groupBy("pmid", "text")
        .agg(
            F.min("citation").alias("citation"),
            F.count_if(listed & F.col("cites")).alias("cited_by"),
            F.count_if(listed & F.col("reports")).alias("reported_by"),
        )
        .drop("text")
    )


def successive_listings(listings: DataFrame, block: int = SERIALS_PER_BLOCK) -> DataFrame:
    """``(serialid, previous)`` for each listing that follows another of the same study.

    Serial ids are ordered within blocks, and the blocks joined up by their last
    ids, so no task holds all listings of a study.
    """
    ids = listings.select(KEY, "serialid", F.floor(F.col("serialid") / block).alias("block")).distinct()
    inside = ids.withColumn("before", F.lag("serialid").over(Window.partitionBy(KEY, "block").orderBy("serialid")))
    ends = ids.groupBy(KEY, "block").agg(F.min("serialid").alias("serialid"), F.max("serialid").alias("last"))
    across = ends.withColumn("before", F.lag("last").over(Window.partitionBy(KEY).orderBy("block")))
    pairs = inside.select("serialid", "before").unionByName(across.select("serialid", "before"))
    return pairs.where("before IS NOT NULL").withColumnRenamed("before", "previous")


def study_revisions(listings: DataFrame) -> DataFrame:
    """What changed between successive listings of a study: one row per changed column.

    ``listings`` are staged studies; rows that share a ``serialid`` are copies.
    Values are given as text, and null differs from every value.  Only listings
    that have a neighbour are compared, each joined to it by its own id.
    """
    pairs = successive_listings(listings)
    columns = [c for c in listings.columns if c not in LISTING_IDS]
    content = F.struct(*[F.col(c).cast("string").alias(c) for c in columns])
    revised = pairs.select(F.explode(F.array("serialid", "previous")).alias("serialid")).distinct()
    contents = (
        listings.join(revised, "serialid", "left_semi")
        .select("serialid", KEY, content.alias("content"))
        .dropDuplicates(["serialid"])
    )
    earlier = contents.select(F.col("serialid").alias("previous"), F.col("content").alias("old"))
    changes = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col("old")[c].alias("old_value"), F.col("content")[c].alias("new_value")) for c in columns]
    )
    changed = F.filter(changes, lambda change: ~change["old_value"].eqNullSafe(change["new_value"]))
    return pairs.join(contents, "serialid").join(earlier, "previous").select(KEY, "serialid", F.inline(changed))

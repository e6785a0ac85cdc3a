"""Who and where: how drugs, organizations, places and publications fare over the studies.

Unlike the reports over curated child tables, these read all staged child rows of
a study.  Each query first reduces them to distinct pairs of a study and a value
(drug, organization, city), combined map-side, so a study that holds a large
share of a child table brings only its distinct values to the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialspark.functions.joins import join_hot_keys
from trialspark.functions.text import folded
from trialspark.tables import KEY


def _ended(status: str) -> Column:
    return F.col("overall_status") == status


def _completed_share() -> Column:
    """``completed / (completed + terminated)``, null when both are 0."""
    return F.try_divide(F.col("completed").cast("double"), (F.col("completed") + F.col("terminated")).cast("double"))


def drug_innovation_trend(studies: DataFrame, interventions: DataFrame, cohort: DataFrame) -> DataFrame:
    """Drugs tested per start year, and those of them that no earlier year had tested.

    ``studies`` and ``cohort`` are curated, ``interventions`` staged.  Drug names
    are compared without regard to case and spacing; placebos are no drugs.  A new
    drug counts for large companies when a study of its first year is led by a
    sponsor of the cohort.
    """
    sponsors = cohort.select(F.col("sponsor").alias("lead_sponsor_agency"), F.lit(True).alias("large")).where("lead_sponsor_agency IS NOT NULL").distinct()
    dated = studies.where("start_date IS NOT NULL").select(KEY, "lead_sponsor_agency", F.year("start_date").alias("start_year"))
    dated = join_hot_keys(dated, sponsors, "lead_sponsor_agency", "left").select(KEY, "start_year", "large")
    drugs = (
        interventions.where(folded("intervention_type") == "drug")
        .select(KEY, folded("intervention_name").alias("drug"))
        .where(F.col("drug") != "placebo")
        .distinct()
    )
    per_year = dated.join(drugs, KEY).groupBy("drug", "start_year").agg(F.max("large").alias("large"))
    is_new = F.col("start_year") == F.min("start_year").over(Window.partitionBy("drug"))
    return (
        per_year.withColumn("is_new", is_new)
        .groupBy("start_year")
        .agg(
            F.count("*").alias("drugs_tested"),
            F.count_if("is_new").alias("new_drugs"),
            F.count_if(F.col("is_new") & F.col("large")).alias("new_large_company_drugs"),
        )
    )


def organization_track_record(studies: DataFrame, collaborators: DataFrame) -> DataFrame:
    """Completed and terminated studies per organization, as lead sponsor or collaborator.

    ``studies`` are curated, ``collaborators`` staged.  Names that differ only in
    case and spacing are one organization.  A study counts once in ``completed``
    or ``terminated``, whatever parts the organization plays in it.
    """
    known = studies.select(KEY, "lead_sponsor_agency", _ended("Completed").alias("completed"), _ended("Terminated").alias("terminated"))
    leads = known.select(KEY, "completed", "terminated", F.col("lead_sponsor_agency").alias("name"), F.lit(True).alias("leads"))
    partners = collaborators.select(KEY, F.col("collaborator_agency").alias("name"), F.lit(False).alias("leads")).distinct()
    roles = leads.unionByName(known.drop("lead_sponsor_agency").join(partners, KEY)).withColumn("organization", folded("name"))

    # Each role names a study and a spelling; one grouping makes both distinct.
    facts = F.array(
        *[F.struct(F.lit(kind).alias("kind"), F.col(value).alias("value")) for kind, value in (("study", KEY), ("spelling", "name"))]
    )
    distinct = (
        roles.where("organization IS NOT NULL")
        .select("organization", "leads", "completed", "terminated", F.inline(facts))
        .groupBy("organization", "kind", "value")
        .agg(
            F.bool_or("leads").alias("led"),
            F.bool_or(~F.col("leads")).alias("supported"),
            F.bool_or("completed").alias("completed"),
            F.bool_or("terminated").alias("terminated"),
        )
    )
    study = F.col("kind") == "study"
    counted = distinct.groupBy("organization").agg(
        F.count_if(~study).alias("spellings"),
        *[F.count_if(study & F.col(name)).alias(name) for name in ("led", "supported", "completed", "terminated")],
    )
    return counted.withColumn("completed_share", _completed_share())


def location_success(studies: DataFrame, locations: DataFrame) -> DataFrame:
    """Completed and terminated curated studies per city of their staged sites, each study once a city."""
    places = locations.select(KEY, "facility_country", "facility_city").distinct()
    counted = (
        studies.select(KEY, "overall_status")
        .join(places, KEY)
        .groupBy("facility_country", "facility_city")
        .agg(F.count("*").alias("studies"), F.count_if(_ended("Completed")).alias("completed"), F.count_if(_ended("Terminated")).alias("terminated"))
    )
    return counted.withColumn("completed_share", _completed_share())


def unreported_results(studies: DataFrame, results: DataFrame, publications: DataFrame) -> DataFrame:
    """Completed curated studies without posted or published results, per completion year and sponsor class.

    ``results`` are staged result listings and ``publications`` staged citations
    of results; a citation row without text and PubMed id publishes nothing.
    """
    posted = results.select(KEY).distinct().withColumn("posted", F.lit(True))
    published = publications.where("citation IS NOT NULL OR pmid IS NOT NULL").select(KEY).distinct().withColumn("published", F.lit(True))
    completed = studies.where(_ended("Completed") & F.col("completion_date").isNotNull())
    counted = (
        completed.select(KEY, F.year("completion_date").alias("completion_year"), "lead_sponsor_agency_class")
        .join(posted, KEY, "left")
        .join(published, KEY, "left")
        .groupBy("completion_year", "lead_sponsor_agency_class")
        .agg(
            F.count("*").alias("completed"),
            F.count("posted").alias("posted"),
            F.count("published").alias("published"),
            F.count_if(F.col("posted").isNull() & F.col("published").isNull()).alias("unreported"),
        )
    )
    return counted.withColumn("unreported_share", F.col("unreported").cast("double") / F.col("completed"))


def country_withdrawals(removed: DataFrame, locations: DataFrame) -> DataFrame:
    """Per country, the studies that dropped it against those with a site there.

    ``removed`` holds each study's list of dropped countries, ``locations`` all
    staged sites.  A list separates names by ``', '``, which also stands within
    names such as ``Korea, Republic of``.  A study may count in both columns.
    """
    # A comma parts two names unless what follows, up to the next one, ends the name before it.
    names = F.split(folded("country"), "(?s), (?!(?:(?!, ).)*republic of)")
    dropped = removed.select(KEY, F.explode(names).alias("country"), F.lit(True).alias("dropped"))
    sites = locations.select(KEY, folded("facility_country").alias("country"), F.lit(False).alias("dropped"))
    pairs = (
        dropped.unionByName(sites)
        .where(F.col(KEY).isNotNull() & (F.col("country") != ""))
        .groupBy("country", KEY)
        .agg(F.bool_or("dropped").alias("dropped"), F.bool_or(~F.col("dropped")).alias("with_sites"))
    )
    counted = pairs.groupBy("country").agg(
        F.count_if("dropped").alias("dropped"), F.count_if("with_sites").alias("with_sites"), F.count("*").alias("either")
    )
    return counted.select("country", "dropped", "with_sites", (F.col("dropped") / F.col("either")).alias("dropped_share"))


def research_gaps(studies: DataFrame, interventions: DataFrame, cohort: DataFrame) -> DataFrame:
    """How much each condition is studied, by the cohort's large companies and overall.

    ``studies`` and ``cohort`` are curated, ``interventions`` staged.  Conditions
    are compared without regard to case and spacing; a list of several is one.
    A drug study has any intervention of type Drug.
    """
    sponsors = cohort.select(F.col("sponsor").alias("lead_sponsor_agency"), F.col("sponsor").alias("company")).distinct()
    drugs = interventions.where(F.col("intervention_type") == "Drug").select(KEY, F.lit(True).alias("drug")).distinct()
    named = studies.select(KEY, folded("condition").alias("condition"), "lead_sponsor_agency", "start_date", _ended("Completed").alias("completed"))
    known = join_hot_keys(named.where("condition IS NOT NULL"), sponsors, "lead_sponsor_agency", "left").join(drugs, KEY, "left")
    # One row per condition and company first, so that a common condition is counted by many tasks.
    parts = known.groupBy("condition", "company").agg(
        F.count("*").alias("studies"), F.count_if(F.col("completed") & F.col("drug")).alias("drugs"), F.max("start_date").alias("latest")
    )
    return parts.groupBy("condition").agg(
        F.sum("studies").alias("studies"),
        F.coalesce(F.sum(F.when(F.col("company").isNotNull(), F.col("studies"))), F.lit(0)).alias("large_company_studies"),
        F.count("company").alias("large_companies"),
        F.sum("drugs").alias("completed_drug_studies"),
        F.max("latest").alias("latest_start"),
    )


#: Columns of a place from the widest to the narrowest, and what a subtotal over each is called.
PLACE_LEVELS = {"country": "facility_country", "state": "facility_state", "city": "facility_city"}


def site_subtotals(locations: DataFrame) -> DataFrame:
    """Studies and site records per city, state and country and overall, in one result.

    ``level`` says what a row adds up; narrower columns are null in it.  A study
    counts once in each row, though it has sites in many cities of a country, so
    subtotals are not sums of the rows below.  All levels come from one grouping
    of staged sites by place and study.  Sites without a registry number count
    as site records only.
    """
    columns = list(PLACE_LEVELS.values())
    per_place = locations.groupBy(KEY, *columns).agg(F.count("*").alias("sites"))

    def up_to(depth: int) -> Column:
        kept = [F.col(c) if i < depth else F.lit(None).cast("string") for i, c in enumerate(columns)]
        return F.struct(F.lit(["all", *PLACE_LEVELS][depth]).alias("level"), *[k.alias(c) for k, c in zip(kept, columns, strict=True)])

    levels = F.inline(F.array(*[up_to(depth) for depth in range(len(columns) + 1)]))
    per_study = per_place.select(KEY, "sites", levels).groupBy("level", *columns, KEY).agg(F.sum("sites").alias("sites"))
    return per_study.groupBy("level", *columns).agg(F.count(KEY).alias("studies"), F.sum("sites").alias("sites"))


def sponsor_record_at_start(studies: DataFrame) -> DataFrame:
    """What each curated study's lead sponsor had behind it on the day the study started.

    ``completed`` and ``terminated`` count the sponsor's studies of that status
    with an earlier completion date.  Ends are added up per sponsor and day, and
    a start reads the sum of the days before it, so a sponsor's studies are never
    compared with each other.  Studies without a sponsor or start date are left out.
    """
    ends = studies.where(_ended("Completed") | _ended("Terminated")).select(
        "lead_sponsor_agency", F.col("completion_date").alias("day"), _ended("Completed").cast("long").alias("completed"), _ended("Terminated").cast("long").alias("terminated")
    )
    started = studies.where("lead_sponsor_agency IS NOT NULL AND start_date IS NOT NULL")
    starts = started.select("lead_sponsor_agency", F.col("start_date").alias("day"), F.lit(0).alias("completed"), F.lit(0).alias("terminated"))
    per_day = ends.unionByName(starts).where("day IS NOT NULL").groupBy("lead_sponsor_agency", "day")
    per_day = per_day.agg(F.sum("completed").alias("completed"), F.sum("terminated").alias("terminated"))
    before = Window.partitionBy("lead_sponsor_agency").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    record = per_day.select(
        F.struct("lead_sponsor_agency", "day").alias("start"),
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("completed", "terminated")],
    )
    asked = started.select(KEY, "lead_sponsor_agency", "start_date", "overall_status", F.struct("lead_sponsor_agency", F.col("start_date").alias("day")).alias("start"))
    found = asked.join(record, "start").drop("start")
    return found.withColumn("completed_share", _completed_share())

"""Which studies end terminated rather than completed?

A random forest over registry fields, trained and scored with Spark ML so
features, fitting and scoring all run as distributed DataFrame jobs.  Shallow
trees capture the interplay of phase, enrollment and late registration that a
linear model misses, and a forest grows all its trees in the same passes over
the data, so it needs far fewer Spark jobs than boosting.  Studies
labelled ``Completed`` (0) or ``Terminated`` (1) are split by registry number:
numbers ending in 0 or 1 are held out for scoring, the rest train the model.
Features never include the status itself.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialspark.session import ensure_checkpoint_dir
from trialspark.tables import KEY

CATEGORICAL = ("phase", "lead_sponsor_agency_class", "study_type", "enrollment_type", "intervention_type")
NUMERIC = (
    "log_enrollment",
    "enrollment_missing",
    "registration_lag",
    "late_registration",
    "planned_days",
    "start_year",
    "number_of_arms",
    "has_collaborator",
    "sites",
    "arms",
)


def is_held_out(key: Column) -> Column:
    """Registry numbers ending in 0 or 1 are the test set."""
    return F.substring(key, -1, 1).isin("0", "1")


def labelled_studies(studies: DataFrame) -> DataFrame:
    status = F.col("overall_status")
    chosen = studies.where(status.isin("Completed", "Terminated"))
    return chosen.withColumn("label", F.when(status == F.lit("Terminated"), 1).otherwise(0))


def _days(later: str, earlier: str) -> Column:
    return F.datediff(F.col(later), F.col(earlier)).cast("double")


def termination_features(
    studies: DataFrame,
    interventions: DataFrame,
    collaborators: DataFrame,
    locations: DataFrame,
    arm_groups: DataFrame,
) -> DataFrame:
    """One row per labelled study with its label and model inputs."""
    base = labelled_studies(studies)
    lag = F.coalesce(_days("first_received_date", "start_date"), F.lit(0.0))
    features = base.select(
        KEY,
        "label",
        *[F.coalesce(F.col(c), F.lit("missing")).alias(c) for c in CATEGORICAL if c != "intervention_type"],
        F.coalesce(F.log1p(F.col("enrollment").cast("double")), F.lit(0.0)).alias("log_enrollment"),
        F.col("enrollment").isNull().cast("double").alias("enrollment_missing"),
        lag.alias("registration_lag"),
        F.coalesce((F.col("first_received_date") > F.col("completion_date")).cast("double"), F.lit(0.0)).alias(
            "late_registration"
        ),
        F.coalesce(_days("completion_date", "start_date"), F.lit(0.0)).alias("planned_days"),
        F.coalesce(F.year("start_date").cast("double"), F.lit(0.0)).alias("start_year"),
        F.coalesce(F.col("number_of_arms").cast("double"), F.lit(0.0)).alias("number_of_arms"),
    )
    kinds = interventions.select(KEY, F.col("intervention_type").alias("kind"))
    features = features.join(kinds, KEY, "left").withColumn(
        "intervention_type", F.coalesce(F.col("kind"), F.lit("missing"))
    ).drop("kind")
    partnered = collaborators.select(KEY).distinct().withColumn("has_collaborator", F.lit(1.0))
    features = features.join(partnered, KEY, "left").fillna(0.0, ["has_collaborator"])
    for listed, name in ((locations, "sites"), (arm_groups, "arms")):
        counted = listed.groupBy(KEY).agg(F.count(F.lit(1)).cast("double").alias(name))
        features = features.join(counted, KEY, "left").fillna(0.0, [name])
    return features


def termination_pipeline() -> Pipeline:
    indexer = StringIndexer(
        inputCols=list(CATEGORICAL), outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL],
        outputCols=[f"{c}_vec" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in CATEGORICAL] + list(NUMERIC), outputCol="features"
    )
    model = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=100, maxDepth=5, seed=7
    )
    return Pipeline(stages=[indexer, encoder, assembler, model])


def predict_termination(
    studies: DataFrame,
    interventions: DataFrame,
    collaborators: DataFrame,
    locations: DataFrame,
    arm_groups: DataFrame,
) -> DataFrame:
    """Train on labelled studies outside the held-out set; score the held-out ones.

    Returns ``(nct_number, label, terminated_probability)`` per held-out study.
    """
    ensure_checkpoint_dir(studies.sparkSession)
    features = termination_features(studies, interventions, collaborators, locations, arm_groups).checkpoint()
    train = features.where(~is_held_out(F.col(KEY)))
    test = features.where(is_held_out(F.col(KEY)))
    fitted = termination_pipeline().fit(train)
    scored = fitted.transform(test)
    return scored.select(
        KEY,
        F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].cast("double").alias("terminated_probability"),
    )


def area_under_roc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``terminated_probability`` against ``label``."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="terminated_probability", labelCol="label", metricName="areaUnderROC"
    )
    return evaluator.evaluate(scored.withColumn("label", F.col("label").cast("double")))

"""Predict CBC result turnaround time, so staff know which report run will include a result."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    expm1,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
)

from labcohort.functions.times import interval, seconds_between
from labcohort.models.holdout import split_by_time, training_rows
from labcohort.operators.filters import filter_allowlist
from labcohort.operators.joins import join_sparse_lookup, null_safe_join
from labcohort.plans.results import get_first_acceptances
from labcohort.sources.lab import Lab
from labcohort.sources.tables import Source
from labcohort.storage.scratch import resolve_output_folder, stage
from labcohort.study import CBC, DEFAULT_STUDY, MAX_WINDOW_DURATION, Study

# L2 regularization halves the effect of a feature with this many examples, damping rare codes.
_SHRINKAGE = 10.0
# Offset applied before the log transform, so near-zero turnaround times do not dominate the fit.
_LOG_SCALE_SECONDS = 60.0


def turnaround_prediction(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    *,
    test_from_utc: datetime,
    output: str | None = None,
) -> DataFrame:
    """Train a turnaround model, save it to ``output``, and score all labeled examples.

    Turnaround (receipt to acceptance) is modeled as a product of factors for procedure, assay,
    facility, unit and hour of receipt. The model is fitted on a log scale, so it approximates the
    median. Turnaround times that are negative or exceed the maximum reporting window are excluded.
    """
    lab = Lab(spark, source, study)
    received_at = col("in_lab_dt_tm")
    accepted_at = col("accepted_utc")
    turnarounds = null_safe_join(
        _load_cbc_charges(lab), get_first_acceptances(lab), ["result_id"]
    )
    turnarounds = turnarounds.filter(
        accepted_at.between(received_at, received_at + interval(MAX_WINDOW_DURATION))
    )
    examples = stage(
        _add_features(lab, turnarounds).select(
            "charge_event_id",
            split_by_time("accepted_utc", test_from_utc).alias("split"),
            seconds_between(received_at, accepted_at).alias("actual_seconds"),
            "factors",
        )
    )
    model = _fit(training_rows(examples))
    model.save(resolve_output_folder(spark, output, "turnaround_model"))
    return _predict(model, examples).select(
        "charge_event_id", "split", "actual_seconds", "predicted_seconds"
    )


def score_charges(lab: Lab, model_path: str) -> DataFrame:
    """Return ``predicted_seconds`` for each received CBC charge, using a saved model."""
    scored = _predict(
        PipelineModel.load(model_path), _add_features(lab, _load_cbc_charges(lab))
    )
    return scored.select("charge_event_id", "predicted_seconds")


def _load_cbc_charges(lab: Lab) -> DataFrame:
    charges = filter_allowlist(lab.table("charge_event"), "catalog_cd", lab.codes(CBC))
    required_cols = [
        "charge_event_id",
        "result_id",
        "encntr_id",
        "catalog_cd",
        "patient_fac_cd",
        "in_lab_dt_tm",
    ]
    return charges.filter(isnotnull("in_lab_dt_tm")).select(*required_cols).distinct()


def _add_features(lab: Lab, charges: DataFrame) -> DataFrame:
    """Add ``factors``, an array of tokens such as ``hour=7``. A null code is its own category."""
    hour = F.hour(lab.local("in_lab_dt_tm"))
    features = {
        "procedure": [col("catalog_cd")],
        "assay": [col("task_assay_cd")],
        "facility": [col("patient_fac_cd")],
        "unit": [col("unit_cd")],
        "hour": [hour],
        "procedure_hour": [col("catalog_cd"), hour],
    }
    tokens = [concat_ws("=", lit(name), *values) for name, values in features.items()]
    enriched = join_sparse_lookup(
        charges, lab.table("lab_result"), "result_id", "charge_event_id"
    )
    return enriched.join(lab.units(), "encntr_id", "left").withColumn(
        "factors", array(*tokens)
    )


def _fit(examples: DataFrame) -> PipelineModel:
    num_examples = examples.count()
    if num_examples == 0:
        examples = examples.sparkSession.range(1, numPartitions=1).select(
            lit(["none"]).alias("factors"), lit(0).alias("actual_seconds")
        )
    stages = [
        CountVectorizer(inputCol="factors", outputCol="features"),
        LinearRegression(
            regParam=_SHRINKAGE / max(num_examples, 1), standardization=False
        ),
    ]
    return Pipeline(stages=stages).fit(
        examples.withColumn("label", log1p(col("actual_seconds") / _LOG_SCALE_SECONDS))
    )


def _predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    seconds = greatest(expm1("prediction") * _LOG_SCALE_SECONDS, lit(0.0))
    max_seconds = lit(MAX_WINDOW_DURATION.total_seconds())
    return model.transform(df).withColumn(
        "predicted_seconds", least(seconds, max_seconds)
    )

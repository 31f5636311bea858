"""Predict which blood specimens will have a micro order, so hematology can retain them longer."""

from datetime import datetime, timedelta
from math import log1p, tau

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, greatest, hour, isnull, least, lit, sin

from labcohort.models.holdout import split_by_time, training_rows
from labcohort.models.logistic import LogisticModel, fit_logistic
from labcohort.operators.joins import null_safe_join
from labcohort.operators.proximity import flag_within_gap
from labcohort.plans.charges import RECEIPT_KEY, get_receipt_charges, receipts
from labcohort.sources.lab import Lab
from labcohort.sources.tables import Source
from labcohort.specimens.panel import build_cbc_panels
from labcohort.storage.scratch import resolve_output_folder, stage
from labcohort.study import CBC, DEFAULT_STUDY, MICRO, Study

# Spline knots for cell counts (10^9/L). Both low and elevated counts are associated with
# infection, so a single linear term is not enough. Risk is constant beyond the outer knots.
_KNOTS = {"wbc": (0, 2, 4, 8, 11, 15, 40), "anc": (0, 0.5, 1.5, 5, 8, 12, 30)}
_UNIT_HASH_BUCKETS = 256


def micro_order_likelihood(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    *,
    within: timedelta = timedelta(hours=6),
    test_from_utc: datetime,
    output: str | None = None,
) -> DataFrame:
    """Fit a logistic model, save it to ``output``, and score every blood specimen.

    The label is true if a micro specimen for the same person and unit was received up to ``within``
    before or after. The features are the unit, the time of day, and the white cell and neutrophil
    counts, which may be missing.
    """
    lab = Lab(spark, source, study)
    micro_charges = get_receipt_charges(lab, [MICRO])
    labelled = flag_within_gap(
        _load_specimens(lab),
        micro_charges,
        ["person_id", "unit_cd"],
        "received_utc",
        within,
        "label",
    )
    examples = stage(
        labelled.withColumn("split", split_by_time("received_utc", test_from_utc))
    )
    examples = _add_features(lab, examples)
    model = fit_logistic(training_rows(examples))
    model.save(resolve_output_folder(spark, output, "micro_order_model"))
    return model.transform(examples).select(
        *RECEIPT_KEY, "split", "label", "probability"
    )


def score_specimens(lab: Lab, model_path: str) -> DataFrame:
    """Return a saved model's ``probability`` for each of the laboratory's blood specimens."""
    model = LogisticModel.load(model_path)
    scored = model.transform(_add_features(lab, _load_specimens(lab)))
    return scored.select(*RECEIPT_KEY, "probability")


def _load_specimens(lab: Lab) -> DataFrame:
    panels = build_cbc_panels(lab).withColumnRenamed("patient_id", "person_id")
    return null_safe_join(
        receipts(lab, [CBC]), panels, ["person_id", "accession_nbr"], "left"
    )


def _add_features(lab: Lab, specimens: DataFrame) -> DataFrame:
    hour_angle = hour(lab.local("received_utc")) * (tau / 24)
    numeric_features = {"day_sin": sin(hour_angle), "day_cos": cos(hour_angle)}
    for column, knots in _KNOTS.items():
        numeric_features[f"{column}_missing"] = isnull(column)
        for index, (low, high) in enumerate(zip(knots, knots[1:])):
            numeric_features[f"{column}_{index}"] = _log_scale(column, low, high)
    hasher = FeatureHasher(
        inputCols=["unit_cd"],
        categoricalCols=["unit_cd"],
        outputCol="unit",
        numFeatures=_UNIT_HASH_BUCKETS,
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "unit"], outputCol="features"
    )
    return assembler.transform(
        hasher.transform(specimens.withColumns(numeric_features))
    )


def _log_scale(column: str, low: float, high: float) -> Column:
    """Clip a count to ``low`` and ``high`` and log-scale it to [0, 1]. Nulls map to 0."""
    clipped = least(greatest(col(column).cast("double"), lit(low)), lit(high))
    return (F.log1p(clipped) - log1p(low)) / (log1p(high) - log1p(low))

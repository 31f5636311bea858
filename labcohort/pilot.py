"""Analyses for the study's three-week pilot, pinned to its dates for reproducibility.

The underlying jobs have no hard-coded dates: they take them as arguments or use the current time.
No other part of the library depends on this module.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from labcohort.analytics import turnaround
from labcohort.identity import mrn
from labcohort.models import forecast, micro_likelihood, waiting_time
from labcohort.plans import aliases, analyst_sql, report, steps
from labcohort.sources.tables import Source

# New York local time.
START = datetime(2024, 2, 26)
END = datetime(2024, 3, 17, 23, 59, 59)
SCHEDULED_LAUNCH = datetime(2024, 3, 10, 10, 30)
NOTEBOOK_LAUNCH = datetime(2024, 3, 10, 12, 0)
LAST_WEEK = date(2024, 3, 11)

# UTC equivalents, for jobs that operate on stored timestamps.
START_UTC = datetime(2024, 2, 26, 5)
AFTER_END_UTC = datetime(2024, 3, 18, 4)
SCHEDULED_LAUNCH_UTC = datetime(2024, 3, 10, 14, 30)
LAST_WEEK_UTC = datetime(2024, 3, 11, 4)


def cohort_report(spark: SparkSession, source: Source) -> DataFrame:
    """Run the scheduled report for the morning of the daylight saving time (DST) transition."""
    return report.cohort_report(spark, source, launched_at=SCHEDULED_LAUNCH)


def cohort_report_notebook(spark: SparkSession, source: Source) -> DataFrame:
    """Run the interactive report as of noon on the day of the DST transition."""
    return report.cohort_report_notebook(spark, source, launched_at=NOTEBOOK_LAUNCH)


def mrn_in_force(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's MRN as of the scheduled launch."""
    return aliases.mrn_in_force(spark, source, at_utc=SCHEDULED_LAUNCH_UTC)


def mrn_at_receipt(spark: SparkSession, source: Source) -> DataFrame:
    """Return each charge's MRN as of receipt and as of the end of the pilot."""
    return mrn.mrn_at_receipt(spark, source, report_utc=AFTER_END_UTC)


def charges_in_period(spark: SparkSession, source: Source) -> DataFrame:
    """Return the charges received during the pilot."""
    return steps.charges_in_period(spark, source, start=START, end=END)


def daily_procedure_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the pilot's charges by day and procedure."""
    return analyst_sql.daily_procedure_counts(spark, source, start=START, end=END)


def report_sql_with_helpers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the decoded result versions for the pilot's charges."""
    return analyst_sql.report_sql_with_helpers(
        spark, source, start_date=START, end_date=END
    )


def study_census_sql(spark: SparkSession, source: Source) -> DataFrame:
    """Count the pilot's micro orders by location, procedure and day."""
    return analyst_sql.study_census_sql(spark, source, start_date=START, end_date=END)


def pending_result_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Return the backlog of results awaiting acceptance at each hour of the pilot."""
    hour_range = {"first_hour_utc": START_UTC, "last_hour_utc": AFTER_END_UTC}
    return turnaround.pending_result_backlog(spark, source, **hour_range)


def receipt_volume_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast the final week's receipt volume from the preceding two weeks."""
    return forecast.receipt_volume_forecast(spark, source, first_day=LAST_WEEK)


def micro_order_likelihood(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the probability of a micro order, holding out the final week for testing."""
    return micro_likelihood.micro_order_likelihood(
        spark, source, test_from_utc=LAST_WEEK_UTC
    )


def turnaround_prediction(spark: SparkSession, source: Source) -> DataFrame:
    """Predict result turnaround time, holding out the final week for testing."""
    return waiting_time.turnaround_prediction(
        spark, source, test_from_utc=LAST_WEEK_UTC
    )

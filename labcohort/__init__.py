"""Spark-based cohort reporting for hospital laboratory data."""

from labcohort.sources.lab import Lab
from labcohort.study import Study

__all__ = ["Lab", "Study"]

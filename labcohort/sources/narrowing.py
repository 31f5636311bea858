"""Prefiltering of large tables to the rows referenced by a small set of charges.

A single report or micro-batch needs a small fraction of the history and should not shuffle it all.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from labcohort.operators.prefilter import IdPrefilter
from labcohort.operators.sizing import fits_one_task
from labcohort.sources.tables import Source, resolve_reader

PATIENT_TABLES = ("person", "alias_history", "encounter")
RESULT_TABLES = ("lab_result", "perform_result", "text_store")

# Maps each table to its join key and the foreign key that references it.
_JOIN_KEYS_BY_TABLE = {
    "person": ("person_id", "patient_id"),
    "alias_history": ("person_id", "patient_id"),
    "encounter": ("encntr_id", "encntr_id"),
    "lab_result": ("result_id", "result_id"),
    "perform_result": ("result_id", "result_id"),
    "text_store": ("long_text_id", "long_text_id"),
}


class PrefilteredSource:
    """A source that prefilters ``tables`` to a superset of the rows ``charges`` reference."""

    def __init__(self, base: Source, charges: DataFrame, tables: Collection[str]):
        self._base = resolve_reader(base)
        self._charges = charges
        self._tables = tables
        self._filters: dict[str, IdPrefilter] = {}

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a table from the base source, prefiltering it if it is large enough to benefit."""
        df = self._base.read(spark, name)
        if name not in self._tables or fits_one_task(df):
            return df
        join_key, foreign_key = _JOIN_KEYS_BY_TABLE[name]
        if foreign_key not in self._filters:
            referencing_df = (
                self.read(spark, "perform_result")
                if name == "text_store"
                else self._charges
            )
            self._filters[foreign_key] = IdPrefilter(referencing_df, foreign_key)
        return self._filters[foreign_key].apply(df, join_key)

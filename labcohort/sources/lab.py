"""Access to a laboratory's source tables under a study's configuration."""

from collections.abc import Collection, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from labcohort.functions import ColumnOrName
from labcohort.functions.times import local_date, local_to_utc, utc_to_local
from labcohort.operators.filters import Codes, filter_time_window
from labcohort.sources.narrowing import PrefilteredSource
from labcohort.sources.schemas import RECEIPT_DATE
from labcohort.sources.tables import OverlaySource, Source, scan_relation
from labcohort.study import CODE_LISTS, DEFAULT_STUDY, Study

# Code lists up to this size are inlined as literals, which enables predicate pushdown.
MAX_LITERAL_CODES = 2_000


class Lab:
    """Job context holding a session, a source and a study. Tables are opened lazily."""

    def __init__(
        self, spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
    ):
        self.spark = spark
        self.source = source
        self.study = study
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str, where: Column | None = None) -> DataFrame:
        """Read a source table with its declared schema, converting empty strings to null."""
        if where is not None:
            return scan_relation(
                self.spark, self.source, name, lambda df: df.filter(where)
            )
        if name not in self._opened:
            self._opened[name] = scan_relation(self.spark, self.source, name)
        return self._opened[name]

    def with_tables(self, **tables: DataFrame) -> "Lab":
        """Return a copy with some tables overridden, e.g. the charges with a single batch."""
        return Lab(self.spark, OverlaySource(self.source, tables), self.study)

    def narrowed_to(self, charges: DataFrame, tables: Collection[str]) -> "Lab":
        """Return a copy with ``tables`` prefiltered to roughly the rows ``charges`` reference."""
        return Lab(
            self.spark, PrefilteredSource(self.source, charges, tables), self.study
        )

    def charges(self) -> DataFrame:
        """Return ``charge_event`` with ``receipt_date``, derived unless stored as a partition."""
        return self._dated(self.table("charge_event"))

    def charges_between(
        self, start: Column, end: Column, zone: str | None = None
    ) -> DataFrame:
        """Return the charges received in a time range, pruning files and partitions outside it.

        Both bounds are inclusive and expressed in ``zone``, which defaults to the study's.
        """
        zone = zone or self.study.zone

        def filter_to_period(df: DataFrame) -> DataFrame:
            return filter_time_window(df, "in_lab_dt_tm", start, end, zone)

        charges = self._dated(
            scan_relation(self.spark, self.source, "charge_event", filter_to_period)
        )
        date_bounds = [
            local_date(local_to_utc(bound, zone), self.study.zone)
            for bound in (start, end)
        ]
        return charges.filter(col(RECEIPT_DATE).between(*date_bounds))

    def units(self) -> DataFrame:
        """Return each encounter's care unit as ``encntr_id`` and ``unit_cd``."""
        encounters = self.table("encounter")
        return encounters.select("encntr_id", col("loc_nurse_unit_cd").alias("unit_cd"))

    def codes(self, list_name: str) -> Codes:
        """Return a study code list as values, or as a DataFrame to join if too long to inline."""
        return self._code_lists[list_name]

    def listed_codes(self, list_name: str) -> Collection[int]:
        """Collect a code list of any size to the driver, for queries that need literal values."""
        codes = self.codes(list_name)
        return (
            {code for (code,) in codes.collect()}
            if isinstance(codes, DataFrame)
            else codes
        )

    def local(self, utc: ColumnOrName) -> Column:
        """Convert a UTC timestamp to the laboratory's local time."""
        return utc_to_local(utc, self.study.zone)

    def _dated(self, charges: DataFrame) -> DataFrame:
        metadata = (
            charges.schema[RECEIPT_DATE].metadata
            if RECEIPT_DATE in charges.columns
            else {}
        )
        if "zone" not in metadata:
            return charges.withColumn(
                RECEIPT_DATE, local_date("in_lab_dt_tm", self.study.zone)
            )
        if metadata["zone"] != self.study.zone:
            raise ValueError(
                f"the charges were stored for {metadata['zone']}, not {self.study.zone}"
            )
        return charges

    @cached_property
    def _code_lists(self) -> Mapping[str, Codes]:
        if self.study.code_lists is not None:
            return self.study.code_lists
        study_codes = self.table(
            "study_code", col("list_name").isin(*CODE_LISTS)
        ).dropna()
        rows = study_codes.take(MAX_LITERAL_CODES + 1)

        def load_code_list(name: str) -> Codes:
            if len(rows) <= MAX_LITERAL_CODES:
                return {row.code_value for row in rows if row.list_name == name}
            codes = (
                study_codes.filter(col("list_name") == name)
                .select("code_value")
                .distinct()
            )
            values = {code for (code,) in codes.take(MAX_LITERAL_CODES + 1)}
            return values if len(values) <= MAX_LITERAL_CODES else codes

        return {name: load_code_list(name) for name in CODE_LISTS}

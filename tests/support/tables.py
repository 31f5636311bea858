"""Builders for small lab test datasets. All names, numbers and addresses are synthetic."""

from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from itertools import count
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq

from labcohort.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,6)": pa.decimal128(18, 6),
    "array<string>": pa.list_(pa.string()),
}

_BASE_ID = 3_000_000_000
WARD_A, WARD_B, WARD_A_ANNEX, UNNAMED_WARD, OTHER_WARD = range(
    _BASE_ID + 100, _BASE_ID + 105
)
CBC, CBC_TWIN, CULTURE, SWAB, OTHER_TEST = range(_BASE_ID + 200, _BASE_ID + 205)
SECTION, OTHER_SECTION = range(_BASE_ID + 300, _BASE_ID + 302)
WBC, WBC_TWIN, ANC, PLATELETS = range(_BASE_ID + 400, _BASE_ID + 404)
MAIN_SITE, OTHER_SITE = range(_BASE_ID + 500, _BASE_ID + 502)
VERIFIED, AUTOVERIFIED, CORRECTED, PENDING, LOWER_CASE, OTHER_SET = range(
    _BASE_ID + 600, _BASE_ID + 606
)
RESULT_TYPE = {number: _BASE_ID + 700 + number for number in range(1, 12)}
DETECTED, ANALYZER, OTHER_ANALYZER = range(_BASE_ID + 800, _BASE_ID + 803)
DEFAULT_RANGE = 1

CODE_VALUE_ROWS = [
    dict(zip(SCHEMAS["code_value"], row))
    for row in [
        (WARD_A, 1, None, "Ward A"),
        (WARD_A_ANNEX, 1, None, "Ward A"),
        (WARD_B, 1, None, "Ward B"),
        (OTHER_WARD, 1, None, "Other ward"),
        (CBC, 2, None, "CBC"),
        (CBC_TWIN, 2, None, "CBC"),
        (CULTURE, 2, None, "Blood culture"),
        (SWAB, 2, None, "Swab"),
        (SECTION, 3, None, "Bench"),
        (OTHER_SECTION, 3, "", ""),
        (WBC, 4, "WBC", "White cells"),
        (WBC_TWIN, 4, "WBC", "White cells"),
        (ANC, 4, "ANC", "Neutrophils"),
        (PLATELETS, 4, "PLT", "Platelets"),
        (VERIFIED, 1901, "VERIFIED", "Verified"),
        (AUTOVERIFIED, 1901, "AUTOVERIFIED", "Autoverified"),
        (CORRECTED, 1901, "CORRECTED", "Corrected"),
        (PENDING, 1901, "PENDING", "Pending"),
        (LOWER_CASE, 1901, "verified", "Verified"),
        (OTHER_SET, 6, "VERIFIED", "Verified"),
        (DETECTED, 8, None, "Detected"),
        *[
            (code, 7, str(number), f"Type {number}")
            for number, code in RESULT_TYPE.items()
        ],
    ]
]
CODE_LISTS = {
    "unit": [WARD_A, WARD_B, WARD_A_ANNEX, UNNAMED_WARD],
    "cbc": [CBC, CBC_TWIN],
    "micro": [CULTURE, SWAB],
    "assay": [0, WBC, WBC_TWIN, ANC],
    "facility": [0, MAIN_SITE],
}


def at(time_str, day="2024-03-05"):
    """Parse a naive datetime. A time with no date uses `day`, by default the date most tests use."""
    return datetime.fromisoformat(time_str if " " in time_str else f"{day} {time_str}")


def local_to_utc(local_time, day="2024-03-05"):
    """Convert a New York local time to naive UTC, as stored in the source tables."""
    local_dt = at(local_time, day).replace(tzinfo=ZoneInfo("America/New_York"))
    return local_dt.astimezone(timezone.utc).replace(tzinfo=None)


def write_rows(path, table_name, rows):
    """Write dict rows to a single Parquet file. Omitted columns are written as null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in SCHEMAS[table_name].items()]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(output_dir, tables):
    """Write all source tables, empty where no rows are given, and return the directory path."""
    for name in SCHEMAS:
        write_rows(f"{output_dir}/{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


class LabDataBuilder:
    """Builder for source tables whose rows pass every report filter by default."""

    def __init__(self, root):
        self._root = root
        self._ids = count(5_000_000_001)
        self.tables = defaultdict(list)
        self.tables["code_value"] += CODE_VALUE_ROWS
        for name, codes in CODE_LISTS.items():
            self.tables["study_code"] += [
                {"list_name": name, "code_value": code} for code in codes
            ]
        self.range(DEFAULT_RANGE, 3, "4", "11")

    def write(self):
        """Write a snapshot of the tables to a new directory and return its path."""
        return write_tables(self._root / str(next(self._ids)), self.tables)

    def add(self, table_name, **row):
        """Append a row to the given table and return the row."""
        self.tables[table_name].append(row)
        return row

    def person(self, name="DOE, JO", mrn="0042"):
        """Add a person and, unless `mrn` is None, an open-ended MRN alias. Return the person ID."""
        person_id = self.add(
            "person", person_id=next(self._ids), name_full_formatted=name
        )["person_id"]
        if mrn is not None:
            self.alias(person_id, mrn, datetime(2020, 1, 1))
        return person_id

    def alias(self, person, value, start, end=None, alias_type="MRN"):
        """Add an alias history record for a person."""
        row = (next(self._ids), person, alias_type, value, start, end)
        self.add("alias_history", **dict(zip(SCHEMAS["alias_history"], row)))

    def range(self, range_id, indicator, low, high, instrument=ANALYZER, assay=WBC):
        """Add a reference range."""
        row = (
            range_id,
            indicator,
            low and Decimal(low),
            high and Decimal(high),
            instrument,
            assay,
        )
        self.add(
            "reference_range_factor",
            **dict(zip(SCHEMAS["reference_range_factor"], row)),
        )

    def run(self, launched_at, entry_point="script", recipients=None):
        """Add a report run and return its ID. Run IDs start at 1."""
        row = (len(self.tables["report_run"]) + 1, launched_at, entry_point, recipients)
        return self.add("report_run", **dict(zip(SCHEMAS["report_run"], row)))["run_id"]

    def charge(self, person, local_time, procedure, unit=WARD_A, **columns):
        """Add a charge on a new encounter, received at `local_time` and posted a minute later."""
        encounter = self.add(
            "encounter", encntr_id=next(self._ids), loc_nurse_unit_cd=unit
        )
        charge_id = next(self._ids)
        defaults = {
            "charge_event_id": charge_id,
            "patient_id": person,
            "encntr_id": encounter["encntr_id"],
            "accession_nbr": f"2024065{charge_id % 10**8:08}",
            "in_lab_dt_tm": local_to_utc(local_time),
            "catalog_cd": procedure,
            "activity_type_cd": SECTION,
            "patient_fac_cd": MAIN_SITE,
            "posted_dt_tm": local_to_utc(local_time) + timedelta(minutes=1),
        }
        return self.add("charge_event", **(defaults | columns))

    def micro(self, person, local_time, procedure=CULTURE, **columns):
        """Add a microbiology order."""
        return self.charge(person, local_time, procedure, **columns)

    def cbc(
        self,
        person,
        local_time,
        value="7.5",
        assay=WBC,
        procedure=CBC,
        version=None,
        **columns,
    ):
        """Add a CBC charge with a result verified ten minutes after receipt."""
        result_id = self.add(
            "lab_result", result_id=next(self._ids), task_assay_cd=assay
        )["result_id"]
        version_defaults = {
            "perform_dt_tm": local_to_utc(local_time) + timedelta(minutes=10)
        }
        self.version(result_id, value, **(version_defaults | (version or {})))
        return self.charge(
            person, local_time, procedure, result_id=result_id, **columns
        )

    def version(self, result_id, value=None, **columns):
        """Add a version of a result."""
        defaults = {
            "perform_result_id": next(self._ids),
            "result_id": result_id,
            "result_status_cd": VERIFIED,
            "result_type_cd": RESULT_TYPE[3],
            "reference_range_factor_id": DEFAULT_RANGE,
            "service_resource_cd": ANALYZER,
            "long_text_id": 0,
            "result_value_numeric": value and Decimal(value),
            "perform_dt_tm": local_to_utc("09:00"),
        }
        return self.add("perform_result", **(defaults | columns))

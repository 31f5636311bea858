"""Study configuration: time zone, reporting windows, code lists and patient matching."""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass, fields
from datetime import time, timedelta
from typing import Any

CBC = "cbc"
MICRO = "micro"
KINDS = (CBC, MICRO)
CODE_LISTS = ("unit", CBC, MICRO, "assay", "facility")

# From the late start to midnight. No report pairs events further apart, so jobs without
# reporting windows use this as their default maximum time gap.
MAX_WINDOW_DURATION = timedelta(hours=14)


@dataclass(frozen=True)
class Study:
    """Configuration of a cohort study.

    Attributes:
        zone: IANA name of the laboratory's time zone. Stored timestamps are UTC.
        early_start: Local window start time for reports launched before the cutoff.
        late_start: Local window start time for reports launched at or after the cutoff.
        cutoff: Cutoff time for scheduled runs.
        notebook_cutoff: Cutoff time for runs launched from an interactive session.
        code_lists: Codes by list name (see ``CODE_LISTS``). When None, the lists come from the
            ``study_code`` table.
        status_code_set: Dictionary code set that holds result statuses.
        accepted_meanings: Status meanings that make a result version reportable.
        match_on_person: Pair tests only within one person record. By default the join key is name,
            MRN and location, which also matches different patients with the same name and no MRN.
        title: Prefix of each message's subject.
        file_prefix: Prefix of each report's file name.
        message_rows: Maximum number of rows in a message body. Attachments contain all rows.
    """

    zone: str = "America/New_York"
    early_start: time = time(4, 0)
    late_start: time = time(10, 0)
    cutoff: time = time(10, 36)
    notebook_cutoff: time = time(13, 36)
    code_lists: Mapping[str, Collection[int]] | None = None
    status_code_set: int = 1901
    accepted_meanings: tuple[str, ...] = ("VERIFIED", "AUTOVERIFIED", "CORRECTED")
    match_on_person: bool = False
    title: str = "Patients with CBC and Micro Test"
    file_prefix: str = "cohort_"
    message_rows: int = 500

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[\w/+:-]+", self.zone):
            raise ValueError(f"not a time zone name: {self.zone!r}")
        if self.code_lists is None:
            return
        missing = [name for name in CODE_LISTS if name not in self.code_lists]
        if missing:
            raise ValueError(f"code_lists lacks: {', '.join(missing)}")

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> "Study":
        """Build a study from parsed JSON, in which times of day are strings like ``10:36``."""
        time_fields = [
            field.name for field in fields(cls) if isinstance(field.default, time)
        ]
        parsed_times = {
            name: time.fromisoformat(settings[name])
            for name in time_fields
            if name in settings
        }
        return cls(**{**settings, **parsed_times})


DEFAULT_STUDY = Study()

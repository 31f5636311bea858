"""Random tables sampled from small pools of edge-case values, so ties and corner cases are common.

All data here, including the deliberately malformed text, is synthetic.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from labcohort.sources.schemas import SCHEMAS
from tests.support import tables as codes

SKEWED_PERSON_ID = 1

_DAYS = [
    "2023-11-05",
    "2024-03-03",
    "2024-03-09",
    "2024-03-10",
    "2024-03-10",
    "2024-03-13",
]
_TIMES_OF_DAY = [
    "00:00:00",
    "01:30:00",
    "04:00:00",
    "10:00:00",
    "10:30:00",
    "10:35:59",
    "16:00:00",
    "18:00:00",
    "21:30:00",
    "23:59:59",
]
_OFFSETS_SECONDS = [0, 0, 0, 0.000001, -0.000001, 0.5, 1, -1, 3600]
_NAMES = [
    None,
    "",
    "DOE, JO",
    "DOE, JO",
    "DOE, JO ",
    'O"NE\\, <A> & B',
    "TWO\r\nLINES\r",
    "#É́",
    "Ｚ",
    "\U00020bb7",
]
_MRNS = [
    None,
    "",
    "000",
    "000\n",
    " 7",
    "Ｚ",
    "\U00020bb7",
    *[f"0{number}" for number in range(12)],
]
_ACCESSIONS = [
    None,
    "",
    "001234",
    " 202407000000001",
    "202407000000001B",
    'a,"b"\nc',
    *[f"20240700000000{n}" for n in range(1, 7)],
]
_NUMBERS = [
    None,
    "0",
    "-0.004",
    "2.675",
    "2.5",
    "-2.5",
    "7.123456",
    "9",
    "10",
    "1234.5",
    "999999999999.999999",
]
_ALPHAS = [None, "", " ", "\tflag", " high ", "9", "10", "None", 'a, "b"\n']
_TEXTS = [
    "comment under id 0",
    None,
    "",
    " plain {text} \\b ",
    "{\\rtf1 \\par }",
    "{\\rtf1{\\fonttbl{\\f0{\\*\\x y}A;}}\r\n\\li-120 Few {\\b cells}, <5\\par\nmore }",
    "{\\rtf1 kept {\\info{\\title never closed}",
    "{\\rtf1 a {\\*{{{{{{{deep}}}}}}} gone} b {{\\colortbl;}\\info c}",
]


def generate_messy_tables(seed):
    """Generate rows for every source table, skewing a third of charges and aliases to one person."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp():
        return codes.local_to_utc(choice(_TIMES_OF_DAY), choice(_DAYS)) + timedelta(
            seconds=choice(_OFFSETS_SECONDS)
        )

    def random_decimal():
        text = choice(_NUMBERS + [f"{rng.uniform(3, 9):.2f}"] * 12)
        return text and Decimal(text)

    def random_person_id():
        return (
            SKEWED_PERSON_ID
            if rng.random() < 1 / 3
            else choice([None, 0, -5, 99, *range(2, 14)])
        )

    def make_charge(charge_id):
        received_at = choice([None] + [random_timestamp()] * 20)
        posting_delay = timedelta(
            hours=choice([0, 0, 0, -1, 14, 200]), seconds=choice(_OFFSETS_SECONDS)
        )
        return (
            charge_id,
            random_person_id(),
            choice([None, 0, 99, *range(1, 13), *range(1, 5)]),
            choice([None, 0, 1, *[rng.randrange(130)] * 9]),
            choice(_ACCESSIONS),
            received_at,
            choice(
                [
                    None,
                    0,
                    codes.CBC,
                    codes.CBC,
                    codes.CBC,
                    codes.CBC_TWIN,
                    codes.CULTURE,
                    codes.SWAB,
                    codes.OTHER_TEST,
                ]
            ),
            choice([None, codes.SECTION, codes.SECTION, codes.OTHER_SECTION]),
            choice([None, 0, codes.OTHER_SITE, *[codes.MAIN_SITE] * 7]),
            (received_at or random_timestamp()) + posting_delay,
        )

    def make_result_version(version_id):
        return (
            version_id,
            choice([1, *[rng.randrange(125)] * 15]),
            choice(
                [
                    None,
                    *range(codes.VERIFIED, codes.OTHER_SET + 1),
                    *[codes.VERIFIED] * 8,
                ]
            ),
            choice(
                [
                    None,
                    5,
                    *codes.RESULT_TYPE.values(),
                    *[codes.RESULT_TYPE[3], codes.RESULT_TYPE[8], codes.RESULT_TYPE[4]]
                    * 5,
                ]
            ),
            choice([None, 99, *range(12)]),
            choice(instruments),
            choice([None, -1, 99, 0, 0, 0, *range(len(_TEXTS))]),
            choice(_ALPHAS),
            random_decimal(),
            choice([None, random_timestamp()]),
            choice(_ALPHAS),
            choice([None, 0, codes.DETECTED, codes.OTHER_SECTION]),
            random_timestamp(),
        )

    def make_alias(alias_id):
        person_id = (
            SKEWED_PERSON_ID
            if alias_id % 3 == 0
            else choice([*range(7, 150), 7, 8, 9, 10])
        )
        start = choice([None, datetime(2020, 1, 1), *[random_timestamp()] * 8])
        end_candidates = [None, datetime(2100, 1, 1), start, random_timestamp()]
        end_candidates += [
            start and start + timedelta(hours=hours)
            for hours in (0.5, 0.5, 2, 2, 6, 6, 6, 30)
        ]
        value = choice(_MRNS) if person_id < 30 else f"5{person_id + rng.randrange(2)}"
        return (
            alias_id,
            person_id,
            choice([None, "mrn", "INSURER", *["MRN"] * 20]),
            value,
            start,
            choice(end_candidates),
        )

    instruments = [None, codes.ANALYZER, codes.ANALYZER, codes.OTHER_ANALYZER]
    assays = [
        None,
        0,
        codes.WBC,
        codes.WBC,
        codes.WBC_TWIN,
        codes.ANC,
        codes.ANC,
        codes.PLATELETS,
    ]
    units = [*codes.CODE_LISTS["unit"] * 2, None, 0, codes.OTHER_WARD, codes.WARD_A]
    charges = [make_charge(4_000_000_000_000 + i) for i in range(700)]
    launch_times = [f"{day} {choice(_TIMES_OF_DAY)}" for day in _DAYS for _ in range(3)]
    launch_times += ["2024-03-10 10:30:00"] * 2 + [
        "2024-03-10 02:30:00",
        "2023-11-05 01:30:00",
    ]
    launch_times += [
        None,
        "",
        "2024-02-30 10:00:00",
        "2024-03-10 10:30:00\n",
        "2024-3-10 10:30:00",
    ]
    study_codes = [
        (name, code)
        for name, code_list in codes.CODE_LISTS.items()
        for code in code_list
    ]
    rows_by_table = {
        "charge_event": rng.sample(charges + rng.choices(charges, k=80), k=780),
        "person": [
            (n, choice(_NAMES[:4] if 2 <= n < 7 else _NAMES))
            for n in [-5, *range(99), *range(100, 140)]
        ],
        "encounter": [(0, codes.WARD_B), *enumerate(units, start=1)],
        "lab_result": [(result_id, choice(assays)) for result_id in range(120)],
        "perform_result": [
            make_result_version(version_id) for version_id in range(330)
        ],
        "alias_history": [make_alias(alias_id) for alias_id in range(540)],
        "text_store": list(enumerate(_TEXTS)),
        "reference_range_factor": [
            (
                n,
                choice([None, 0, 1, 2, 3, 3, 3, 4]),
                random_decimal(),
                random_decimal(),
                choice(instruments),
                choice(assays),
            )
            for n in range(12)
        ],
        "result_format": [
            (instrument, assay, choice([None, -1, 0, 1, 3, 6, 7]))
            for instrument in (codes.ANALYZER, codes.OTHER_ANALYZER)
            for assay in (0, codes.WBC, codes.WBC_TWIN, codes.ANC)
        ],
        "study_code": [
            *study_codes,
            *study_codes[:5],
            ("micro", codes.CBC_TWIN),
            ("micro", 0),
            ("Unit", codes.OTHER_WARD),
        ],
        "report_run": [
            (
                50 - n,
                launched_at,
                choice([None, "script", "notebook"]),
                choice([None, [], ["b@lab.invalid", "a@lab.invalid"]]),
            )
            for n, launched_at in enumerate(launch_times)
        ],
    }
    tables = {
        name: [dict(zip(SCHEMAS[name], row)) for row in rows]
        for name, rows in rows_by_table.items()
    }
    return tables | {"code_value": codes.CODE_VALUE_ROWS}

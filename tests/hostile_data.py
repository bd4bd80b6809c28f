"""Generates a small edge-case dataset with far more malformed values and key skew than real data.

All names, addresses and corrupted text are synthetic.
"""

import json
import random
from datetime import date, timedelta
from decimal import Decimal

from platewatch import schemas
from platewatch.schemas import COUNT_COLUMNS, Table
from tests.support import FIXED_TIMESTAMP, date_row

BLANK_VALUES = [None, "", "  ", "\t\u00a0"]
# Repeat each field's most common value to create hot keys.
COMMON_VALUES = {
    "dba_name": ["Big Stall"] * 6,
    "license_": ["7"] * 8,
    "address": ["1 Main St"] * 4,
    "zip": ["21301"] * 4,
    "results": ["Fail"] * 4,
    "latitude": ["41.8"] * 6,
    "longitude": ["-87.6"] * 6,
}
EDGE_CASE_VALUES = {
    "dba_name": [
        " big\u2003 stall\n",
        "Café 餃子 🍜",
        "Other",
        "unknown",
        "x" * 254 + " tail",
    ],
    "aka_name": ["The Stall", 'say "hi" \\ bye', "y" * 300],
    "license_": [
        " 007",
        "+8",
        "-9",
        "7.0",
        "1_0",
        "٣",
        "9223372036854775807",
        "9223372036854775808",
    ],
    "facility_type": [
        "Restaurant",
        "barbecue",
        "Pop-Up",
        "head\tstart/BAKERY",
        "children's 2nd",
        "z" * 160 + " bar",
    ],
    "risk": ["Risk 1 (High)", "Risk 2 (Medium)", "low", "Risk 31", "All"],
    "address": ["1  main st ", "2 Side Rd", "w" * 300],
    "city": ["Port Town", "c" * 60],
    "state": ["qm", "A Very Long State"],
    "zip": [
        "21302-4410",
        "QM21301",
        "é21301",
        "_21301 21303",
        "213",
        "213011",
        "00000",
        "0000 ",
    ],
    "inspection_date": [
        *(
            f"2022-0{month}-1{day}T23:30:00-06:00"
            for month in (1, 2, 5)
            for day in (0, 1, 2, 3)
        ),
        *(
            "2020-2-29",
            "2023-02-29",
            "2021-1-5T00",
            "0000-01-01",
            "1200-06-07",
            "9999-12-31",
            "03/01/2022",
            "2022",
        ),
        *(" 2022-01-10", "2022-1-10\n"),
    ],
    "inspection_type": [
        "Canvass",
        "complaint re-inspection",
        "License Re-Inspection",
        "food\u00a0 poisoning",
        "Tag",
    ],
    "results": [
        "Pass",
        "PASS W/ CONDITIONS",
        "failed",
        "bypass",
        "not passed",
        "out of business",
    ],
    "latitude": [
        "41.60",
        "42.1000001",
        " 41.7000005 ",
        "4.19e1",
        "41.7d",
        "NaN",
        "999.9999995",
        ".5",
    ],
    "longitude": ["-87.95", "-87.6000005", "-87,6", "87.6", "-8.76E+1", "-Infinity"],
}
FIELD_VALUES = {
    field: [*COMMON_VALUES.get(field, []), *values, *BLANK_VALUES]
    for field, values in EDGE_CASE_VALUES.items()
}
VIOLATION_TEXT_PARTS = [
    *(
        "3. SINKS - Comments: DRY",
        "20. ICE/WATER - Comments: 41.5 F",
        "40. FLOORS",
        "47. NON-FOOD - Comments: RUST",
    ),
    *(" | ", " | ", " | ", "|", "-", "Comments:", " - comments: ", "\n", "\u00a0"),
    *("7.", "0. ", "2147483648. BIG", "no code"),
]
INVALID_BODIES = ['{"error":true}', "[null]", "[1]", "[{'zip':'1'}]", "", None]
STORED_ZIPS = [None, "21301", "21302", "21303", "00000", "213", "2130 ", "21304 "]
DAYS = [
    date(2000, 1, 1),
    *(date(2019, 1, 1) + timedelta(days=37 * step) for step in range(42)),
]


def generate_edge_case_tables(seed: int = 7) -> dict[Table, list[dict]]:
    rng = random.Random(seed)
    feed = [
        {
            "record_no": record_no,
            "batch_no": rng.choice([2, 5, 9]),
            "fetched_at": FIXED_TIMESTAMP,
            **_random_record(rng),
        }
        for record_no in rng.sample(range(10**12), 900)
    ]
    return {
        schemas.INSPECTION_FEED: feed,
        schemas.FEED_PAGES: _random_responses(rng),
        schemas.VOIDED_INSPECTIONS: [
            {"inspection_id": inspection_id}
            for inspection_id in (None, 2, 2, 3, 40, 41, 5000)
        ],
        **_random_staging_tables(rng),
        **_star(rng),
    }


def _random_record(rng: random.Random) -> dict:
    raw_id = rng.choice([1, rng.randrange(500), rng.randrange(500)])
    violation_texts = [
        "".join(rng.choices(VIOLATION_TEXT_PARTS, k=size)) for size in range(1, 12)
    ]
    return {
        "inspection_id": rng.choice(
            [str(raw_id)] * 9
            + [f" +0{raw_id}\u2003", f"-{raw_id}", f"{raw_id}.0", "", None]
        ),
        "violations": rng.choice([None, "", " ", *violation_texts]),
        **{field: rng.choice(values) for field, values in FIELD_VALUES.items()},
    }


def _random_responses(rng: random.Random) -> list[dict]:
    responses = []
    for run_id in range(40):
        for offset in sorted(rng.sample(range(0, 15, 3), rng.choice([4, 5, 5]))):
            for _ in range(rng.choice([1, 2, 3])):
                records = [
                    {
                        **_random_record(rng),
                        **rng.choice(
                            [
                                {},
                                {"inspection_id": 77, "zip": True},
                                {"extra": {"a": [1]}},
                            ]
                        ),
                    }
                    for _ in range(rng.choice([3] * 12 + [0, 2, 4]))
                ]
                body = json.dumps(records, ensure_ascii=rng.random() < 0.5)
                malformed_bodies = [
                    body[:-1],
                    body + " x",
                    body + body,
                    *INVALID_BODIES,
                ]
                response = {
                    "page_id": len(responses),
                    "run_id": run_id,
                    "row_offset": offset,
                    "row_limit": 3,
                    "fetched_at": FIXED_TIMESTAMP,
                    "http_status": rng.choice([200] * 15 + [500, None]),
                    "body": rng.choice(
                        [body] * 30 + [f" \n{body}\n", *malformed_bodies]
                    ),
                }
                responses += [response] * rng.choice([1, 1, 1, 3])
    return responses


def _random_staging_tables(rng: random.Random) -> dict[Table, list[dict]]:
    column_mapping = {"risk": "risk_level", "zip": "zip_code"}
    inspections = [
        {
            **{
                column_mapping.get(field, field): rng.choice(values)
                for field, values in FIELD_VALUES.items()
            },
            "inspection_id": inspection_id,
            "license_number": rng.choice([7, 7, 8, 0, None]),
            "inspection_date": rng.choice([*DAYS, None]),
            "latitude": rng.choice(
                [Decimal("41.6"), Decimal("41.85"), Decimal("42.100001"), None]
            ),
            "longitude": rng.choice([Decimal("-87.5"), Decimal("-87.7"), None]),
        }
        for inspection_id in range(-6, 240, 3)
    ]
    tiers = [
        "Priority (Critical)",
        "Priority Foundation (Serious)",
        "Core (Minor)",
        "Critical",
        "serious",
        "",
        None,
    ]
    violations = [
        {
            "violation_id": violation_id,
            "inspection_id": rng.choice(
                [3, rng.randrange(260), rng.randrange(260), None]
            ),
            "violation_code": rng.choice([0, 3, 20, 40, None]),
            "violation_description": rng.choice(
                ["SINKS", "FLOORS", "d" * 300, *BLANK_VALUES]
            ),
            "severity_tier": rng.choice(
                [*tiers, "Priority Foundation or Priority (Critical)"]
            ),
            "inspector_comment": rng.choice(
                ["DRY", "dry", "🍜 " * 20_000, *BLANK_VALUES]
            ),
        }
        for violation_id in range(300)
    ]
    return {schemas.RAW_INSPECTIONS: inspections, schemas.RAW_VIOLATIONS: violations}


def _star(rng: random.Random) -> dict[Table, list[dict]]:
    dates = [date_row(day) for day in DAYS]
    facility_types = [
        {
            "facility_type_key": 1,
            "raw_name": "RESTAURANT",
            "standardized_category": "Restaurant",
        },
        {
            "facility_type_key": 2,
            "raw_name": "DINER",
            "standardized_category": "Restaurant",
        },
        {
            "facility_type_key": 4,
            "raw_name": "BARBECUE",
            "standardized_category": "Stale",
        },
    ]
    # Keys 1 and 9 have the same address and zip code.
    geographies = [
        {
            "geography_key": key,
            "street_address": (
                "1 MAIN ST"
                if key in (1, 2, 9)
                else f"{key} {rng.choice(['ELM', 'ＥLM', '🍜'])} RD"
            ),
            "zip_code": STORED_ZIPS[key % 8] if key != 2 else None,
            "latitude": rng.choice(
                [None, *(Decimal(step) / 250 for step in range(-4, 4))]
            ),
            "longitude": rng.choice(
                [
                    None,
                    *(Decimal("-87.600001") + Decimal(step) / 200 for step in range(4)),
                ]
            ),
        }
        for key in range(1, 41)
    ]
    establishments = [
        {
            "establishment_key": key,
            "license_number": 7 + key // 2 if key < 60 else 0,
            "dba_name": {1: "BIG STALL", 60: "UNKNOWN"}.get(
                key, f"SHOP {(key + 1) // 2 if key < 60 else key}"
            ),
            "aka_name": rng.choice(["THE STALL", "a" * 256, None]),
            "risk_level": rng.choice(
                ["High", "HIGH", "Medium", "low", "High ", "Unassigned", None]
            ),
            "first_inspection_date": rng.choice([DAYS[1], None]),
            "last_inspection_date": rng.choice([DAYS[5], date(9999, 12, 31), None]),
        }
        for key in range(1, 151)
    ]
    results = [
        "Pass",
        "PASS",
        "Pass W/ Conditions",
        "Fail",
        "Failed",
        "Out Of Business",
        "business not located",
        "",
    ]
    date_keys = (
        [dates[9]["date_key"]] * 20
        + [row["date_key"] for row in dates]
        + [20220110, None]
    )
    facts = [
        {
            "inspection_id": inspection_id,
            "date_key": rng.choice(date_keys),
            "establishment_key": rng.choice(
                [1] * 70 + list(range(1, 156)) + [None] * 9
            ),
            "geography_key": rng.choice([1] * 20 + list(range(1, 44)) + [None]),
            "facility_type_key": rng.choice([1, 1, 2, 4, 5, None]),
            "inspection_type": rng.choice(
                ["Routine Canvass", "Complaint", "complaint", ""]
            ),
            "results": rng.choice(results),
            "is_failure": rng.choice([0, 0, 1]),
            **{column: rng.choice([0, 0, 1, 2, 9, None]) for column in COUNT_COLUMNS},
            "days_since_last_inspection": rng.choice([None, 99]),
            "prior_failures_cumulative": rng.choice([0, 99, None]),
        }
        for inspection_id in range(-20, 1400, 2)
    ]
    violations = [
        {
            "violation_id": 2**31 - 1000 + i,
            "inspection_id": rng.choice(
                [
                    40,
                    rng.randrange(1400),
                    rng.randrange(0, 600, 2),
                    5000 if i % 2 else None,
                ]
            ),
            "violation_code": rng.choice([0, 1, 1, 1, 2, 14, 15, 29, 30, -3]),
            "violation_description": rng.choice(
                ["Sinks", "sinks", "Sinks ", "f" * 256]
            ),
            "severity_tier": rng.choice(["Priority (Critical)", "Core (Minor)"]),
            "severity_weight": rng.choice([1, 2, 3]),
            "inspector_comment": rng.choice(["DRY ", "🍜", *BLANK_VALUES]),
        }
        for i in range(3000)
    ]
    return {
        schemas.DIM_DATE: dates,
        schemas.DIM_FACILITY_TYPE: facility_types,
        schemas.DIM_GEOGRAPHY: geographies,
        schemas.DIM_ESTABLISHMENT: establishments,
        schemas.FACT_INSPECTIONS: facts,
        schemas.FACT_VIOLATIONS: violations,
    }

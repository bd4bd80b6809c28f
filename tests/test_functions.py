"""Test column functions against hand-computed cases and Python's string semantics."""

from datetime import date
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from platewatch.functions import labels, parsing, text
from platewatch.functions.ratios import exact_ratio
from platewatch.operators.cleaning import clean_location
from platewatch.operators.staging import stage_coordinates
from tests.support import make_feed, sorted_tuples

EDGE_CASE_TEXTS = st.lists(
    st.text(
        "aZ9 ~'-/_.\t\n\x1c\x85\xa0\u2003\u3000éÉßǆİŉﬁªЖ餃🍜\N{COMBINING ACUTE ACCENT}",
        max_size=12,
    ),
    min_size=150,
    max_size=150,
)
few_large_examples = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def evaluate(spark, function, *inputs, kind=pa.string()):
    """Apply a column function to ``inputs`` (one list of values per argument) and return the results as a list."""
    df = spark.createDataFrame(
        pa.table(
            {f"c{index}": pa.array(values, kind) for index, values in enumerate(inputs)}
        )
    )
    return df.select(function(*map(col, df.columns))).toArrow()[0].to_pylist()


def assert_maps(spark, function, cases):
    assert (
        dict(zip(cases, evaluate(spark, function, list(cases)), strict=True)) == cases
    )


@few_large_examples
@given(EDGE_CASE_TEXTS)
def test_text_functions_match_python(spark, texts):
    for strip in (text.strip, text.strip_prose):
        assert evaluate(spark, strip, texts) == [value.strip() for value in texts]
    assert evaluate(spark, text.title_case, texts) == [value.title() for value in texts]
    assert evaluate(spark, text.normalize, texts) == [
        " ".join(value.split()).upper() for value in texts
    ]
    assert evaluate(spark, lambda value: text.after(value, "é"), texts) == [
        value.partition("é")[2] for value in texts
    ]


def test_text_functions_handle_nulls(spark):
    assert_maps(spark, text.normalize, {None: ""})
    assert_maps(spark, text.title_case, {None: None})
    assert_maps(
        spark,
        lambda value: text.default_if_empty(value, "x"),
        {None: "x", "": "x", " ": " "},
    )


def test_integer_parsing(spark):
    valid = {
        " 12\xa0": 12,
        "012": 12,
        "+7": 7,
        "-7": -7,
        "0": 0,
        "0" * 30 + "1": 1,
        str(-(2**63)): -(2**63),
    }
    invalid = dict.fromkeys(
        [None, "", "+", "12.0", "1e3", "1_0", "X1", "1 2", "\x0112", "٣", str(2**63)]
    )
    assert_maps(spark, parsing.whole_number, valid | invalid)


def test_date_parsing(spark):
    valid = {
        "2024-03-01T23:30:00-06:00": date(2024, 3, 1),
        "2024-2-29": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        None: date(2000, 1, 1),
        "": date(2000, 1, 1),
    }
    invalid = dict.fromkeys(
        [
            "2023-02-29",
            "0000-01-01",
            "2024-3-1T00:00",
            " 2024-03-01",
            "2024-3-01\n",
            "03/01/2024",
            " ",
        ]
    )
    assert_maps(spark, parsing.calendar_date, valid | invalid)


def test_zip_code_parsing(spark):
    valid = {
        "21301-4410": "21301",
        "QM 21301": "21301",
        "00000": "00000",
        "213 or 21399": "21399",
    }
    invalid = dict.fromkeys(
        [None, "", "213", "213014410", "QM21301", "é21301", "21301_", "21301٣"]
    )
    assert_maps(spark, parsing.zip_code, valid | invalid)


@pytest.mark.parametrize(
    ("latitude", "longitude", "in_city", "as_written"),
    [
        ("41.60", "-87.95", ("41.6", "-87.95"), ("41.6", "-87.95")),
        (
            " 41.7000005",
            "-8.76000005e1",
            ("41.700001", "-87.600001"),
            ("41.700001", "-87.600001"),
        ),
        ("42.1000001", "-87.6", (None, None), ("42.1", "-87.6")),
        ("41.8", None, (None, None), ("41.8", None)),
        ("", "-87.6", (None, None), (None, "-87.6")),
        (" ", "-87.6", (None, None), (None, None)),
        ("NaN", "-87.6", (None, None), (None, None)),
        ("41.7d", "-87.6", (None, None), (None, None)),
        ("999.9999995", "-87.6", (None, None), (None, None)),
        ("1e-999999999", "1e999999999", (None, None), (None, None)),
        ("1e-999999999", "-.5", (None, None), ("0", "-0.5")),
    ],
)
def test_coordinate_parsing(spark, latitude, longitude, in_city, as_written):
    feed = make_feed(spark, {"latitude": latitude, "longitude": longitude})
    for transform, expected in (
        (clean_location, in_city),
        (stage_coordinates, as_written),
    ):
        assert sorted_tuples(transform(feed), "latitude", "longitude") == [
            tuple(value and Decimal(value) for value in expected)
        ]


def test_labels_use_first_keyword_matching_as_substring(spark):
    facility_cases = {
        "GROCERY/RESTAURANT": "Restaurant",
        "SCHOOL BAKERY": "School / Daycare",
        "BARBECUE": "Bar / Tavern",
        "POPUP": "Pop-up / Special Event",
        "POP-UP": "Other / General Food Service",
    }
    assert_maps(spark, labels.facility_category, facility_cases)
    inspection_cases = {
        "canvass re-inspection": "Canvass Re-Inspection",
        "Canvass Reinspection": "Routine Canvass",
        "License Re-Inspection": "License Initial / Renewal",
        "food\xa0 poisoning": "Suspected Food Poisoning",
        None: "Other Administrative",
    }
    assert_maps(spark, labels.inspection_category, inspection_cases)
    assert_maps(
        spark,
        labels.risk_level,
        {
            "Risk 31": "High",
            "Follow up": "Low",
            "All": "Unassigned",
            None: "Unassigned",
        },
    )


def test_inspection_result(spark):
    cases = {
        "PASS W/ CONDITIONS": "Pass w/ Conditions",
        "pass  w/ conditions": "Pass",
        "not passed": "Pass",
        "bypass": "Bypass",
        "failed": "Fail",
        "out of business": "Out of Business",
        None: "Unknown",
        "": "Unknown",
        "  ": "",
    }
    assert_maps(spark, labels.inspection_result, cases)


def test_severity_weight_boundaries(spark):
    assert evaluate(
        spark, labels.severity_weight, [0, 1, 14, 15, 29, 30], kind=pa.int32()
    ) == [1, 3, 3, 2, 2, 1]


def test_exact_ratio_rounds_half_away_from_zero(spark):
    pairs = [
        (a, b)
        for b in (1, 3, 8, 200, 1000, 10**13 + 1)
        for a in (*range(-210, 210), 10**15)
    ]
    scaled_ratios = [Fraction(100 * a, b) for a, b in pairs]
    expected = [
        Decimal(int(value + (Fraction(1, 2) if value > 0 else Fraction(-1, 2)))).scaleb(
            -2
        )
        for value in scaled_ratios
    ]
    assert (
        evaluate(spark, exact_ratio, *zip(*pairs, strict=True), kind=pa.int64())
        == expected
    )
    assert evaluate(spark, exact_ratio, [1, None], [0, 2], kind=pa.int64()) == [
        None,
        None,
    ]

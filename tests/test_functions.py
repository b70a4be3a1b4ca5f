"""Tests for column expressions, using explicit cases and pure-Python reference implementations."""

import calendar
import json
import math
import re
from datetime import date, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rulescope.functions import text
from rulescope.functions.dates import FilingWindow, parse_iso_date, written_date
from rulescope.functions.payloads import is_json, result_count, extract_result_fields
from rulescope.operators.industries import categorize_industry
from rulescope.reports.company_pages import split_label
from rulescope.storage.scratch import create_local_dataframe


@pytest.fixture(scope="module")
def value(spark):
    return F.col("value")


def evaluate(spark, expression, values, data_type="string"):
    df = create_local_dataframe(
        spark, f"value {data_type}", [(value,) for value in values]
    )
    return [result for (result,) in df.select(expression).collect()]


def assert_maps(spark, expression, cases):
    assert dict(zip(cases, evaluate(spark, expression, cases), strict=True)) == cases


def test_is_json_accepts_only_one_complete_value(spark, value):
    # The malformed payloads are synthetic.
    valid = ['{"a": 1}', ' {"a": 1}\n', "[]", "null", "3", '"text"']
    invalid = [
        None,
        "",
        " ",
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1}]',
        "{},{}",
        "{'a': 1}",
        "NaN",
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_maps(spark, is_json(value), cases)


def test_json_validation_counting_and_extraction_are_consistent(spark, value):
    # The duplicate keys and spoofed end-of-payload sentinels are synthetic.
    cases = {
        '{"results": [{"a": 1, "a": 2}]}': (True, 1, 1),
        '{"n": 1, "n": 2, "results": [{}, 3]}': (True, 2, 2),
        '{"results": [{}], "results": [{}, {}]}': (True, 2, 2),
        '[{"results": [{}]}]': (True, None, None),
        '{"results": [{}]},{"end_of_payload":true}': (False, None, None),
        '{"results": [{}]},{"end_of_payload":0}]}': (False, None, None),
    }
    extracted_count = F.array_size(extract_result_fields(value, ["a"], "b"))
    assert_maps(
        spark, F.struct(is_json(value), result_count(value), extracted_count), cases
    )


_JSON_VALUES = st.recursive(
    st.sampled_from(
        [None, True, 7, 1.5, "", "7", "null", '[{"a": 1}]', '{"a": 1}', 'é"\\\n📎']
    ),
    lambda values: st.lists(values, max_size=3)
    | st.dictionaries(st.sampled_from(["a", "b", "A", "results"]), values, max_size=3),
    max_leaves=6,
)
_OBJECTS = st.fixed_dictionaries({}, optional={"a": _JSON_VALUES, "b": _JSON_VALUES})
_PAGES = st.fixed_dictionaries(
    {"results": st.lists(_OBJECTS | _JSON_VALUES, max_size=4)}
)


@st.composite
def payloads(draw):
    """Generate JSON strings, some corrupted by deleting or inserting one character."""
    text = json.dumps(
        draw(_PAGES | _JSON_VALUES), ensure_ascii=False, indent=draw(st.booleans())
    )
    offset = draw(st.integers(0, len(text)))
    deleted = text[offset + 1 :]
    inserted = draw(st.sampled_from('{}[],"x')) + text[offset:]
    return text[:offset] + draw(
        st.sampled_from([text[offset:], text[offset:], deleted, inserted])
    )


@settings(
    max_examples=25, deadline=None, derandomize=True, suppress_health_check=HealthCheck
)
@given(st.lists(payloads(), min_size=30, max_size=40))
def test_extracted_fields_match_python_json_parser(spark, value, texts):
    results = evaluate(
        spark, F.struct(is_json(value), extract_result_fields(value, ["a"], "b")), texts
    )
    for raw_json, (is_valid, records) in zip(texts, results, strict=True):
        try:
            payload = json.loads(raw_json)
        except ValueError:
            assert (is_valid, records) == (False, None)
            continue
        assert is_valid
        if not isinstance(payload, dict) or not isinstance(
            payload.get("results"), list
        ):
            assert records is None
            continue
        for expected, actual in zip(payload["results"], records, strict=True):
            a, b = (
                map(expected.get, "ab") if isinstance(expected, dict) else (None, None)
            )
            actual_a, actual_b = actual or (None, None)
            assert a == (
                actual_a if isinstance(a, str | None) else json.loads(actual_a)
            )
            assert b == (actual_b if b is None else json.loads(actual_b))


def test_parse_iso_date_requires_exact_format_and_valid_date(spark, value):
    invalid = [
        "2023-02-29",
        "2024-2-29",
        "2024",
        " 2024-02-29",
        "2024-02-29\n",
        "0000-01-01",
    ]
    cases = {
        "2024-02-29": date(2024, 2, 29),
        "2024-02-29T10:00": None,
        **dict.fromkeys(invalid),
    }
    assert_maps(spark, parse_iso_date(value), cases)


def test_written_date_parses_month_name_and_iso_formats(spark, value):
    cases = dict.fromkeys(
        ["march 5, 2025", "march 05, 2025", "2025-03-05"], date(2025, 3, 5)
    )
    cases |= dict.fromkeys(["february 30, 2025", "may 0, 2025", "may 1, 0000", None])
    assert_maps(spark, written_date(value), cases)


def test_categorize_industry_uses_first_matching_substring(spark, value):
    cases = {
        "Hospitality": "Healthcare",
        "Retail Food": "Trade & Commerce",
        "Electronic and Electrical Equipment": "Energy",
        "FARM CREDIT": "Financial Services",
        "Utilities": "Other",
        None: "Other",
    }
    assert_maps(spark, categorize_industry(value), cases)


def test_phrase_matching_respects_word_boundaries(spark, value):
    cases = {
        "count": True,
        "a count?": True,
        "county": False,
        "an 8-k": True,
        "18-k": False,
    }
    assert_maps(spark, text.contains_any_phrase(value, ["count", "8-k"]), cases)


def test_split_label_splits_on_first_delimiter_only(spark, value):
    cases = {"AA - Acme - East": ("AA", "Acme - East"), "AA": ("AA", None)}
    assert_maps(spark, split_label(value), cases)


def test_filing_window_inverse_matches_brute_force(spark, value):
    def add_months(day, months):
        year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
        return date(
            year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1])
        )

    filing_dates = [date(2023, 1, 1) + timedelta(days=n) for n in range(731)]
    for months in (1, 3):
        window = FilingWindow(months)
        bounds = F.array(
            window.first_publication(value), window.last_publication(value)
        )
        results = evaluate(spark, bounds, filing_dates, "date")
        for filed_date, actual in zip(filing_dates, results, strict=True):
            candidates = [filed_date + timedelta(days=n) for n in range(-100, 101)]
            matches = [
                d
                for d in candidates
                if add_months(d, -months) <= filed_date <= add_months(d, months)
            ]
            assert actual == [matches[0], matches[-1]]

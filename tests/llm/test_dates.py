"""Tests for format-preserving date pseudonymization. The key is a dummy test value."""

import re
from datetime import date, datetime, timedelta

import pytest

from spendcast.llm.dates import DATE_PATTERN, permute_date
from spendcast.llm.feistel import FeistelCipher

KEY = b"made up for the test"
LEAP_YEAR_DATES = [date(1984, 1, 1) + timedelta(days) for days in range(366)]


def assert_pseudonym_round_trip(values):
    """Assert that the pseudonyms preserve length, match `DATE_PATTERN` and are reversible, then return them."""
    pseudonyms = [permute_date(FeistelCipher(KEY), value) for value in values]
    assert list(map(len, pseudonyms)) == list(map(len, values))
    assert all(
        re.fullmatch(DATE_PATTERN, value, re.ASCII) for value in values + pseudonyms
    )
    assert [
        permute_date(FeistelCipher(KEY, inverse=True), value) for value in pseudonyms
    ] == values
    return pseudonyms


@pytest.mark.parametrize("zeros", [True, False])
@pytest.mark.parametrize(
    "layout", ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%d-%b-%Y", "%d %b %Y", "%b %d, %Y"]
)
def test_every_day_of_leap_year_maps_to_valid_date(layout, zeros):
    values = [
        day.strftime(layout) if zeros else re.sub(r"\b0", "", day.strftime(layout))
        for day in LEAP_YEAR_DATES
    ]
    assert (
        len(
            {
                datetime.strptime(value, layout).year
                for value in assert_pseudonym_round_trip(values)
            }
        )
        > 100
    )


@pytest.mark.parametrize(
    ("value", "pattern"),
    [
        ("5 March {}", r"\d (March|April) \d{4}"),
        ("JUNE 22ND, {}", r"(JUNE|JULY) ([23]1ST|22ND|23RD|1\dTH|[23][04-9]TH), \d{4}"),
        ("15. März {}", r"\d\d\. (März|Juni|Juli) \d{4}"),
        ("15 août {}", r"\d\d (mars|juin|août) \d{4}"),
        ("5 de enero de {}", r"\d de (enero|marzo|abril|junio|julio) de \d{4}"),
    ],
)
def test_month_names_preserve_language_and_case(value, pattern):
    pseudonyms = assert_pseudonym_round_trip(
        [value.format(year) for year in range(1900, 2100)]
    )
    matches = [re.fullmatch(pattern, pseudonym) for pseudonym in pseudonyms]
    assert all(matches) and len({match[1] for match in matches}) > 1


@pytest.mark.parametrize(
    "value", ["30 February 1984", "0.1.1984", "13/13/1984", "1 May 1899", "2024-02/29"]
)
def test_invalid_or_out_of_range_dates_return_none(value):
    assert permute_date(FeistelCipher(KEY), value) is None

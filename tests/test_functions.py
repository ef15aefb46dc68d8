"""Tests for column expressions: strict parsing, exact monetary sums, date arithmetic and deterministic random draws."""

import json
import math
import random
import re
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from spendcast.functions.draws import standard_normal, uniform, uniform_to_poisson
from spendcast.functions.numbers import (
    to_cents,
    finite_or_null,
    from_cents,
    parse_decimal,
)
from spendcast.functions.times import add_months, as_datetime, month_starts
from spendcast.sources.tables import create_small_df
from tests.tables import parse_ts


def test_parses_only_finite_ascii_decimals(spark):
    expected = {
        " 12 ": 12.0,
        "+7": 7.0,
        "1e1": 10.0,
        "-.5": -0.5,
        "5.": 5.0,
        "1e-999": 0.0,
    }
    # Synthetic malformed values.
    invalid_texts = [
        None,
        "",
        "1\n",
        "\t1",
        "- 1",
        *"None NaN inf 12,50 1e999 1d 1f 0x1p3 ١ . 1e".split(),
    ]
    texts_df = create_small_df(
        spark,
        ({"text": text} for text in [*expected, *invalid_texts, "1" * 10**5 + "x"]),
        "text string",
    )
    parsed = dict(
        texts_df.withColumn("number", parse_decimal("text"))
        .select("text", finite_or_null("number"))
        .dropna()
        .collect()
    )
    assert parsed == expected


def test_sum_in_cents_is_exact(spark):
    amounts = [0.1, 0.2, -0.3, 1.15, 9999999999.99, math.nan, math.inf, None]
    amounts_df = create_small_df(
        spark, ({"amount": amount} for amount in amounts), "amount double"
    )
    assert (
        amounts_df.agg(from_cents(F.sum(to_cents("amount")))).first()[0]
        == 10000000001.14
    )


# Synthetic request lines, as (line, whether it is a single JSON object, expected customer ID).
REQUEST_PARSING_CASES = [
    ('{"CustomerID": 101}', True, 101),
    (' {"x": {"CustomerID": 1}, "CustomerID": "-102"} \n', True, -102),
    ('{"Customer\\u0049D": 9223372036854775807}', True, 2**63 - 1),
    ('{"CustomerID": 1, "x": {"a": 1, "a": 2}}', True, 1),
    ('{"CustomerID": 1, "CustomerID": 2}', True, 2),
    (
        json.dumps({"note": 'a"\n' * 50_000, "tags": ["x"] * 50_000, "CustomerID": 3}),
        True,
        3,
    ),
    ('{"CustomerID": 9223372036854775808}', True, None),
    ('{"CustomerID": 1.0}', True, None),
    ('{"CustomerID": 1e2}', True, None),
    ('{"CustomerID": " 1"}', True, None),
    ('{"CustomerID": true}', True, None),
    ('{"customerid": 1}', True, None),
    ("{}", True, None),
    ('{"CustomerID": 1} trailing', False, None),
    ('{"CustomerID": 1}{"CustomerID": 2}', False, None),
    ('{"CustomerID": 1},{"_seal": "1"}]', False, None),
    ('{"CustomerID": 1,}', False, None),
    ('{"CustomerID": 01}', False, None),
    ('{"CustomerID": NaN}', False, None),
    ("{'CustomerID': 1}", False, None),
    ('[{"CustomerID": 1}]', False, None),
    ("null", False, None),
    ("7", False, None),
    ("", False, None),
]


def test_date_arithmetic():
    assert add_months(date(2024, 2, 29), 12) == date(2025, 2, 28)
    assert add_months(date(2024, 1, 31), -2) == date(2023, 11, 30)
    assert month_starts(date(2024, 11, 20), date(2025, 1, 1)) == [
        date(2024, 11, 1),
        date(2024, 12, 1),
        date(2025, 1, 1),
    ]
    assert as_datetime(
        datetime(2025, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    ) == parse_ts("2025-01-01")


def test_random_draws_have_expected_moments_and_uncorrelated_streams(spark):
    draws_df = spark.range(200_000).select(
        uniform("a", 42, "id").alias("a"),
        uniform("b", 42, "id").alias("b"),
        standard_normal("a", 42, "id").alias("normal"),
        uniform_to_poisson(uniform("a", 42, "id")).alias("poisson"),
    )
    moments_df = draws_df.select(
        F.avg("a"),
        F.corr("a", "b"),
        F.avg("normal"),
        F.stddev("normal"),
        F.avg("poisson"),
        F.variance("poisson"),
    )
    assert tuple(moments_df.first()) == pytest.approx((0.5, 0, 0, 1, 1, 1), abs=0.015)

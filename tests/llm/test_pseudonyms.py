"""Tests for format-preserving pseudonymization. All PII and keys in this file are synthetic."""

import re
from datetime import datetime

import pytest

from spendcast.llm.feistel import FeistelCipher
from spendcast.llm.pseudonyms import pseudonymize
from spendcast.llm.queries import pseudonymize_documents
from spendcast.llm.tables import load_corpus
from tests.compare import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted_dicts,
    with_conflicting_columns,
)

KEY = b"made up for the test"
PII_SAMPLES = [
    ("card", "4111111111111111"),
    ("card", "4111 1111 1111 1111"),
    ("card", "3782-822463-10005"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("iban", "GB82WEST12345698765432"),
    ("ssn", "123-45-6789"),
    ("phone", "+1 (555) 555-0123"),
    ("phone", "555.555.0123"),
    ("phone", "+49 30 1234567"),
    ("phone", "(555) 555 0123"),
    ("phone", "+44 (0)20 7946 0958"),
    ("phone", "+33.1.99.00.67.89"),
    ("phone", "01 99 00 67 89"),
    ("phone", "020 7946 0958"),
    ("phone", "030/23125000"),
    ("ipv4", "192.0.2.44"),
    ("date", "2024-02-29"),
    ("date", "29.02.2024"),
    ("date", "02/29/2024"),
    ("date", "29/02/2024"),
    ("date", "2024/02/29"),
    ("date", "5.3.1984"),
    ("date", "3/25/1984"),
    ("date", "25-DEC-1984"),
    ("date", "5 March 1984"),
    ("date", "21st June 1984"),
    ("date", "May 5, 1984"),
    ("date", "14 juillet 1984"),
    ("date", "3. Oktober 1990"),
    ("date", "5 de enero de 1984"),
    ("email", "Made.Up_77@mail.example.com"),
    ("email", "élodie.exemplé@example.fr"),
]


def run_pseudonymize(spark, texts, key=KEY, restore=False):
    return collect_sorted_dicts(
        pseudonymize(
            with_conflicting_columns(make_documents_df(spark, texts), "replaced"),
            key,
            restore,
        ),
        "doc_id",
    )


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


@pytest.mark.parametrize("bound", [1, 2, 10, 17, 256, 1000])
def test_feistel_cipher_is_invertible_permutation(bound):
    encrypted = [
        FeistelCipher(KEY).number(value, bound, "test") for value in range(bound)
    ]
    assert sorted(encrypted) == list(range(bound))
    assert [
        FeistelCipher(KEY, inverse=True).number(ciphertext, bound, "test")
        for ciphertext in encrypted
    ] == list(range(bound))


def test_pseudonyms_preserve_format_and_round_trip_with_key(spark):
    texts = [f"é😀 {value}, or ({value})." for _, value in PII_SAMPLES]
    rows = run_pseudonymize(spark, texts)
    for (kind, value), text, row in zip(PII_SAMPLES, texts, rows, strict=True):
        assert value not in row["text"] and shape(row["text"]) == shape(text)
        assert (
            row["replaced"][0] == {"kind": kind, "start": 3, "end": 3 + len(value)}
            and len(row["replaced"]) == 2
        )
    pseudonymized = [row["text"] for row in rows]
    assert [
        row["text"] for row in run_pseudonymize(spark, pseudonymized, restore=True)
    ] == texts
    assert not set(pseudonymized) & {
        row["text"] for row in run_pseudonymize(spark, texts, key=b"another")
    }


def test_pseudonyms_are_consistent_across_documents_and_formats(spark):
    pseudonyms = {
        value: row["text"]
        for (_, value), row in zip(
            PII_SAMPLES,
            run_pseudonymize(spark, [v for _, v in PII_SAMPLES]),
            strict=True,
        )
    }
    card = pseudonyms["4111111111111111"]
    assert card == pseudonyms["4111 1111 1111 1111"].replace(
        " ", ""
    ) and card.startswith("4")
    assert (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(card[::-1])
        )
        % 10
        == 0
    )
    iban = pseudonyms["GB82WEST12345698765432"]
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert re.sub(r"\D", "", pseudonyms["+1 (555) 555-0123"]) == "1" + pseudonyms[
        "555.555.0123"
    ].replace(".", "")
    day = datetime.fromisoformat(pseudonyms["2024-02-29"])
    assert (pseudonyms["29.02.2024"], pseudonyms["02/29/2024"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )


def test_detects_iban_regardless_of_trailing_text(spark):
    iban = "BE68 5390 0754 7034"
    suffixes = ["", " 12 times", " BANK", " 2024"]
    rows = run_pseudonymize(spark, [iban + suffix for suffix in suffixes])
    assert rows[0]["text"] != iban and [row["text"] for row in rows] == [
        rows[0]["text"] + suffix for suffix in suffixes
    ]


def test_day_first_and_month_first_dates_round_trip_without_collisions(spark):
    text = " ".join(
        f"{first:02}/{second:02}/1984"
        for first in range(1, 29)
        for second in range(1, 13)
    )
    pseudonymized = run_pseudonymize(spark, [text])[0]
    assert (
        len(pseudonymized["replaced"])
        == len(set(pseudonymized["text"].split()))
        == 28 * 12
    )
    assert (
        run_pseudonymize(spark, [pseudonymized["text"]], restore=True)[0]["text"]
        == text
    )


def test_preserves_time_of_day_and_non_pii_number_sequences(spark):
    non_pii = [
        "4111 0234 5678 9012",
        "0234 5678 9012 4111",
        "31 June 1984",
        "5 apples 1984",
        "page 12, 1984",
        "1 2 1984",
    ]
    day, timestamp, *others = (
        row["text"]
        for row in run_pseudonymize(
            spark, ["2024-02-29", "2024-02-29T13:35:34Z", *non_pii]
        )
    )
    assert timestamp == f"{day}T13:35:34Z" and others == non_pii


def test_invalid_pii_and_edge_case_texts_are_unchanged(spark):
    invalid = "4111111111111112 DE00370400440532013000 666-45-6789 300.1.1.1 1.2.3.4.5 2023-02-29 1850-01-01 a@b 1999"
    texts = [
        *EDGE_CASE_TEXTS,
        invalid,
        "x4111111111111111 0.4111111111111111",
        "7" * 100_000,
        "a." * 50_000 + "@",
    ]
    assert [
        (row["text"], row["replaced"]) for row in run_pseudonymize(spark, texts)
    ] == [(text, []) for text in texts]


def test_handles_long_texts_duplicate_rows_and_null_ids(spark):
    first, second = run_pseudonymize(
        spark, [{"doc_id": None, "text": "word " * 100_000 + "123-45-6789"}] * 2
    )
    assert first == second and first["replaced"] == [
        {"kind": "ssn", "start": 500_000, "end": 500_011}
    ]


def test_sample_corpus_contact_details_are_replaced_reversibly(
    spark, sample, monkeypatch
):
    monkeypatch.setenv("SPENDCAST_PSEUDONYM_KEY", KEY.decode())
    docs_df = load_corpus(spark, sample).select("doc_id", "text")
    pseudonymized_df = pseudonymize_documents(spark, sample)
    contact_pattern = re.compile(r"\S+@\S+|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+")
    before, after = (
        {
            match
            for row in collect_sorted_dicts(df)
            for match in contact_pattern.findall(row["text"])
        }
        for df in (docs_df, pseudonymized_df)
    )
    assert len(before) == len(after) > 0 and not before & after
    assert collect_sorted_tuples(
        pseudonymize(pseudonymized_df, KEY, restore=True).select("doc_id", "text")
    ) == collect_sorted_tuples(docs_df)


def test_empty_input_returns_no_rows(spark):
    assert run_pseudonymize(spark, []) == []

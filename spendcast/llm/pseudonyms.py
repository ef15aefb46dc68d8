"""Format-preserving pseudonymization of PII: personal identifiers, dates and email addresses."""

import re
from collections.abc import Iterable
from functools import partial
from string import ascii_lowercase, digits

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.llm.batches import with_text_columns
from spendcast.llm.dates import DATE_PATTERN, permute_date
from spendcast.llm.feistel import FeistelCipher

_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers of US social security numbers.
_SSN_PARTS = ((*range(1, 666), *range(667, 900)), range(1, 100), range(1, 10_000))
# Countries whose IBANs end in a full group of four, keyed by the number of groups after the check digits. That count is
# the only way to separate such an IBAN from a number or word that follows it.
_IBAN_FULL_GROUPS = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    7: "LC",
}
_IBAN_PATTERNS = (
    *(
        rf"(?:{countries})\d\d(?: [A-Z0-9]{{4}}){{{groups}}}"
        for groups, countries in _IBAN_FULL_GROUPS.items()
    ),
    r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)",
)
# Matches a phone number with a trunk prefix, unless it is part of a longer sequence of numbers.
_NATIONAL_PHONE_PATTERN = re.compile(
    r"0(?<!\d[ /]0)[1-9](?:(?: \d\d){4}|\d{1,3}[ /]\d{3,4} ?\d{3,4})(?! \d{4})"
)
_PHONE_PATTERNS = (
    r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}",
    r"\+[1-9](?:[ -]?\d){7,14}",
    r"\+[1-9]\d{0,2}(?: ?\(\d{1,4}\)(?:[ -]?\d){6,12}|(?:\.\d{1,4}){4,6})",
    _NATIONAL_PHONE_PATTERN.pattern,
)

# One pattern per PII kind. A match is replaced only if it also passes validation in that kind's pseudonymizer.
_PII_PATTERNS = {
    "email": r"[\wÀ-ž][\wÀ-ž.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,63}",
    "iban": rf"(?=[A-Z]{{2}}\d)(?:{'|'.join(_IBAN_PATTERNS)})",
    "date": DATE_PATTERN,
    "ssn": r"\d{3}-\d\d-\d{4}",
    "ipv4": r"(?:\d{1,3}\.){3}\d{1,3}",
    "phone": "|".join(_PHONE_PATTERNS),
    "card": r"[2-6]\d{12,18}|\d{16}|\d{4}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5}",
}
_COMBINED_PII_PATTERN = "|".join(
    f"(?P<{kind}>{pattern})" for kind, pattern in _PII_PATTERNS.items()
)
# The lookarounds reject matches inside a longer word or a dotted number.
_PII_REGEX = re.compile(
    rf"(?<![A-Za-z0-9])(?<!\d\.)(?:{_COMBINED_PII_PATTERN})(?![A-Za-z0-9]|\.\d)",
    re.ASCII,
)
_PLAIN_CHAR = re.compile("[A-Za-z0-9]")
_PREFILTER_PATTERN = r"@|[0-9][0-9. -]{3}"


def pseudonymize(docs: DataFrame, key: bytes, restore: bool = False) -> DataFrame:
    """Pseudonymize PII in `text` and add `replaced`: spans (`kind`, `start`, `end`) in code points, end exclusive.

    Valid card numbers, IBANs, US social security numbers, phone numbers, IPv4 addresses, dates from 1900 to 2099 and
    email local parts are replaced by valid values with the same length and separators. Equal values get the same
    pseudonym across documents regardless of punctuation, and distinct values get distinct pseudonyms. No lookup table
    or shuffle is needed: the mapping depends only on the key, and `restore` with the same key reverses it. Matches that
    fail validation are left unchanged. As with any permutation, a value maps to itself with probability 1/n in a format
    with n values. Month names may be English, French, German or Spanish. Dates like 25/12/1984, 5.3.1984 or
    5 March 1984 map consistently only within the same format, and a phone number with a leading 0 is mapped
    independently of its international form. Two-digit years are not recognised.

    A null text stays null, and null or empty texts have no spans. Long texts are searched in full. Each row, including
    duplicates, is processed independently and keeps its columns, except that an existing `replaced` is overwritten.
    Empty input gives empty output.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    schema = "replaced struct<text string, spans array<struct<kind string, start long, end long>>>"
    rewritten = with_text_columns(
        docs, partial(_pseudonymize_chunk, FeistelCipher(key, restore)), schema
    )
    spans = F.coalesce("replaced.spans", F.array())
    return rewritten.withColumns(
        {"text": F.coalesce("replaced.text", "text"), "replaced": spans}
    )


def _pseudonymize_chunk(cipher: FeistelCipher, texts: pa.Array) -> dict:
    """Pseudonymize a chunk of texts, returning None for unchanged ones to avoid serializing them back to the JVM."""
    replacements = [None] * len(texts)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        replacements[row] = _pseudonymize_text(cipher, texts[row].as_py())
    return {"replaced": replacements}


def _pseudonymize_text(cipher: FeistelCipher, text: str) -> tuple[str, list] | None:
    parts = []
    spans = []
    last_end = 0
    search_start = 0
    while match := _PII_REGEX.search(text, search_start):
        pseudonym = _PSEUDONYMIZERS[match.lastgroup](cipher, match[0])
        if pseudonym is None:
            search_start = match.start() + 1
            continue
        parts += [text[last_end : match.start()], pseudonym]
        spans.append((match.lastgroup, *match.span()))
        last_end = search_start = match.end()
    return ("".join([*parts, text[last_end:]]), spans) if spans else None


def _extract_digits(value: str) -> str:
    return "".join(char for char in value if char in digits)


def _replace_digits(value: str, new_digits: Iterable[str]) -> str:
    replacements = iter(new_digits)
    return "".join(next(replacements) if char in digits else char for char in value)


def _permute_digits(cipher: FeistelCipher, number: str, tweak: str) -> str:
    return "".join(cipher.choices(number, [digits] * len(number), tweak))


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(payload))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def _pseudonymize_card(cipher: FeistelCipher, value: str) -> str | None:
    """Pseudonymize a card number, preserving the first digit, which identifies the card network."""
    number = _extract_digits(value)
    if _luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + _permute_digits(cipher, number[1:-1], f"card {number[0]}")
    return _replace_digits(value, payload + _luhn_check_digit(payload))


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(
        str(int(char, 36)) for char in f"{account}{country}00" if char != " "
    )
    return f"{98 - int(number) % 97:02}"


def _pseudonymize_iban(cipher: FeistelCipher, value: str) -> str | None:
    """Pseudonymize an IBAN, preserving the country code and any letters, such as those in the bank code."""
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:]
    if _iban_check_digits(country, account) != check_digits:
        return None
    account = _replace_digits(
        account, _permute_digits(cipher, _extract_digits(account), f"iban {country}")
    )
    return country + _iban_check_digits(country, account) + account


def _pseudonymize_ssn(cipher: FeistelCipher, value: str) -> str | None:
    parts = [int(part) for part in value.split("-")]
    if not all(
        part in allowed for part, allowed in zip(parts, _SSN_PARTS, strict=True)
    ):
        return None
    return "{:03}-{:02}-{:04}".format(*cipher.choices(parts, _SSN_PARTS, "ssn"))


def _pseudonymize_phone(cipher: FeistelCipher, value: str) -> str:
    """Pseudonymize a phone number, preserving +1 or +7, two digits after any other plus, or one after a trunk 0."""
    number = _extract_digits(value)
    prefix_length = (
        1
        if value.startswith(("+1", "+7"))
        else 2 if value[0] == "+" or _NATIONAL_PHONE_PATTERN.fullmatch(value) else 0
    )
    return _replace_digits(
        value,
        number[:prefix_length]
        + _permute_digits(cipher, number[prefix_length:], "phone"),
    )


def _pseudonymize_ipv4(cipher: FeistelCipher, value: str) -> str | None:
    parts = value.split(".")
    octets = [int(part) for part in parts]
    octet_ranges = [_OCTETS_BY_WIDTH[len(part)] for part in parts]
    if not all(
        octet in allowed for octet, allowed in zip(octets, octet_ranges, strict=True)
    ):
        return None
    return ".".join(map(str, cipher.choices(octets, octet_ranges, "ipv4")))


def _pseudonymize_email(cipher: FeistelCipher, value: str) -> str:
    """Pseudonymize an email's local part, preserving character class and case. Accented letters and the domain stay."""
    local_part, _, domain = value.partition("@")
    chars = _PLAIN_CHAR.findall(local_part)
    alphabets = [digits if char in digits else ascii_lowercase for char in chars]
    replacements = iter(
        cipher.choices(
            [char.lower() for char in chars], alphabets, f"email {domain.lower()}"
        )
    )
    pseudonym = _PLAIN_CHAR.sub(
        lambda match: (
            next(replacements).upper() if match[0].isupper() else next(replacements)
        ),
        local_part,
    )
    return f"{pseudonym}@{domain}"


_PSEUDONYMIZERS = dict(
    email=_pseudonymize_email,
    iban=_pseudonymize_iban,
    date=permute_date,
    ssn=_pseudonymize_ssn,
    ipv4=_pseudonymize_ipv4,
    phone=_pseudonymize_phone,
    card=_pseudonymize_card,
)

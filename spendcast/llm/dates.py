"""Date formats and format-preserving permutation of dates."""

import re
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import product

from spendcast.llm.feistel import FeistelCipher

_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)

Names = tuple[str, ...]

# Month names by language.
_ENGLISH_MONTHS = tuple(
    "january february march april may june july august september october november december".split()
)
_FRENCH_MONTHS = tuple(
    "janvier février mars avril mai juin juillet août septembre octobre novembre décembre".split()
)
_GERMAN_MONTHS = tuple(
    "januar februar märz april mai juni juli august september oktober november dezember".split()
)
_SPANISH_MONTHS = tuple(
    "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre".split()
)
_ABBREVIATED_MONTHS = tuple(name[:3] for name in _ENGLISH_MONTHS)

# Day and month numbers, with and without zero padding.
_NUMBERS = tuple(
    tuple(str(number).zfill(width) for number in range(1, 32)) for width in (2, 1)
)
_ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
_ORDINALS = tuple(
    f"{number}{_ORDINAL_SUFFIXES.get(number, 'th')}" for number in range(1, 32)
)

# Supported day and month representations for each layout. If a date is ambiguous, the first match takes precedence.
_LAYOUTS = {
    "{year}-{month}-{day}": (_NUMBERS, _NUMBERS),
    "{year}/{month}/{day}": (_NUMBERS, _NUMBERS),
    "{day}.{month}.{year}": (_NUMBERS, _NUMBERS),
    "{month}/{day}/{year}": (_NUMBERS, _NUMBERS),
    "{day}/{month}/{year}": (_NUMBERS, _NUMBERS),
    "{day}-{month}-{year}": (_NUMBERS, (*_NUMBERS, _ABBREVIATED_MONTHS)),
    "{day} {month} {year}": (
        (*_NUMBERS, _ORDINALS),
        (_ABBREVIATED_MONTHS, _ENGLISH_MONTHS, _FRENCH_MONTHS),
    ),
    "{month} {day}, {year}": (
        (*_NUMBERS, _ORDINALS),
        (_ABBREVIATED_MONTHS, _ENGLISH_MONTHS),
    ),
    "{day}. {month} {year}": (_NUMBERS, (_GERMAN_MONTHS,)),
    "{day} de {month} de {year}": (_NUMBERS, (_SPANISH_MONTHS,)),
}

# Matches candidate dates in any supported layout, including the hour if a time is attached.
DATE_PATTERN = (
    r"\d{4}[-/]\d\d?[-/]\d\d?(?:T\d\d(?=:))?"
    r"|\d\d?(?:\.\d\d?\.|/\d\d?/|-(?:\d\d?|[A-Za-z]{3})-)\d{4}"
    r"|\d\d?(?:[A-Za-z]{2}|\.| [Dd][Ee])? [A-Za-zÀ-ž]{3,10}(?: [Dd][Ee])? \d{4}"
    r"|[A-Za-z]{3,9}+ \d\d?(?:[A-Za-z]{2})?, \d{4}"
)
_HOUR_SUFFIX_PATTERN = re.compile(r"(?<=\d)T\d\d$")


@dataclass(frozen=True)
class _DateFormat:
    """A lowercase date format: a layout with one day representation and one month representation."""

    layout: str
    days: Names
    months: Names

    def write(self, day: date) -> str:
        return self.layout.format(
            year=day.year, month=self.months[day.month - 1], day=self.days[day.day - 1]
        )

    def read(self, match: re.Match) -> date | None:
        try:
            day = date(
                int(match["year"]),
                self.months.index(match["month"]) + 1,
                self.days.index(match["day"]) + 1,
            )
        except ValueError:
            return None
        return day if _FIRST_DAY <= day <= _LAST_DAY else None


_FIELD_PATTERNS = {
    "year": r"(?P<year>\d{4})",
    "month": r"(?P<month>\w+)",
    "day": r"(?P<day>\w+)",
}
_DATE_FORMATS = {
    re.compile(layout.replace(".", r"\.").format(**_FIELD_PATTERNS)): [
        _DateFormat(layout, *names) for names in product(*variants)
    ]
    for layout, variants in _LAYOUTS.items()
}


def permute_date(cipher: FeistelCipher, value: str) -> str | None:
    """Permute a date, preserving its format, field widths and case. Return None if it is not a date in 1900-2099.

    All formats share one permutation of days. Cycle walking finds the first date that has the same field widths and
    parses back with the same format, so 25/12/1984 never becomes 03/12/2001, which would be parsed as month-first.
    """
    date_text = _HOUR_SUFFIX_PATTERN.sub("", value)
    parsed = _read(date_text.lower())
    if parsed is None:
        return None
    (date_format, day), widths = parsed, _field_widths(date_text)
    while True:
        day = _FIRST_DAY + timedelta(
            cipher.number(
                (day - _FIRST_DAY).days, (_LAST_DAY - _FIRST_DAY).days + 1, "date"
            )
        )
        candidate = date_format.write(day)
        if _field_widths(candidate) == widths and _read(candidate) == (
            date_format,
            day,
        ):
            cased_chars = (
                new.upper() if old.isupper() else new
                for old, new in zip(date_text, candidate, strict=True)
            )
            return "".join(cased_chars) + value[len(date_text) :]


def _read(text: str) -> tuple[_DateFormat, date] | None:
    for pattern, date_formats in _DATE_FORMATS.items():
        if match := pattern.fullmatch(text):
            for date_format in date_formats:
                if day := date_format.read(match):
                    return date_format, day
    return None


def _field_widths(text: str) -> list[int]:
    return [len(field) for field in re.split(r"\W", text)]

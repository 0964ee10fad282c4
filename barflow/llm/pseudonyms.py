"""Replace personal numbers and dates by pseudonyms of the same format.

A keyed Feistel network permutes each kind of value within itself: card numbers become other valid
card numbers, dates other dates. The same value gets the same pseudonym in every document, so
records stay linked, and only the key leads back.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from bisect import bisect_left
from collections.abc import Callable
from datetime import date, timedelta
from functools import cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from barflow.sources.tables import read_table

ROUNDS = 8
FIRST_DAY, DAYS = date(1900, 1, 1), 73_049  # to 2099-12-31
KINDS = ("card", "phone", "address", "date", "email", "iban", "ssn")
RESULT = f"struct<text: string, {', '.join(f'{kind}: int' for kind in KINDS)}>"
# Length of an international bank account number, by country.
IBAN_LENGTH = {
    "AE": 23, "AT": 20, "BE": 16, "BG": 22, "BR": 29, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20,
    "ES": 24, "FI": 18, "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IS": 26, "IT": 27,
    "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24,
    "SA": 24, "SE": 24, "SI": 19, "SK": 24, "TR": 26, "UA": 29,
}
# Telephone country codes: 1 and 7, those of two digits, and all others of three.
COUNTRY_CODE = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3}")
PATTERN = re.compile(r"""
    (?<![\w@.+-])(?P<email>[A-Za-z0-9][A-Za-z0-9._+-]*)(?=@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)
  | (?<![\w.])(?P<address>\d{1,3}(?:\.\d{1,3}){3})(?![\w]|\.\d)
  | (?<![\w+])(?P<date>\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4}|(?<![./])\d{1,2}/\d{1,2}/\d{4})(?!\w)
  | (?<![\w.-])(?P<ssn>\d{3}-\d\d-\d{4})(?!\w|[.-]\d)
  | (?<!\w)(?P<phone>\+\d{1,3}[ -]?\(?\d{3}\)?[ -]?\d{3}[ -]?\d{4}
      | \+[2-9]\d(?:[ .-]?\(?\d{1,5}\)?)(?:[ .-]?\d{2,5}){1,5}
      | \(\d{3}\)[ ]?\d{3}-\d{4}
      | (?<![.-])(?:\d{3}-\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4})(?![.-]\d))(?!\w)
  | (?<!\w)(?P<iban>[A-Z]{2}\d\d(?:[ ]?[A-Z0-9]){11,27})
  | (?<![\w+])(?P<card>\d(?:[ -]?\d){12,18})(?!\w)
""", re.VERBOSE | re.ASCII)


def permute(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """A keyed permutation of the numbers below size, or its inverse.

    The Feistel network works on a slightly larger rectangle; numbers that leave the range walk on
    along their cycle until they return.
    """
    if size < 2:
        return value
    side = isqrt(size - 1) + 1
    sides = (side, -(-size // side))

    def noise(round_: int, half: int) -> int:
        data = f"{kind}/{size}/{round_}/{half}".encode()
        return int.from_bytes(hashlib.blake2b(data, key=key, digest_size=16).digest(), "big")

    while True:
        halves = list(divmod(value, sides[1]))
        for k in reversed(range(ROUNDS)) if back else range(ROUNDS):
            change = noise(k, halves[1 - k % 2])
            halves[k % 2] = (halves[k % 2] + (-change if back else change)) % sides[k % 2]
        value = halves[0] * sides[1] + halves[1]
        if value < size:
            return value


def check_digit(digits: str) -> str:
    """The Luhn digit that completes a number."""
    total = sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def card_span(run: str, inner: bool = False) -> tuple[int, int] | None:
    """Where a valid card number lies in a run of digit groups, which may hold an expiry date or a code too.

    It is the whole run or else, and always if inner, the longest valid part whose groups have three
    digits or more.
    """
    def valid(part: str) -> bool:
        digits = "".join(c for c in part if c.isdigit())
        return 13 <= len(digits) <= 19 and check_digit(digits[:-1]) == digits[-1]

    if not inner and valid(run):
        return 0, len(run)
    groups = [(m.start(), m.end()) for m in re.finditer(r"\d+", run)]
    parts = []
    for k, (start, _) in enumerate(groups):
        for a, end in groups[k:]:
            if end - a < 3:
                break
            parts.append((start, end))
    return next((x for x in sorted(parts, key=lambda x: x[0] - x[1]) if valid(run[slice(*x)])), None)


def iban_check(country: str, account: str) -> str:
    """The two digits that complete a bank account number."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country) + '00') % 97:02}"


def iban_end(text: str, start: int) -> int | None:
    """Where the valid bank account number that begins at start ends; it may stand in groups."""
    at, number = start, ""
    wanted = IBAN_LENGTH.get(text[start:start + 2], 0)
    while len(number) < wanted and at < len(text):
        number += text[at].strip()
        at += 1
    whole = wanted and len(number) == wanted and not re.match(r"\w", text[at:at + 1]) and re.fullmatch("[A-Z0-9]+", number)
    return at if whole and iban_check(number[:2], number[4:]) == number[2:4] else None


def replace_values(text: str, new: Callable[[str, str], str | None]) -> str:
    """text with each value that PATTERN finds replaced by new(kind, value), unless that is None."""
    out, done, at, tried = [], 0, 0, 0
    while match := PATTERN.search(text, at):
        start, end = match.span()
        if match.lastgroup == "card":
            span = card_span(match[0], inner=start < tried)
            if span is None:  # a value may begin at one of the next groups
                tried, at = max(tried, end), start + len(re.match(r"\d+", match[0])[0])
                continue
            start, end = start + span[0], start + span[1]
        if match.lastgroup == "iban":
            end = iban_end(text, start)
            if end is None:
                at = start + 4
                continue
        value, at = new(match.lastgroup, text[start:end]), end
        if value is not None:
            out += text[done:start], value
            done = end
    return "".join(out) + text[done:]


def _refilled(pattern: str, digits: str) -> str:
    """pattern with its digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in pattern)


@cache
def _dates_written(day_digits: int, month_digits: int, late: bool) -> list[date]:
    """The dates whose day and month have so many digits (2: with a leading zero too, if both are 2), if late only days after the 12th."""
    padded = day_digits == month_digits == 2
    days = (FIRST_DAY + timedelta(k) for k in range(DAYS))
    return [d for d in days if (padded or (len(str(d.day)), len(str(d.month))) == (day_digits, month_digits)) and (d.day > 12 or not late)]


def _slash_date(value: str, move: Callable[[int, int], int]) -> str | None:
    """Dates with a part of one digit, or with the month first, which only a day after the 12th tells: they stay so."""
    first, second, year = value.split("/")
    month_first = int(second) > 12
    day, month = (second, first) if month_first else (first, second)
    dates = _dates_written(len(day), len(month), month_first)
    try:
        number = bisect_left(dates, wanted := date(int(year), int(month), int(day)))
    except ValueError:
        return None
    if number == len(dates) or dates[number] != wanted:
        return None
    new = dates[move(number, len(dates))]
    day, month = str(new.day).zfill(len(day)), str(new.month).zfill(len(month))
    return f"{month}/{day}/{new.year}" if month_first else f"{day}/{month}/{new.year}"


def _same_shape(local: str, move: Callable[[int, int], int]) -> str:
    """Letters become letters and digits digits, read as one number of mixed base."""
    bases = [10 if c.isdigit() else 26 if c.isalpha() else 1 for c in local]
    value, size = 0, 1
    for c, base in zip(local, bases):
        value, size = value * base + (int(c) if base == 10 else ord(c.lower()) - 97 if base == 26 else 0), size * base
    value, out = move(value, size), []
    for c, base in zip(reversed(local), reversed(bases)):
        value, place = divmod(value, base)
        letter = str(place) if base == 10 else chr(97 + place) if base == 26 else c
        out.append(letter.upper() if c.isupper() else letter)
    return "".join(reversed(out))


def pseudonym(kind: str, value: str, key: bytes, back: bool = False) -> str | None:
    """The pseudonym of a value, or with back the value of a pseudonym; None if the value isn't valid."""
    move = lambda number, size: permute(number, size, key, kind, back)
    digits = "".join(c for c in value if c.isdigit())
    if kind == "email":
        return _same_shape(value, move)
    if kind == "iban":
        number = value.replace(" ", "")
        account = _same_shape(number[4:], move)
        new = iter(number[:2] + iban_check(number[:2], account) + account)
        return "".join(c if c == " " else next(new) for c in value)
    if kind == "ssn":
        area, group, serial = map(int, value.split("-"))
        if area in (0, 666) or area > 899 or not group or not serial:
            return None
        area, rest = divmod(move(((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1, 898 * 99 * 9999), 99 * 9999)
        return f"{area + 1 + (area >= 665):03}-{rest // 9999 + 1:02}-{rest % 9999 + 1:04}"
    if kind == "card":
        if check_digit(digits[:-1]) != digits[-1]:
            return None
        body = digits[0] + str(move(int(digits[1:-1]), 10 ** (len(digits) - 2))).zfill(len(digits) - 2)
        return _refilled(value, body + check_digit(body))
    if kind == "phone":
        stays = max(len(digits) - 10, len(COUNTRY_CODE.match(digits)[0])) if value[0] == "+" else 0
        own = len(digits) - stays
        return _refilled(value, digits[:stays] + str(move(int(digits[stays:]), 10 ** own)).zfill(own)) if 7 <= own <= 10 else None
    if kind == "address":
        parts = [int(x) for x in value.split(".")]
        if max(parts) > 255 or any(len(x) > 1 and x[0] == "0" for x in value.split(".")):
            return None
        return ".".join(map(str, move(int.from_bytes(bytes(parts), "big"), 1 << 32).to_bytes(4, "big")))
    if "/" in value and (len(value) < 10 or int(value[3:5]) > 12):
        return _slash_date(value, move)
    year_first = value[4] == "-"
    year, month, day = (digits[:4], digits[4:6], digits[6:]) if year_first else (digits[4:], digits[2:4], digits[:2])
    try:
        number = (date(int(year), int(month), int(day)) - FIRST_DAY).days
    except ValueError:
        return None
    if not 0 <= number < DAYS:
        return None
    new = FIRST_DAY + timedelta(move(number, DAYS))
    return _refilled(value, new.strftime("%Y%m%d" if year_first else "%d%m%Y"))


def pseudonymised(text: Column | str, key: str) -> Column:
    """A text with its personal values replaced, and how many of each kind were.

    Kinds: card numbers with a right check digit; phone numbers with a country code (which stays) or in
    the North American forms without one; IPv4 addresses; dates from 1900 to 2099 as yyyy-mm-dd,
    dd.mm.yyyy, d/m/yyyy or m/d/yyyy; the local part of e-mail addresses; bank account numbers (IBAN)
    with right check digits; and US social security numbers. A date such as 3/4/1990 counts as day
    first. One with a part of a single digit, or with the month first, is linked only with dates
    written the same way. Invalid values stay. A null text stays null and an empty one empty, with no
    replacements.
    """
    secret = hashlib.blake2b(key.encode(), digest_size=32).digest()

    @F.arrow_udf(RESULT)
    def replaced(texts: pa.Array) -> pa.Array:
        known: dict[tuple[str, str], str | None] = {}
        counts, out = {kind: [] for kind in KINDS}, []
        for text in texts:
            found = dict.fromkeys(KINDS, 0)

            def new(kind: str, value: str) -> str | None:
                if (kind, value) not in known:
                    known[kind, value] = pseudonym(kind, value, secret)
                found[kind] += known[kind, value] is not None
                return known[kind, value]

            text = text.as_py()
            out.append(None if text is None else replace_values(text, new))
            for kind, n in found.items():
                counts[kind].append(n)
        return pa.StructArray.from_arrays([pa.array(out, pa.string()), *(pa.array(counts[k], pa.int32()) for k in KINDS)], ["text", *KINDS])

    return replaced(F.col(text) if isinstance(text, str) else text)


def pseudonymise_documents(docs: DataFrame, key: str) -> DataFrame:
    """doc_id, text with pseudonyms, and the number of replaced values by kind, for every document.

    docs needs doc_id and text; other columns are ignored. Each row gives a row, so repeated ones stay.
    """
    return docs.select("doc_id", pseudonymised("text", key).alias("new")).select("doc_id", "new.*")


def private_values(spark: SparkSession, root: str) -> DataFrame:
    """All documents with their personal values replaced under the key in barflow.pseudonym.key.

    Without that setting a random key is drawn: values stay linked within the result, but with no other run's.
    """
    key = spark.conf.get("barflow.pseudonym.key", None) or secrets.token_hex(32)
    return pseudonymise_documents(read_table(spark, root, "documents"), key)

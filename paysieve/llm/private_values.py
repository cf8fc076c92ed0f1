"""PII and secret types to pseudonymize, with the rules to detect, validate, parse and format each one.

Each type parses a valid value into an array of symbols, such that any other array with the same ranges also encodes
a valid value of the same length. Permuting the symbols is therefore format-preserving.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.llm.expressions import let
from paysieve.llm.feistel import make_symbol

_ALPHANUMERIC = "[0-9A-Za-z]"
_DIGIT = "[0-9]"
_NUMBER = "[0-9]+"
# Number boundaries: reject matches next to another digit, either directly or across a dot or dash.
_NUMBER_START = r"(?<![0-9][.-])"
_NUMBER_END = r"(?![0-9A-Za-z]|[.-][0-9])"

# (212) 555-0199 or 212-555-0199 with an optional +1 prefix, or any country code followed by 7 to 14 digits.
_PARENTHESIZED_AREA_CODE = r"\([0-9]{3}\) ?[0-9]{3}[ .-]"
_DELIMITED_AREA_CODE = (
    r"(?:(?<=\+1[.-])|" + _NUMBER_START + r")[0-9]{3}[.-][0-9]{3}[.-]"
)
_NORTH_AMERICAN_PHONE = (
    rf"(?:\+1[ .-]?)?(?:{_PARENTHESIZED_AREA_CODE}|{_DELIMITED_AREA_CODE})[0-9]{{4}}"
)
_INTERNATIONAL_PHONE = r"\+[1-9](?:[ .-]?\(?[0-9]\)?){7,14}(?<=[0-9])"

# Dates cover the years 1900 to 2099. The product of the two radixes is the number of days in that range.
_MIN_DATE = "1900-01-01"
_DAY_RADIXES = (17, 4297)


@dataclass(frozen=True)
class PiiType:
    """A PII type: ``pattern`` detects, ``is_valid`` validates, ``symbols`` parses and ``write`` formats a value."""

    name: str
    pattern: str
    symbols: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = lambda value: F.lit(True)


def find_all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` in ``text`` with the corresponding element of ``replacements``."""
    parts = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda prefix, repl: F.concat_ws("", prefix, repl),
    )
    return F.array_join(parts, "")


def _make_range_symbol(value: Column, *ranges: tuple[int, int]) -> Column:
    """Build a symbol restricted to the range containing ``value``. ``ranges`` are inclusive and must be ascending."""
    branches = (
        F.when(value <= last, make_symbol(value, first, last - first + 1))
        for first, last in ranges
    )
    return F.coalesce(*branches)


def _numbers(value: Column, pattern: str) -> Column:
    return find_all(value, pattern).cast("array<int>")


def _make_alphanumeric_pii_type(name: str, pattern: str, secret_part: str) -> PiiType:
    """Build a PII type that replaces alphanumerics in the single ``secret_part`` match, keeping character classes."""
    char_ranges = [(ord(first), ord(last)) for first, last in ("09", "AZ", "az")]

    def extract_secret(value: Column) -> Column:
        return F.regexp_extract(value, secret_part, 0)

    def extract_symbols(value: Column) -> Column:
        return F.transform(
            find_all(extract_secret(value), _ALPHANUMERIC),
            lambda char: _make_range_symbol(F.ascii(char), *char_ranges),
        )

    def format_value(value: Column, codes: Column) -> Column:
        new_secret = replace_matches(
            extract_secret(value),
            _ALPHANUMERIC,
            F.transform(codes, lambda code: F.char(code)),
        )
        return F.overlay(value, new_secret, F.regexp_instr(value, F.lit(secret_part)))

    return PiiType(name, pattern, extract_symbols, format_value)


def _luhn_remainder(digits: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        F.reverse(digits),
        lambda digit, i: F.when(i % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10


def _extract_card_symbols(value: Column) -> Column:
    """Extract all digits except the first (the card network, preserved) and the last (the check digit, recomputed)."""
    inner = let(
        _numbers(value, _DIGIT), lambda digits: F.slice(digits, 2, F.size(digits) - 2)
    )
    return F.transform(inner, lambda digit: make_symbol(digit, 0, 10))


def _format_card(value: Column, inner: Column) -> Column:
    payload = F.array_prepend(inner, F.substring(value, 1, 1).cast("int"))
    check_digit = F.pmod(-_luhn_remainder(F.array_append(payload, 0)), F.lit(10))
    return replace_matches(value, _DIGIT, F.array_append(payload, check_digit))


def _iban_remainder(value: Column) -> Column:
    characters = find_all(
        F.concat(F.substr(value, F.lit(5)), F.substring(value, 1, 4)), _ALPHANUMERIC
    )
    numbers = F.transform(characters, lambda char: F.conv(char, 36, 10).cast("int"))

    def update_remainder(remainder: Column, number: Column) -> Column:
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    return F.aggregate(numbers, F.lit(0), update_remainder)


def _format_iban(value: Column, digits: Column) -> Column:
    zeroed_iban = F.concat(
        F.substring(value, 1, 2),
        F.lit("00"),
        replace_matches(F.substr(value, F.lit(5)), _DIGIT, digits),
    )
    return let(
        zeroed_iban,
        lambda iban: F.overlay(
            iban, F.format_string("%02d", 98 - _iban_remainder(iban)), 3
        ),
    )


def _extract_phone_symbols(value: Column) -> Column:
    """Extract digits after the country code. A leading 2-9 in a North American area code or exchange stays in 2-9."""

    def make_digit_symbol(digit: Column, i: Column) -> Column:
        return F.when(
            i.isin(0, 3), _make_range_symbol(digit, (0, 1), (2, 9))
        ).otherwise(make_symbol(digit, 0, 10))

    return F.transform(
        _numbers(F.substr(value, F.length(_extract_country_code(value)) + 1), _DIGIT),
        make_digit_symbol,
    )


def _extract_country_code(phone: Column) -> Column:
    return F.regexp_extract(phone, r"^\+(?:[17]|[0-9]{2,3}(?![0-9])|[0-9]{1,2})", 0)


def _format_phone(value: Column, digits: Column) -> Column:
    return replace_matches(
        value, _DIGIT, F.concat(_numbers(_extract_country_code(value), _DIGIT), digits)
    )


def _extract_ssn_symbols(value: Column) -> Column:
    area, group, serial = (_numbers(value, _NUMBER)[i] for i in range(3))
    return F.array(
        _make_range_symbol(area, (1, 665), (667, 899)),
        make_symbol(group, 1, 99),
        make_symbol(serial, 1, 9999),
    )


def _make_date_pii_type(pattern: str, date_format: str) -> PiiType:
    """Build a PII type for one date format. A given date maps to the same pseudonym in every format."""
    high, low = _DAY_RADIXES
    year, month, day = (
        (date_format.index(field) + 1, len(field)) for field in ("yyyy", "MM", "dd")
    )

    def to_day_offset(value: Column) -> Column:
        iso_date = F.concat_ws(
            "-", *(F.substring(value, *field) for field in (year, month, day))
        )
        return F.datediff(iso_date.try_cast("date"), F.lit(_MIN_DATE))

    def extract_symbols(value: Column) -> Column:
        return F.array(
            make_symbol(F.floor(to_day_offset(value) / low), 0, high),
            make_symbol(to_day_offset(value) % low, 0, low),
        )

    def format_value(value: Column, parts: Column) -> Column:
        iso_date = F.date_add(F.lit(_MIN_DATE), parts[0] * low + parts[1]).cast(
            "string"
        )
        replacement = (
            date_format.replace("yyyy", "$1").replace("MM", "$2").replace("dd", "$3")
        )
        return F.regexp_replace(iso_date, "(.+)-(.+)-(.+)", replacement)

    bounded_pattern = f"{_NUMBER_START}{pattern}(?:{_NUMBER_END}|(?=T[0-9]))"
    return PiiType(
        "date",
        bounded_pattern,
        extract_symbols,
        format_value,
        lambda value: to_day_offset(value).between(0, high * low - 1),
    )


EMAIL = _make_alphanumeric_pii_type(
    "email",
    r"[\p{L}0-9][\p{L}0-9._%+-]{0,63}+@(?:[\p{L}0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
    secret_part=r".+(?=\.)",
)
ACCESS_KEY = _make_alphanumeric_pii_type(
    "access_key",
    r"(?:A[KS]IA[0-9A-Z]{16}|gh[opsu]_[0-9A-Za-z]{36})(?![0-9A-Za-z])",
    secret_part="(?<=^.{4}).+",
)
# After a colon, the value must be quoted or contain a digit, to avoid matching prose like "password: required".
SECRET = _make_alphanumeric_pii_type(
    "secret",
    r"(?i:password|passwd|secret|token|api[_-]?key)[\"']? {0,3}(?:= {0,3}|: {0,3}(?=[\"']|[^\s0-9]{0,64}[0-9]))"
    r"[\"']?[^\s\"',;]{6,}",
    secret_part="(?s)(?<=[=:]).+",
)
CARD = PiiType(
    "card",
    _NUMBER_START
    + r"[2-6][0-9]{3}(?:[0-9]{9,15}|(?: [0-9]{4}){3}|(?:-[0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})"
    + _NUMBER_END,
    _extract_card_symbols,
    _format_card,
    lambda value: _luhn_remainder(_numbers(value, _DIGIT)) == 0,
)
IBAN = PiiType(
    "iban",
    r"[A-Z]{2}[0-9]{2}(?:[0-9A-Z]{11,30}| [0-9A-Z]{4}(?: (?![A-Z]{4})[0-9A-Z]{4}){1,6}(?: [0-9]{1,3})?)(?![0-9A-Za-z])",
    lambda value: F.transform(
        _numbers(F.substr(value, F.lit(5)), _DIGIT),
        lambda digit: make_symbol(digit, 0, 10),
    ),
    _format_iban,
    lambda value: (_iban_remainder(value) == 1)
    & F.substring(value, 3, 2).between("02", "98"),
)
SOCIAL_SECURITY_NUMBER = PiiType(
    "social_security_number",
    _NUMBER_START
    + r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"
    + _NUMBER_END,
    _extract_ssn_symbols,
    lambda value, parts: F.format_string(
        "%03d-%02d-%04d", parts[0], parts[1], parts[2]
    ),
)
PHONE = PiiType(
    "phone",
    f"(?:{_NORTH_AMERICAN_PHONE}|{_INTERNATIONAL_PHONE}){_NUMBER_END}",
    _extract_phone_symbols,
    _format_phone,
)
IP_ADDRESS = PiiType(
    "ip_address",
    _NUMBER_START
    + r"(?:(?:0|[1-9][0-9]{0,2})\.){3}(?:0|[1-9][0-9]{0,2})"
    + _NUMBER_END,
    lambda value: F.transform(
        _numbers(value, _NUMBER),
        lambda octet: _make_range_symbol(octet, (0, 9), (10, 99), (100, 255)),
    ),
    lambda value, octets: replace_matches(value, _NUMBER, octets),
    lambda value: F.array_max(_numbers(value, _NUMBER)) <= 255,
)
ISO_DATE = _make_date_pii_type("[0-9]{4}-[0-9]{2}-[0-9]{2}", "yyyy-MM-dd")
DAY_FIRST_DATE = _make_date_pii_type(r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}", "dd.MM.yyyy")
MONTH_FIRST_DATE = _make_date_pii_type("[0-9]{2}/[0-9]{2}/[0-9]{4}", "MM/dd/yyyy")

# If two types match at the same position, the one listed first takes precedence.
PII_TYPES = (
    EMAIL,
    SECRET,
    ACCESS_KEY,
    IBAN,
    CARD,
    SOCIAL_SECURITY_NUMBER,
    PHONE,
    IP_ADDRESS,
    ISO_DATE,
    DAY_FIRST_DATE,
    MONTH_FIRST_DATE,
)
# Every value of the types above contains a match for this pattern.
PII_PREFILTER_PATTERN = "[0-9@=:_]|A[KS]IA"

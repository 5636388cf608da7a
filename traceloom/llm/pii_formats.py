"""PII formats: detection patterns, validation and format-preserving pseudonymization.

Each format encodes a match as mixed-radix digits, permutes them, and renders the result in the
original layout. Matches that fail validation yield null.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from traceloom.llm.columns import let
from traceloom.llm.feistel import FeistelCipher

# The 400 years starting at this date span exactly 189 x 773 days.
_MIN_DATE = "1800-01-01"
_DAY_RADICES = (189, 773)


@dataclass(frozen=True)
class PiiFormat:
    """A Java regex `pattern` with no capturing groups, and a `pseudonym` function for matches."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("."), 0)


def _extract_numbers(text: Column, pattern: str = "[0-9]+") -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0).cast("array<int>")


def interleave(segments: Column, replacements: Column) -> Column:
    """Join `segments` into a string, following each with the replacement at the same index."""
    return F.array_join(
        F.zip_with(
            segments, replacements, lambda left, right: F.concat_ws("", left, right)
        ),
        "",
    )


def _replace_digits(template: Column, digits: Column) -> Column:
    return interleave(F.split(template, "[0-9]"), digits)


def _permute_alphanumerics(
    text: Column, permute: FeistelCipher, domain: str | Column
) -> Column:
    """Map digits to digits and letters to letters, preserving case and all other characters."""

    def base_code(char: Column) -> Column:
        base_char = F.when(char.between("0", "9"), "0").when(
            char.between("a", "z"), "a"
        )
        return F.ascii(base_char.when(char.between("A", "Z"), "A").otherwise(char))

    def radix(char: Column) -> Column:
        return (
            F.when(char.between("0", "9"), 10)
            .when(char.rlike("[A-Za-z]"), 26)
            .otherwise(1)
        )

    def permute_chars(chars: Column) -> Column:
        digits = F.transform(chars, lambda char: F.ascii(char) - base_code(char))
        permuted = F.zip_with(
            chars,
            permute(digits, F.transform(chars, radix), domain),
            lambda char, digit: F.when(
                radix(char) > 1, F.char(base_code(char) + digit)
            ).otherwise(char),
        )
        return F.array_join(permuted, "")

    return let(_split_characters(text), permute_chars)


def _pseudonymize_email(text: Column, permute: FeistelCipher) -> Column:
    """Pseudonymize an email address, preserving the top-level domain."""
    tld = F.substring_index(text, ".", -1)
    prefix = F.left(text, F.length(text) - F.length(tld))
    return F.concat(_permute_alphanumerics(prefix, permute, "email"), tld)


def _pseudonymize_iban(text: Column, permute: FeistelCipher) -> Column:
    """Pseudonymize a mod-97-valid IBAN, keeping the country code and recomputing check digits."""
    country = F.substring(text, 1, 2)

    def with_check_digits(account: Column) -> Column:
        chars = F.regexp_extract_all(
            F.concat(account, country, F.lit("00")), F.lit("[0-9A-Z]"), 0
        )
        numbers = F.transform(chars, lambda char: F.conv(char, 36, 10))
        remainder = F.aggregate(
            numbers, F.lit(0), lambda acc, x: F.concat(acc, x).cast("int") % 97
        )
        return F.format_string("%s%02d%s", country, 98 - remainder, account)

    account = F.substr(text, F.lit(5))
    pseudonym = let(
        _permute_alphanumerics(account, permute, country), with_check_digits
    )
    return F.when(with_check_digits(account) == text, pseudonym)


def _luhn_remainder(digits: Column) -> Column:
    terms = F.transform(
        F.reverse(digits),
        lambda digit, index: digit + index % 2 * (digit + (digit > 4).cast("int")),
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10


def _pseudonymize_account(text: Column, permute: FeistelCipher) -> Column:
    """Pseudonymize a number, preserving its Luhn remainder so card validity never changes."""

    def permute_digits(digits: Column) -> Column:
        payload_length = F.size(digits) - 1
        payload = permute(
            F.slice(digits, 1, payload_length),
            F.array_repeat(F.lit(10), payload_length),
            "account",
        )

        def append_check_digit(permuted: Column) -> Column:
            remainder_diff = _luhn_remainder(digits) - _luhn_remainder(
                F.array_append(permuted, 0)
            )
            return F.array_append(permuted, F.pmod(remainder_diff, F.lit(10)))

        return _replace_digits(text, let(payload, append_check_digit))

    return let(_extract_numbers(text, "[0-9]"), permute_digits)


def _pseudonymize_card(text: Column, permute: FeistelCipher) -> Column:
    return F.when(
        _luhn_remainder(_extract_numbers(text, "[0-9]")) == 0,
        _pseudonymize_account(text, permute),
    )


def _pseudonymize_phone(text: Column, permute: FeistelCipher) -> Column:
    """Pseudonymize a phone number of 8 to 15 digits, preserving a delimited country code."""
    country = F.regexp_extract(text, r"^\+[0-9]{1,3}(?![0-9])", 0)
    national = F.substr(text, F.length(country) + 1)
    is_valid = F.regexp_count(text, F.lit("[0-9]")).between(8, 15)

    def permute_digits(digits: Column) -> Column:
        permuted = permute(digits, F.array_repeat(F.lit(10), F.size(digits)), "phone")
        return F.concat(country, _replace_digits(national, permuted))

    return F.when(is_valid, let(_extract_numbers(national, "[0-9]"), permute_digits))


def _pseudonymize_ssn(text: Column, permute: FeistelCipher) -> Column:
    """Pseudonymize a valid SSN: no part is zero, and the area is below 900 and not 666."""

    def format_ssn(permuted: Column) -> Column:
        area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", area, permuted[1] + 1, permuted[2] + 1)

    area, group, serial = (_extract_numbers(text)[index] for index in range(3))
    digits = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(
        is_valid, let(permute(digits, F.lit([898, 99, 9999]), "ssn"), format_ssn)
    )


def _pseudonymize_ipv4(text: Column, permute: FeistelCipher) -> Column:
    octets = _extract_numbers(text)
    pseudonym = F.array_join(
        permute(octets, F.lit([256] * 4), "ipv4").cast("array<string>"), "."
    )
    return F.when(F.array_max(octets) < 256, pseudonym)


def _make_date_pseudonymizer(
    date_format: str,
) -> Callable[[Column, FeistelCipher], Column]:
    """Build a pseudonymizer for dates in 1800-2199. A date maps to the same day in every format."""
    high_radix, low_radix = _DAY_RADICES

    def pseudonymize_date(text: Column, permute: FeistelCipher) -> Column:
        min_date = F.lit(_MIN_DATE).cast("date")

        def permute_offset(offset: Column) -> Column:
            permuted = permute(
                F.array(F.floor(offset / low_radix), offset % low_radix),
                F.lit([high_radix, low_radix]),
                "date",
            )
            new_date = F.date_add(
                min_date,
                let(permuted, lambda digits: digits[0] * low_radix + digits[1]),
            )
            formatted = F.format_string(
                printf_format, F.year(new_date), F.month(new_date), F.day(new_date)
            )
            return F.when(offset.between(0, high_radix * low_radix - 1), formatted)

        fields = [
            F.substring(text, date_format.index(token) + 1, len(token))
            for token in format_tokens
        ]
        return let(
            F.datediff(F.concat_ws("-", *fields).try_cast("date"), min_date),
            permute_offset,
        )

    format_tokens = ("yyyy", "MM", "dd")
    printf_format = (
        date_format.replace("dd", "%3$02d")
        .replace("MM", "%2$02d")
        .replace("yyyy", "%1$d")
    )
    return pseudonymize_date


_OCTET_PATTERN = "(?:0|[1-9][0-9]{0,2})"
_LONG_NUMBER_PATTERN = (
    "[0-9]{13,19}|[0-9]{4}(?: [0-9]{4}){3}|[0-9]{4}(?:-[0-9]{4}){3}"
    "|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}"
)
_PHONE_PATTERN = (
    r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
    r"|\+[0-9]{1,3} ?\([0-9]{1,4}\)(?:[ .-]?[0-9]){4,8}"
    r"|\+[0-9](?:[ -]?[0-9]){7,14}"
    r"|(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
)

# Order matters: if several formats match, the first one that validates is used. An `account` is a
# card-length number that fails the Luhn check, such as a mistyped card number.
PII_FORMATS: Sequence[PiiFormat] = (
    PiiFormat(
        "email",
        r"[\p{L}0-9._%+-]{1,64}+@(?:[\p{L}0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    PiiFormat(
        "iban",
        "[A-Z]{2}[0-9]{2}(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9][0-9A-Z]{0,2})?)",
        _pseudonymize_iban,
    ),
    PiiFormat("card", _LONG_NUMBER_PATTERN, _pseudonymize_card),
    PiiFormat("account", _LONG_NUMBER_PATTERN, _pseudonymize_account),
    PiiFormat("ssn", "[0-9]{3}-[0-9]{2}-[0-9]{4}", _pseudonymize_ssn),
    PiiFormat(
        "ipv4", rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}", _pseudonymize_ipv4
    ),
    PiiFormat("phone", _PHONE_PATTERN, _pseudonymize_phone),
    PiiFormat(
        "date", "[0-9]{4}-[0-9]{2}-[0-9]{2}", _make_date_pseudonymizer("yyyy-MM-dd")
    ),
    PiiFormat(
        "date", r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}", _make_date_pseudonymizer("dd.MM.yyyy")
    ),
    PiiFormat(
        "date", "[0-9]{2}/[0-9]{2}/[0-9]{4}", _make_date_pseudonymizer("MM/dd/yyyy")
    ),
)

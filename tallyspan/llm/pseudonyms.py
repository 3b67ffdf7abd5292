"""Format-preserving pseudonymization of PII, using only built-in Spark functions.

A value that passes validation for its PII type goes through a keyed Feistel permutation of that type's valid values.
A card number therefore stays a card number and a date stays a date, equal values get the same pseudonym in every
document, and distinct values never collide. No lookup table or shuffle is needed. The Feistel network follows the
design of the standard format-preserving ciphers, but it is not a certified implementation.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspan.functions.binding import let
from tallyspan.llm.columns import with_struct_fields
from tallyspan.llm.feistel import permute_digits, integer_divide

# A match must not be part of a longer word or dotted number. A date may be followed by a time component.
_LEFT_BOUNDARY_PATTERN = r"(?<![A-Za-z0-9])(?<!\d\.)"
_RIGHT_BOUNDARY_PATTERN = r"(?:(?![A-Za-z0-9]|\.\d)|(?=T\d))"

# The years 1900 through 2099 contain exactly 17 * 4297 days.
_MIN_DATE = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)


@dataclass(frozen=True)
class PiiType:
    """A type of PII. ``pseudonym(value, key)`` returns null for a value that matches ``shape`` but fails validation."""

    shape: str
    pseudonym: Callable[[Column, str], Column]
    context: str = ""


def pseudonymize(
    docs: DataFrame, secret: str, kinds: Sequence[str] | None = None
) -> DataFrame:
    """Replace PII throughout each ``text`` with pseudonyms, and list each replaced value's type in ``pii_kinds``.

    ``kinds`` selects keys of ``PII_TYPES`` and defaults to all of them. Text length and the positions of separators
    within values are preserved. Values that fail validation are left unchanged. A null text stays null, with empty
    ``pii_kinds``, and each row is processed independently. Keys derived from ``secret`` appear in the query plan, so
    treat Spark's logs as sensitive too.
    """
    pii_types = {
        name: PII_TYPES[name] for name in PII_TYPES if kinds is None or name in kinds
    }
    if not secret or not pii_types or set(kinds or ()) - set(PII_TYPES):
        raise ValueError(f"expected a secret, and kinds among {', '.join(PII_TYPES)}")
    pattern = (
        _LEFT_BOUNDARY_PATTERN
        + "(?:"
        + "|".join(
            f"{pii_type.context}(?:{pii_type.shape})" for pii_type in pii_types.values()
        )
        + ")"
        + _RIGHT_BOUNDARY_PATTERN
    )

    def try_pseudonymize(value: Column, name: str) -> Column:
        key = hashlib.sha256(f"{name}:{secret}".encode()).hexdigest()
        pseudonym = F.when(
            value.rlike(f"^(?:{pii_types[name].shape})$"),
            pii_types[name].pseudonym(value, key),
        )
        return let(
            pseudonym,
            lambda result: F.when(result.isNotNull(), _make_replacement(result, name)),
        )

    def replace_match(value: Column) -> Column:
        return F.coalesce(
            *(try_pseudonymize(value, name) for name in pii_types),
            _make_replacement(value, None),
        )

    def apply_replacements(replacements: Column) -> Column:
        text = _interleave(F.split("text", pattern), replacements["value"])
        return F.struct(
            text.alias("text"), F.array_compact(replacements["kind"]).alias("pii_kinds")
        )

    pseudonymized = let(
        F.transform(F.regexp_extract_all("text", F.lit(pattern), 0), replace_match),
        apply_replacements,
    )
    unchanged = F.struct(
        F.col("text").alias("text"), F.array().cast("array<string>").alias("pii_kinds")
    )
    return with_struct_fields(
        docs, F.when(F.col("text").rlike("[0-9@]"), pseudonymized).otherwise(unchanged)
    )


def _pseudonymize_card(value: Column, key: str) -> Column:
    """Pseudonymize a card number that passes the Luhn check, preserving the first digit (the industry identifier)."""

    def encrypt(digits: Column) -> Column:
        payload = _encrypt_alphanumerics(
            F.left(digits, F.length(digits) - 1), key, keep=F.lit(1)
        )
        card_number = let(
            payload,
            lambda encrypted: F.concat(
                encrypted, F.pmod(-_luhn_sum(F.concat(encrypted, F.lit("0"))), 10)
            ),
        )
        return F.when(
            (_luhn_sum(digits) % 10 == 0) & ~digits.startswith("0"),
            _replace_alphanumerics(value, card_number),
        )

    return let(_extract_alphanumerics(value), encrypt)


def _pseudonymize_iban(value: Column, key: str) -> Column:
    """Pseudonymize an IBAN with valid check digits, preserving the country code."""

    def encrypt(chars: Column) -> Column:
        country = F.left(chars, F.lit(2))
        account = F.substr(chars, F.lit(5))

        def build_iban(bban: Column) -> Column:
            return F.format_string(
                "%s%02d%s",
                country,
                98 - _modulo_97(F.concat(bban, country, F.lit("00"))),
                bban,
            )

        is_valid = _modulo_97(F.concat(account, F.left(chars, F.lit(4)))) == 1
        return F.when(
            is_valid,
            _replace_alphanumerics(
                value, let(_encrypt_alphanumerics(account, key), build_iban)
            ),
        )

    return let(_extract_alphanumerics(value), encrypt)


def _pseudonymize_ssn(value: Column, key: str) -> Column:
    """Pseudonymize an SSN with an area from 001 to 899 (excluding 666) and a nonzero group and serial."""
    area, group, serial = (_extract_numbers(value)[i] for i in range(3))
    digits = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(parts: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            parts[0] + 1 + (parts[0] >= 665).cast("int"),
            parts[1] + 1,
            parts[2] + 1,
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(
        is_valid, let(_encrypt_digits(digits, F.lit([898, 99, 9999]), key), format_ssn)
    )


def _pseudonymize_ip_address(value: Column, key: str) -> Column:
    """Pseudonymize an IPv4 address whose octets are at most 255, preserving each octet's digit count."""

    def encrypt(octets: Column) -> Column:
        def select_by_length(*choices: int) -> Column:
            return F.transform(
                octets,
                lambda octet: F.element_at(
                    F.lit(list(choices)), F.length(octet.cast("string"))
                ),
            )

        lower_bounds = select_by_length(0, 10, 100)
        encrypted = _encrypt_digits(
            F.zip_with(octets, lower_bounds, lambda octet, low: octet - low),
            select_by_length(10, 90, 156),
            key,
        )
        address = F.array_join(
            F.zip_with(
                encrypted, lower_bounds, lambda digit, low: (digit + low).cast("string")
            ),
            ".",
        )
        return F.when(F.array_max(octets) <= 255, address)

    return let(_extract_numbers(value), encrypt)


def _pseudonymize_date(value: Column, key: str) -> Column:
    """Pseudonymize a valid date from 1900 to 2099 in yyyy-MM-dd, MM/dd/yyyy or dd.MM.yyyy format."""
    iso = F.regexp_replace(
        F.regexp_replace(value, r"(..)/(..)/(....)", "$3-$1-$2"),
        r"(..)\.(..)\.(....)",
        "$3-$2-$1",
    )
    date_format = (
        F.when(value.contains("/"), "MM/dd/yyyy")
        .when(value.contains("."), "dd.MM.yyyy")
        .otherwise("yyyy-MM-dd")
    )
    high_radix, low_radix = _DAY_RADICES

    def encrypt(day_offset: Column) -> Column:
        encrypted = _encrypt_digits(
            F.array(integer_divide(day_offset, low_radix), day_offset % low_radix),
            F.lit([high_radix, low_radix]),
            key,
        )
        new_date = F.date_add(
            F.lit(_MIN_DATE),
            let(encrypted, lambda digits: digits[0] * low_radix + digits[1]).cast(
                "int"
            ),
        )
        return F.when(
            day_offset.between(0, high_radix * low_radix - 1),
            F.call_function("date_format", new_date, date_format),
        )

    return let(F.datediff(iso.try_cast("date"), F.lit(_MIN_DATE)), encrypt)


def _pseudonymize_phone(value: Column, key: str) -> Column:
    """Pseudonymize a phone number, preserving the leading digits of the country code.

    A North American number therefore maps to the same digits with or without its +1 prefix.
    """
    prefix_length = F.when(value.rlike(r"^\+[17]"), 1).when(value.startswith("+"), 2)
    return _replace_alphanumerics(
        value,
        _encrypt_alphanumerics(
            _extract_alphanumerics(value),
            key,
            keep=prefix_length.otherwise(F.length(_extract_alphanumerics(value)) - 10),
        ),
    )


def _pseudonymize_email(value: Column, key: str) -> Column:
    """Pseudonymize an email address, preserving the top-level domain and any non-ASCII letters."""
    without_tld = F.regexp_replace(value, r"\.[^.]+$", "")
    return F.concat(
        _replace_alphanumerics(
            without_tld,
            _encrypt_alphanumerics(_extract_alphanumerics(without_tld), key),
        ),
        F.substr(value, F.length(without_tld) + 1),
    )


def _pseudonymize_hex_secret(value: Column, key: str) -> Column:
    return _encrypt_alphanumerics(value, key, n_letters=6)


_OCTET_PATTERN = r"(?:0|[1-9]\d{0,2})"
_EMAIL_LOCAL_PART_PATTERN = r"[\p{IsLatin}0-9_%+-][\p{IsLatin}0-9._%+-]{0,63}+"
_GROUPED_BBAN_PATTERN = (
    r" [A-Z0-9]{4}(?: (?=[A-Z]{0,3}\d)[A-Z0-9]{4}){1,6}(?: \d{1,3})?"
)

# Order matters: when patterns overlap, the earlier type is tried first.
PII_TYPES = {
    "email": PiiType(
        _EMAIL_LOCAL_PART_PATTERN + r"@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    "iban": PiiType(
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|" + _GROUPED_BBAN_PATTERN + ")",
        _pseudonymize_iban,
    ),
    "card": PiiType(
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}", _pseudonymize_card
    ),
    "social_security": PiiType(r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "date": PiiType(
        r"\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4}", _pseudonymize_date
    ),
    "ip_address": PiiType(
        rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}", _pseudonymize_ip_address
    ),
    "phone": PiiType(
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}|\+[1-9](?:[ ()-]{0,2}\d){7,14}",
        _pseudonymize_phone,
    ),
    "hex_secret": PiiType(
        r"(?=[A-Fa-f]*+\d)\p{XDigit}{32,128}",
        _pseudonymize_hex_secret,
        context=r"(?=\p{XDigit}{32})(?<=(?i:token|secret|key|password)\W{1,12})",
    ),
}


def _encrypt_digits(digits: Column, radices: Column, key: str) -> Column:
    def derive_round_key(round_number: Column, half: Column) -> Column:
        return F.sha2(
            F.concat_ws(
                ":", F.lit(key), round_number.cast("string"), half.cast("array<string>")
            ),
            256,
        )

    return permute_digits(digits, radices, derive_round_key)


def _encrypt_alphanumerics(
    chars: Column, key: str, keep: Column | None = None, n_letters: int = 26
) -> Column:
    """Encrypt an ASCII alphanumeric string, leaving its first ``keep`` characters unchanged.

    Digits map to digits, and letters map to letters of the same case.
    """
    if keep is not None:
        return F.concat(
            F.left(chars, keep),
            _encrypt_alphanumerics(F.substr(chars, keep + 1), key, n_letters=n_letters),
        )

    def get_base_code(code: Column) -> Column:
        return (
            F.when(code >= ord("a"), ord("a"))
            .when(code >= ord("A"), ord("A"))
            .otherwise(ord("0"))
        )

    def encrypt(codes: Column) -> Column:
        radices = F.transform(
            codes,
            lambda code: F.when(code >= ord("A"), n_letters).otherwise(
                len(string.digits)
            ),
        )
        encrypted = _encrypt_digits(
            F.transform(codes, lambda code: code - get_base_code(code)), radices, key
        )
        return F.array_join(
            F.zip_with(
                codes,
                encrypted,
                lambda code, digit: F.char(get_base_code(code) + digit),
            ),
            "",
        )

    return let(F.transform(F.split(chars, ""), lambda char: F.ascii(char)), encrypt)


def _luhn_sum(digits: Column) -> Column:
    def apply_weight(digit: Column, idx: Column) -> Column:
        return (
            F.when(idx % 2 == 1, F.translate(digit, string.digits, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), apply_weight),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def _modulo_97(chars: Column) -> Column:
    """Return the remainder modulo 97 of the number formed by replacing A to Z with 10 to 35."""
    values = F.transform(
        F.split(chars, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    return F.aggregate(
        values,
        F.lit(0),
        lambda acc, x: (acc * F.when(x < 10, 10).otherwise(100) + x) % 97,
    )


def _extract_numbers(value: Column) -> Column:
    return F.split(value, r"\D").cast("array<int>")


def _extract_alphanumerics(value: Column) -> Column:
    return F.regexp_replace(value, "[^A-Za-z0-9]", "")


def _replace_alphanumerics(value: Column, chars: Column) -> Column:
    """Replace the ASCII alphanumeric characters of ``value`` with ``chars``, keeping separators in place."""
    return _interleave(F.split(value, "[A-Za-z0-9]"), F.split(chars, ""))


def _interleave(outer: Column, inner: Column) -> Column:
    return F.array_join(
        F.flatten(
            F.zip_with(outer, inner, lambda first, second: F.array(first, second))
        ),
        "",
    )


def _make_replacement(value: Column, kind: str | None) -> Column:
    return F.struct(value.alias("value"), F.lit(kind).cast("string").alias("kind"))

"""Parse identifiers and amounts from strings.

There are intentionally two parsing modes. *Lenient* parsing cleans what it can and defaults the rest to
zero, so no line is dropped from a statement. *Strict* parsing accepts only well-formed numbers and returns
null otherwise. Monetary values are always decimals, so sums do not depend on partitioning.

Nearly all values are well formed, so a plain cast is the fast path. Regular expressions cost several
times as much and are only used as a fallback.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterclose.functions.text import (
    DIGITS,
    keep_only_chars,
    contains_only_chars,
    trim_whitespace,
)

AMOUNT_TYPE = "decimal(20,2)"
MONEY_TYPE = "decimal(38,2)"

_MANTISSA_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"


def operator_number(text: Column) -> Column:
    """Leniently parse a registration number, stripping a spreadsheet's trailing ``.0`` and any non-digits."""
    fast_path = F.when(
        _first_char_between(text, "0", "9") & ~text.contains("."),
        text.try_cast("bigint"),
    )
    return F.coalesce(
        fast_path,
        F.regexp_replace(trim_whitespace(text), r"\.0\z|[^0-9]", "").try_cast("bigint"),
    )


def account_code(text: Column) -> Column:
    """Leniently parse an account code by keeping only its digits. Null becomes an empty string."""
    return F.coalesce(keep_only_chars(text, DIGITS), F.lit(""))


def parse_amount_lenient(cell: Column) -> Column:
    """Parse a Brazilian-format amount such as ``R$ -1.234,56`` to two decimal places.

    Unparseable or overflowing values become null. Numeric input is cast without cleaning.
    """
    text = cell.cast("string")
    # The cast would accept exponents and non-ASCII digits, which lenient parsing strips.
    is_simple = (
        ~text.contains("e")
        & ~text.contains("E")
        & (F.length(text) == F.octet_length(text))
    )
    fast_path = F.when(
        _first_char_between(text, "-", "9") & is_simple, F.replace(text, F.lit("."))
    )
    cleaned = F.regexp_replace(text, "[^0-9,-]", "")
    parsed = F.coalesce(
        *[
            _normalize_decimal_separator(number).try_cast(AMOUNT_TYPE)
            for number in (fast_path, cleaned)
        ]
    )
    # The type is known at planning time, so only one branch is compiled.
    return F.when(F.typeof(cell).startswith("string"), parsed).otherwise(
        text.try_cast(AMOUNT_TYPE)
    )


def lenient_amount(cell: Column) -> Column:
    """Parse a Brazilian-format amount, defaulting to zero if it is unparseable."""
    return or_zero(parse_amount_lenient(cell))


def plain_amount(text: Column) -> Column:
    """Parse digits with an optional sign, decimal point and exponent, rounding to cents. Return null if invalid."""
    return _parse_decimal(text, AMOUNT_TYPE)


def strict_amount(text: Column) -> Column:
    """Parse like :func:`plain_amount`, allowing a decimal comma but no thousands separator."""
    return plain_amount(_normalize_decimal_separator(text))


def whole_number(text: Column) -> Column:
    """Parse an integer value (``007``, ``7.0``, ``1e3``) as a bigint. Return null if invalid or out of range."""
    rounded = _parse_decimal(text, "decimal(19,0)")
    # A value is an integer if and only if rounding loses no significant digit, at any decimal place.
    is_integer = _significant_digits(rounded.cast("string")) == _significant_digits(
        trim_whitespace(text)
    )
    return F.when(contains_only_chars(text, DIGITS), text.try_cast("bigint")).when(
        is_integer, rounded.try_cast("bigint")
    )


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinities with null so that they do not propagate through sums."""
    return F.when(F.abs(number) < float("inf"), number)


def or_zero(number: Column) -> Column:
    """Replace null with zero."""
    return F.coalesce(number, F.lit(0))


def money_sum(amount: Column | str) -> Column:
    """Aggregate amounts to an exact sum, returning zero if there are none."""
    return or_zero(F.sum(amount)).cast(MONEY_TYPE)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two amounts, returning null unless the denominator is positive.

    Integer cents are exactly representable as doubles, so equal fractions give identical quotients.
    """
    return F.when(
        denominator > 0,
        (numerator * 100).cast("double") / (denominator * 100).cast("double"),
    )


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division on integers or decimals."""
    return F.call_function("div", dividend, divisor)


def clamp(number: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp a number to a range, preserving nulls."""
    return F.when(number < lower, lower).when(number > upper, upper).otherwise(number)


def _first_char_between(text: Column, min_char: str, max_char: str) -> Column:
    return (text >= min_char) & (text < chr(ord(max_char) + 1))


def _normalize_decimal_separator(text: Column) -> Column:
    return F.replace(text, F.lit(","), F.lit("."))


def _parse_decimal(text: Column, decimal_type: str) -> Column:
    trimmed = trim_whitespace(text)
    decimal_value = trimmed.try_cast(decimal_type)
    # Expanding an exponent such as 1e-999999999 would stall the task, so check the magnitude first.
    magnitude = F.abs(trimmed.try_cast("double"))
    scientific_value = F.when(magnitude < 1e-3, 0).when(magnitude < 1e19, decimal_value)
    return F.when(trimmed.rlike(_MANTISSA_PATTERN + r"\z"), decimal_value).when(
        trimmed.rlike(_MANTISSA_PATTERN + r"[eE][+-]?[0-9]+\z"), scientific_value
    )


def _significant_digits(number: Column) -> Column:
    return F.btrim(F.regexp_replace(number, "[eE].*|[^0-9]", ""), F.lit("0"))

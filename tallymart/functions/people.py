"""Name formatting and phone number masking for the marts."""

import sys
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each masked character maps to the replacement character at the same position.
_MASKED_CHARS = "0123456789."
_REPLACEMENT_CHARS = "**********_"


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate the non-null names with a space, untrimmed; return ``""`` if both are null."""
    return F.concat_ws(" ", first_name, last_name)


def mask_phone(phone: Column | str) -> Column:
    """Replace ASCII digits with ``*`` and dots with ``_``. Non-ASCII digits are not masked."""
    return F.translate(phone, _MASKED_CHARS, _REPLACEMENT_CHARS)


def mask_phone_in_any_script(phone: Column | str) -> Column:
    """Apply :func:`mask_phone`, then mask all remaining Unicode decimal digits."""
    return F.regexp_replace(mask_phone(phone), _decimal_digit_pattern(), "*")


def count_unmasked_digits(phone: Column | str) -> Column:
    """Count the decimal digits that :func:`mask_phone` leaves unmasked."""
    return F.regexp_count(mask_phone(phone), F.lit(_decimal_digit_pattern()))


@cache
def _decimal_digit_pattern() -> str:
    """Build a regex for Unicode category Nd, including scripts newer than the JVM's Unicode tables."""
    digits = filter(str.isdecimal, map(chr, range(sys.maxunicode + 1)))
    zero_code_points = [ord(digit) for digit in digits if int(digit) == 0]
    ranges = "".join(rf"\x{{{zero:X}}}-\x{{{zero + 9:X}}}" for zero in zero_code_points)
    return rf"[\p{{Nd}}{ranges}]"

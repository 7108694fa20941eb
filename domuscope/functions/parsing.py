"""Parsers for the registry's number and date formats. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts alone would also accept "NaN", "1e5", "12d" or "2021-3".
_NUMBER_PATTERN = r"^ *+[+-]?+\d{1,15}+(?:[.,]\d++)?+ *+\z"
_INTEGER_PATTERN = r"^ *+[+-]?+\d{1,15}+(?:[.,]0++)?+ *+\z"
_DATE_PATTERN = r"^(?:19|20)\d\d-\d\d-\d\d\z"


def _as_double(text: Column) -> Column:
    return F.replace(text, F.lit(","), F.lit(".")).try_cast("double")


def parse_number(text: Column) -> Column:
    """Parse a double from digits with an optional sign and a decimal comma or point."""
    # Adding zero normalizes -0 to 0; hashes and streaming state would treat them as different values.
    return F.when(text.rlike(_NUMBER_PATTERN), _as_double(text) + 0.0)


def parse_whole_number(text: Column) -> Column:
    """Parse a 32-bit integer from a whole number such as ``3``, ``3,0`` or ``04601``."""
    # Fast path: type codes and room counts are nearly always one digit, which needs no regex.
    single_digit = F.when(F.octet_length(text) == 1, text.try_cast("int"))
    return single_digit.when(
        text.rlike(_INTEGER_PATTERN), _as_double(text).try_cast("int")
    )


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, accepting only valid dates in the years 1900 to 2099."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def is_missing(text: Column) -> Column:
    """Check whether a value is missing (null, empty or only spaces), as opposed to malformed."""
    return text.isNull() | (F.trim(text) == "")


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)

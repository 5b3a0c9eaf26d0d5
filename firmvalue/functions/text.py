"""Column expressions for cleaning strings and strictly parsing them into other types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TEXT = "NA"
PADDING_CHARS = " \t"
DISPLAY_WIDTH = 30

_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_COMPACT_DATE_PATTERN = r"\A(?!0000)\d{8}\z"


def unpad(text: Column | str) -> Column:
    """Trim leading and trailing spaces and tabs."""
    return F.btrim(text, F.lit(PADDING_CHARS))


def _clean_text_sql(name: str) -> str:
    # Trimming only spaces is several times faster, and very few values contain a tab.
    trimmed = (
        f"IF(contains({name}, '\t'), btrim({name}, '{PADDING_CHARS}'), trim({name}))"
    )
    return f"IF({trimmed} IN ('', '{NULL_TEXT}'), NULL, {trimmed})"


def tidy_text(name: str) -> Column:
    """Trim a string column and convert the missing-value markers (empty string and ``NA``) to null."""
    return F.expr(_clean_text_sql(name))


def clean_text_array(name: str) -> Column:
    """Apply :func:`tidy_text` to each element of an array column."""
    return F.expr(f"transform({name}, text -> {_clean_text_sql('text')})")


def equals_exactly(name: str, text: str) -> Column:
    """Check whether a column equals ``text``. Also checks the suffix, as equality in some databases ignores padding."""
    return (F.col(name) == text) & F.col(name).endswith(text)


def display_name(name: Column | str, width: int = DISPLAY_WIDTH) -> Column:
    """Format a company name for reports: truncate to ``width`` and lowercase all but the first character."""
    return F.concat(F.substring(name, 1, 1), F.lower(F.substring(name, 2, width - 1)))


def parse_finite_number(text: Column) -> Column:
    """Parse a decimal with an optional exponent. Anything else, such as ``NaN``, ``1,000`` or ``1d``, becomes null."""
    number = F.when(text.rlike(_NUMBER_PATTERN), text).try_cast("double")
    # Values such as 1e999 overflow to infinity. Zero times infinity is NaN, which nanvl replaces with null.
    return F.nanvl(number + 0 * number, F.lit(None))


def parse_date(text: Column) -> Column:
    """Parse a yyyy-mm-dd or yyyymmdd date, returning null if it is invalid."""
    iso_text = F.concat_ws(
        "-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2)
    )
    return (
        F.when(text.rlike(_ISO_DATE_PATTERN), text)
        .when(text.rlike(_COMPACT_DATE_PATTERN), iso_text)
        .try_cast("date")
    )

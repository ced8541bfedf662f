"""String expressions for numeric parsing, normalization and masking."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from placeloom.settings import MASK

_DECIMAL = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def postal_number(text: Column) -> Column:
    """Parse a postal code of ASCII digits with optional `+` and space padding; null if invalid."""
    return F.when(text.rlike(r"^ *+\+?[0-9]++ *+\z"), text.try_cast("bigint"))


def is_integer(text: Column) -> Column:
    """Check whether text is an integer of any size, with optional sign and space padding."""
    return text.rlike(r"^ *+[+-]?[0-9]++ *+\z")


def parse_double(text: Column) -> Column:
    """Parse text as a double, or null if invalid. Unlike a cast, this rejects `NaN` and `5d`."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def is_blank(text: Column) -> Column:
    """Check whether text is empty or contains only spaces, tabs and line breaks."""
    return text.rlike(r"^[ \t\r\n]*+\z")


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.when(F.trim(text) != "", F.trim(text))


def normalize_text(text: Column) -> Column:
    """Lowercase, trim and collapse repeated spaces, returning null if the result is empty."""
    collapsed = F.when(
        text.contains("  "), F.regexp_replace(trim_to_null(text), "  ++", " ")
    )
    return F.lower(collapsed.otherwise(trim_to_null(text)))


def mask(text: Column) -> Column:
    """Replace text with a fixed mask that also hides its length. Null and empty values are kept."""
    return F.when(text != "", MASK).otherwise(text)


def _literal_pattern(substring: Column) -> Column:
    escaped = F.replace(substring, F.lit("\\"), F.lit(r"\E\\\Q"))
    return F.concat(F.lit(r"(?iu)\Q"), escaped, F.lit(r"\E"))


def contains_ignoring_case(text: Column, substring: Column) -> Column:
    """Check whether `text` contains a literal `substring`, ignoring case; false if either is null.

    The regex must be compiled per row, so a plain substring search filters out most rows first.
    """
    is_candidate = F.upper(F.lower(text)).contains(F.upper(F.lower(substring)))
    return F.when(
        is_candidate, F.regexp_like(text, _literal_pattern(substring))
    ).otherwise(False)


def mask_occurrences(text: Column, substring: Column) -> Column:
    """Mask every occurrence of `substring`, ignoring case. A null `substring` is a no-op."""
    no_match_pattern = F.lit("(?!)")
    return F.regexp_replace(
        text, F.coalesce(_literal_pattern(substring), no_match_pattern), F.lit(MASK)
    )

"""Parse brand codes from file names and caller-supplied selections."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from placeloom.errors import BrandSelectionError
from placeloom.settings import BRANDS

# Unicode whitespace, plus the separator control characters that Python treats as whitespace.
_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_QUOTES = "'\""


def is_brand_file(file_name: Column, brands: Sequence[str] = BRANDS) -> Column:
    """Check for an exact `<brand>-*.json` file name match. Supports Parquet predicate pushdown."""
    prefix_matches = (file_name.startswith(f"{brand}-") for brand in brands)
    return reduce(operator.or_, prefix_matches) & file_name.endswith(".json")


def extract_file_brand(file_name: Column, brands: Sequence[str] = BRANDS) -> Column:
    """Return the brand of a `<brand>-*.json` file, or null. Assumes brand codes have no hyphens."""
    return F.when(
        is_brand_file(file_name, brands), F.substring_index(file_name, "-", 1)
    )


def select_brands(
    selection: str | Iterable[str], known_brands: Sequence[str] = BRANDS
) -> list[str]:
    """Parse and validate a brand selection given as a comma-separated string or a collection.

    Case, surrounding whitespace, quotes, empty items and duplicates are ignored. Any unknown brand
    rejects the entire selection, so a typo cannot silently skip a brand.
    """
    if isinstance(selection, bytes | bytearray) or not isinstance(selection, Iterable):
        raise BrandSelectionError(
            f"Give brands as text or a collection, not {selection!r}"
        )
    selected: list[str] = []
    for item in selection.split(",") if isinstance(selection, str) else selection:
        code = str(item).strip().strip(_QUOTES).lower()
        if code and code not in selected:
            selected.append(code)
    if not selected or not set(selected) <= set(known_brands):
        raise BrandSelectionError(
            f"Choose one or more of {', '.join(known_brands)}; got {selected}"
        )
    return selected


def parse_brand_selection(selection_text: Column, selection_list: Column) -> Column:
    """Parse brand selection columns into an array, normalizing items as `select_brands` does."""

    def normalize_code(item: Column) -> Column:
        trimmed = F.regexp_replace(
            F.coalesce(item, F.lit("none")),
            rf"^{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z",
            "",
        )
        return F.lower(F.btrim(trimmed, F.lit(_QUOTES)))

    items = F.coalesce(F.split(selection_text, ","), selection_list, F.array())
    return F.array_distinct(F.array_remove(F.transform(items, normalize_code), ""))

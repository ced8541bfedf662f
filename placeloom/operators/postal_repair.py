"""Repair postal codes that don't resolve to a province."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.functions.text import normalize_text
from placeloom.operators.provinces import Provinces
from placeloom.operators.skew import lookup_join
from placeloom.runtime.workspace import checkpoint_with_count

# Matches a code with a country prefix, or one that a spreadsheet has formatted as a decimal.
_POSTAL_CODE_PATTERN = r"(?i)^ *(?:BE?[- ]?)?([0-9]+)(?:[.,]0+)? *\z"


def repair_postal_codes(places: DataFrame, provinces: Provinces) -> DataFrame:
    """Return one row per place without a province, with its most likely postal code.

    `method` is 'from_text' if the raw text contains a valid code, else 'from_city' if more than
    half of the city's places with a valid code share the same one, else 'none'.
    """
    city = normalize_text(F.col("address.city")).alias("city")
    postal = F.col("address.postal")
    parsed = provinces.with_code(
        places.select("place_id", "brand", city, postal), "postal"
    )
    majority_codes, city_count = checkpoint_with_count(
        _most_common_code_by_city(parsed)
    )
    invalid = parsed.filter(F.isnull("province")).withColumn(
        "digits", F.regexp_extract("postal", _POSTAL_CODE_PATTERN, 1)
    )
    reparsed = provinces.with_code(invalid, "digits")
    method = F.when(F.isnotnull("code"), "from_text").when(
        F.isnotnull("usual"), "from_city"
    )
    return lookup_join(
        reparsed,
        majority_codes,
        ["city"],
        spread_by="place_id",
        how="left",
        lookup_rows=city_count,
    ).select(
        "place_id",
        "brand",
        "postal",
        F.coalesce("code", "usual.code").alias("repaired_code"),
        F.coalesce("province", "usual.province").alias("province"),
        method.otherwise("none").alias("method"),
    )


def _most_common_code_by_city(df: DataFrame) -> DataFrame:
    return (
        df.dropna(subset=["city", "code"])
        .groupBy("city", "code", "province")
        .count()
        .groupBy("city")
        .agg(
            F.max_by(F.struct("code", "province"), "count").alias("usual"),
            (2 * F.max("count") > F.sum("count")).alias("has_majority"),
        )
        .filter("has_majority")
        .drop("has_majority")
    )

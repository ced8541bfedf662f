"""Parse and query arbitrary JSON values as Spark variants.

Keys and types vary across source files, so each string is parsed once without a schema and values
are extracted from the result. This module works around two limitations of `try_parse_json`:

* It ignores trailing content, so `{"a":1} junk` would be accepted as an object. The input is
  therefore wrapped in an array with an end marker that the parser must reach.
* It preserves a number's value but not its formatting, so the invalid postal code `1000.0` would
  be read as `1000`. In the few affected inputs, numbers are parsed as sentinel-wrapped strings.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Two Unicode noncharacters, which are reserved for internal use.
_NUMBER_SENTINEL = chr(0xFDD0) + chr(0xFDD1)

# Cheap pre-check for exponents, trailing zeros, long digit sequences and negative zero.
_LOSSY_NUMBER_PATTERN = (
    r"[:,\[]\s*+-?[0-9]++"
    r"(?:[eE]|(?<=[0-9]{19})|\.[0-9]++(?:[eE]|(?<=0|[0-9]{19}))|(?<=-0)(?!\.))"
)

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

# Matches the next number, skipping string literals so that digits inside them are not modified.
_NEXT_NUMBER = rf'\G((?:{_STRING}|[^"0-9-]++)*+)({_NUMBER})(?=\s*+[,}}\]])'


@dataclass(frozen=True)
class JsonValue:
    """Accessor for the value at `path` in a variant column.

    Extracting a nested variant copies it, so values are addressed by path instead.
    Accessors return null or false if the value is missing or has a different type.
    """

    variant: Column | str
    path: str = "$"

    @classmethod
    def parsed(cls, column: Column | str) -> JsonValue:
        """Return the value in a column produced by `with_parsed_json`."""
        return cls(column, "$[0]")

    def __getitem__(self, key: str) -> JsonValue:
        """Return the object's value for `key` (case-sensitive)."""
        if key.isidentifier():
            return JsonValue(self.variant, f"{self.path}.{key}")
        return JsonValue(self.members()[key])

    def cast(self, sql_type: str) -> Column:
        if (self.path, sql_type) == ("$", "variant"):
            return (
                F.col(self.variant) if isinstance(self.variant, str) else self.variant
            )
        return F.try_variant_get(self.variant, self.path, sql_type)

    def exists(self) -> Column:
        return self.cast("variant").isNotNull()

    def is_null(self) -> Column:
        """Check whether the value is an explicit JSON null, as opposed to missing."""
        return F.is_variant_null(self.cast("variant"))

    def is_object(self) -> Column:
        return self.cast("struct<>").isNotNull()

    def is_array(self) -> Column:
        return self.cast("array<struct<>>").isNotNull()

    def is_string(self) -> Column:
        return self._has_type("STRING") & ~self.cast("string").startswith(
            _NUMBER_SENTINEL
        )

    def kind(self, number_as: Column | str = "number") -> Column:
        """Return 'object', 'array', 'string', 'null', 'boolean' or, for a number, `number_as`."""
        return (
            F.when(self.is_object(), "object")
            .when(self.is_array(), "array")
            .when(self.is_string(), "string")
            .when(self.is_null(), "null")
            .when(self._has_type("BOOLEAN"), "boolean")
            .when(self.exists(), number_as)
        )

    def members(self) -> Column:
        """Return an object's members as a map from key to variant."""
        return self.cast("map<string,variant>")

    def elements(self) -> Column:
        """Return an array's elements as variants."""
        return self.cast("array<variant>")

    def text(self) -> Column:
        """Return strings unquoted, numbers verbatim and containers as compact, key-sorted JSON."""
        return _strip_sentinels(self.cast("string"))

    def member_texts(self) -> Column:
        string_map = self.cast("map<string,string>")
        return F.transform_values(string_map, lambda _, raw: _strip_item_sentinels(raw))

    def element_texts(self) -> Column:
        return F.transform(self.cast("array<string>"), _strip_item_sentinels)

    def strings(self) -> Column:
        """Return only the string elements of an array."""

        def string_or_null(element: Column) -> Column:
            return F.when(
                F.schema_of_variant(element) == "STRING", element.cast("string")
            )

        return F.filter(
            F.transform(self.elements(), string_or_null),
            lambda raw: ~raw.startswith(_NUMBER_SENTINEL),
        )

    def _has_type(self, type_name: str) -> Column:
        return F.schema_of_variant(self.cast("variant")).eqNullSafe(type_name)


def with_parsed_json(
    df: DataFrame,
    name: str,
    source: Column,
    accept: Callable[[JsonValue], Column] = JsonValue.exists,
) -> DataFrame:
    """Parse `source` into column `name`; null unless it is exactly one JSON value passing `accept`.

    As a side effect, this configures the session to allow duplicate keys, keeping the last value.
    """
    content = _prepare_json_source(df, source)

    # The end marker is the input's own hash, so the input can't forge it to close the array early.
    end_marker = F.xxhash64(source)
    wrapped = F.concat(
        F.lit("["), content, F.lit(","), end_marker.cast("string"), F.lit("]")
    )
    is_complete = JsonValue(name, "$[1]").cast("bigint") == end_marker
    validated = F.when(is_complete & accept(JsonValue.parsed(name)), F.col(name))
    return df.withColumn(name, _evaluate_once(F.try_parse_json(wrapped))).withColumn(
        name, _evaluate_once(validated)
    )


def with_json_items(df: DataFrame, name: str, source: Column) -> DataFrame:
    """Parse `source` into the variant array column `name`, which is null for invalid JSON.

    A non-array value becomes a single-element array. Each item is a separate variant, so the
    variant size limit applies per item rather than per document.
    """
    is_array = source.rlike(r"^[ \t\r\n]*+\[")
    end_marker = F.xxhash64(source)
    prefix, suffix = (F.when(is_array, "").otherwise(bracket) for bracket in "[]")
    content = F.concat(prefix, _prepare_json_source(df, source), suffix)
    wrapped = F.concat(
        F.lit("["), content, F.lit(",["), end_marker.cast("string"), F.lit("]]")
    )
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(wrapped, "array<array<variant>>", strict_options)
    items = F.get(name, 0)
    trailer = JsonValue(F.get(F.get(name, 1), 0))
    validated = F.when(
        (trailer.cast("bigint") == end_marker) & (is_array | (F.size(items) == 1)),
        items,
    )
    return df.withColumn(name, _evaluate_once(parsed)).withColumn(
        name, _evaluate_once(validated)
    )


def as_parsed(item: Column) -> Column:
    """Convert an item from `with_json_items` to the format produced by `with_parsed_json`."""
    return F.to_variant_object(F.array(item))


def strip_string_literals(text: Column) -> Column:
    """Remove complete string literals from a line of JSON."""
    return F.regexp_replace(text, rf'\G([^"]*+){_STRING}', "$1")


def bracket_balance(stripped_text: Column) -> Column:
    """Count opening minus closing brackets in the output of `strip_string_literals`."""
    n_open, n_close = (
        F.regexp_count(stripped_text, F.lit(pattern))
        for pattern in (r"[{\[]", r"[}\]]")
    )
    return n_open - n_close


def find_top_level_comma(text: Column, initial_depth: Column) -> Column:
    """Return the 1-based position of the first comma at nesting depth 1, or null if there is none.

    `initial_depth` is the number of brackets already open before `text`.
    """
    segments = F.regexp_extract_all(text, F.lit(rf'\G(?:{_STRING}|[^",]++)*+,'), 0)

    def make_state(pos: Column, depth: Column) -> Column:
        return F.struct(pos.alias("at"), depth.alias("depth"))

    def is_found(acc: Column) -> Column:
        return (acc["at"] > 0) & (acc["depth"] == 1)

    def scan_segment(acc: Column, segment: Column) -> Column:
        balance = bracket_balance(strip_string_literals(segment))
        next_state = make_state(acc["at"] + F.length(segment), acc["depth"] + balance)
        return F.when(is_found(acc), acc).otherwise(next_state)

    initial_state = make_state(F.lit(0), initial_depth)
    return F.aggregate(
        segments,
        initial_state,
        scan_segment,
        lambda acc: F.when(is_found(acc), acc["at"]),
    )


def _prepare_json_source(df: DataFrame, source: Column) -> Column:
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    with_sentinels = F.regexp_replace(
        source, _NEXT_NUMBER, f'$1"{_NUMBER_SENTINEL}$2{_NUMBER_SENTINEL}"'
    )
    return F.when(source.rlike(_LOSSY_NUMBER_PATTERN), with_sentinels).otherwise(source)


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a one-row generator so Catalyst won't inline it in filters."""
    return F.explode(F.array(expr))


def _strip_sentinels(raw: Column) -> Column:
    return F.replace(
        F.replace(
            F.replace(raw, F.lit(f'"{_NUMBER_SENTINEL}')), F.lit(f'{_NUMBER_SENTINEL}"')
        ),
        F.lit(_NUMBER_SENTINEL),
    )


def _strip_item_sentinels(raw: Column) -> Column:
    """Strip sentinels only if present. Intended for lambda arguments, which are cheap to check."""
    return F.when(raw.contains(_NUMBER_SENTINEL), _strip_sentinels(raw)).otherwise(raw)

"""Resolve columns and nested fields by name or role keyword."""

import operator
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, NumericType, StructType

from placeloom.functions.text import parse_double
from placeloom.settings import ROLE_WORDS

# Keywords by role. A field matches a role if its name contains any keyword, ignoring case.
RoleKeywords = Mapping[str, Sequence[str]]


def exact_column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def find_name(names: Collection[str], name: str) -> str | None:
    """Find `name` in `names`, falling back to a match that ignores case and underscores."""
    if name in names:
        return name
    normalized = name.replace("_", "").lower()
    return next((n for n in names if n.replace("_", "").lower() == normalized), None)


def find_column(df: DataFrame, name: str) -> str | None:
    return find_name(df.columns, name)


def _keywords_for_roles(roles: Sequence[str], words: RoleKeywords) -> list[str]:
    return [word.lower() for role in roles for word in words[role]]


def names_with_role(
    names: Iterable[str], *roles: str, words: RoleKeywords = ROLE_WORDS
) -> list[str]:
    """Return the names that match any of `roles`, sorted in code-point order."""
    keywords = _keywords_for_roles(roles, words)
    return sorted(
        name for name in names if any(word in name.lower() for word in keywords)
    )


def has_role(key: Column, *roles: str, words: RoleKeywords = ROLE_WORDS) -> Column:
    """Check whether a key contains a keyword for any of `roles`."""
    return reduce(
        operator.or_,
        map(F.lower(key).contains, _keywords_for_roles(roles, words)),
        F.lit(False),
    )


@dataclass(frozen=True)
class MapFields:
    """Accessor for nested fields in a string map. Keys can vary by row."""

    column: Column
    words: RoleKeywords

    def all_keys(self) -> Column:
        return F.map_keys(self.column)

    def keys(self, *roles: str) -> Column:
        """Return the keys that match any of `roles`."""
        return F.filter(
            self.all_keys(), lambda key: has_role(key, *roles, words=self.words)
        )

    def first_key(self, role: str) -> Column:
        """Return the first key matching `role` in code-point order, even if its value is null."""
        return F.array_min(self.keys(role))

    def get(self, key: str | Column) -> Column:
        return self.column[key].cast("string")

    def text(self, role: str) -> Column:
        return self.get(self.first_key(role))


@dataclass(frozen=True)
class StructFields:
    """Accessor for struct fields. Resolving them from the schema allows nested column pruning."""

    column: Column
    words: RoleKeywords
    schema: StructType

    def keys(self, *roles: str) -> Column:
        names = names_with_role(self.schema.names, *roles, words=self.words)
        return F.lit(names).cast("array<string>")

    def first_name(self, role: str) -> str | None:
        return min(
            names_with_role(self.schema.names, role, words=self.words), default=None
        )

    def get(self, key: str | None) -> Column:
        return (self.column[key] if key in self.schema.names else F.lit(None)).cast(
            "string"
        )

    def text(self, role: str) -> Column:
        return self.get(self.first_name(role))

    def number(self, role: str) -> Column:
        name = self.first_name(role)
        if name and isinstance(self.schema[name].dataType, NumericType):
            return self.column[name].cast("double")
        return parse_double(self.get(name))


def nested_fields(
    df: DataFrame, name: str, words: RoleKeywords = ROLE_WORDS
) -> MapFields | StructFields:
    """Return a field accessor for column `name`; empty if it is missing or not a map or struct."""
    column_name = find_column(df, name)
    data_type = df.schema[column_name].dataType if column_name else None
    if isinstance(data_type, MapType):
        return MapFields(exact_column(column_name), words)
    if isinstance(data_type, StructType):
        return StructFields(exact_column(column_name), words, data_type)
    return StructFields(F.lit(None), words, StructType())

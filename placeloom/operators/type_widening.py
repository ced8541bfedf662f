"""Type widening rules that merge a field's observed JSON kinds into one lossless type."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from placeloom.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# (path from the record root, kind, value count). None in a path denotes an array element.
TypeObservation = tuple[Sequence[str | None], str, int]


@dataclass(frozen=True)
class WideType:
    """A struct with `members`, an array with an `element`, or the SQL type named by `kind`.

    `has_strays` marks a struct whose path also holds non-object values, which must be kept as text.
    """

    kind: str
    members: dict[str, WideType] = field(default_factory=dict)
    element: WideType | None = None
    has_strays: bool = False

    def __str__(self) -> str:
        if self.kind == "struct":
            members = (
                f"{_quote_identifier(key)}:{dtype}"
                for key, dtype in self.members.items()
            )
            return f"struct<{','.join(members)}>"
        return f"array<{self.element}>" if self.kind == "array" else self.kind


def _quote_identifier(name: str) -> str:
    """Backtick-quote a name, if needed, for use in a Spark schema string."""
    return (
        name
        if name.isascii() and name.isidentifier()
        else f"`{name.replace('`', '``')}`"
    )


def widen(observations: Iterable[TypeObservation], strict: bool = False) -> WideType:
    """Infer the common type for a path from the observations at and below it.

    Integers and decimals widen to double, and any other mix of scalars to string. Objects or
    arrays keep their structure if they make up at least half of the non-null values: a non-array
    value among arrays becomes a single element, and a non-object value among objects is kept in a
    fallback field. Containers in the minority, and objects that are always empty, become JSON text.

    If `strict`, objects and arrays keep their structure only if no other kind was observed, and
    any mix of integers and decimals widens to double, even if very large integers lose precision.
    """
    observations = list(observations)
    kinds: Counter[str] = Counter()
    children: dict[str | None, list[TypeObservation]] = {}
    for path, kind, count in observations:
        if len(path):
            children.setdefault(path[0], []).append((path[1:], kind, count))
        elif kind != "null":
            kinds[kind] += count
    elements = children.pop(None, [])
    min_count = kinds.total() if strict else kinds.total() / 2
    if children and kinds["object"] >= min_count:
        members = {key: widen(children[key], strict) for key in sorted(children)}
        return WideType("struct", members, has_strays=len(kinds) > 1)
    if kinds["array"] and kinds["array"] >= min_count:
        non_arrays = [
            (path, kind, count)
            for path, kind, count in observations
            if (path[0] is not None if len(path) else kind != "array")
        ]
        return WideType("array", element=widen(elements + non_arrays, strict))
    if kinds.keys() == {"boolean"}:
        return WideType("boolean")
    if kinds and kinds.keys() <= {"integer", "long_integer"}:
        return WideType("bigint")
    if kinds and kinds.keys() <= {
        "integer",
        "decimal",
        "long_integer" if strict else None,
    }:
        return WideType("double")
    return WideType("string")

"""Generate unique column names for keys in the source data."""

import zlib
from collections.abc import Iterable

CLASH_SEPARATOR = "__"


def normalize_name(name: str) -> str:
    """Normalize case so that names Spark treats as identical compare equal."""
    return name.upper().casefold()


class ColumnNamer:
    """Generates column names that are unique under Spark's case-insensitive resolution."""

    def __init__(self, reserved_names: Iterable[str] = ()):
        self._taken = {normalize_name(name) for name in ["", *reserved_names]}

    def __call__(self, base_name: str) -> str:
        """Reserve and return `base_name`, adding a deterministic suffix on collision."""
        name = base_name
        while normalize_name(name) in self._taken:
            name = f"{name}{CLASH_SEPARATOR}{zlib.crc32(name.encode()):08x}"
        self._taken.add(normalize_name(name))
        return name

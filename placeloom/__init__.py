"""Spark jobs that turn brands' shop location files into clean, privacy-separated datasets."""

from placeloom.errors import BrandSelectionError, NothingLoadedError
from placeloom.operators.layout import Layout, transform
from placeloom.operators.provinces import Provinces
from placeloom.plans.etl import (
    EtlOptions,
    resume,
    run_etl,
    run_extract,
    run_lines,
    run_load,
)
from placeloom.sinks.store import PlaceStore
from placeloom.sources.folder import read_lines

__all__ = [
    "BrandSelectionError",
    "EtlOptions",
    "Layout",
    "NothingLoadedError",
    "PlaceStore",
    "Provinces",
    "read_lines",
    "resume",
    "run_etl",
    "run_extract",
    "run_lines",
    "run_load",
    "transform",
]

"""Recover complete fields from a truncated JSON object."""

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from placeloom.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_OPENING, _COLON, _COMMA = (
    re.compile(rf"[ \t\r\n]*({token})[ \t\r\n]*") for token in "{:,"
)


def shortened(text: Column) -> Column:
    """Repair truncated JSON by closing it at the last comma that yields a valid object."""

    @F.arrow_udf("string")
    def repair_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(shorten, texts.to_pylist()), pa.string())

    return repair_batch(text)


def shorten(text: str | None) -> str | None:
    """Repair one string for `shortened` in a single pass; trying every comma would be quadratic."""
    decoder = json.JSONDecoder(
        parse_int=str, parse_float=str, parse_constant=_reject_json_constant
    )
    open_brace = _OPENING.match(text or "")
    if not open_brace:
        return None
    pos = open_brace.end()
    last_comma = _COMMA.match(text, open_brace.end())
    try:
        while text.startswith('"', pos):
            colon = _COLON.match(text, decoder.raw_decode(text, pos)[1])
            comma = colon and _COMMA.match(
                text, decoder.raw_decode(text, colon.end())[1]
            )
            if not comma:
                break
            pos, last_comma = comma.end(), comma
    except (ValueError, RecursionError):
        pass
    return f"{text[: last_comma.start(1)]}}}" if last_comma else None


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")

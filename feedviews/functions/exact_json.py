"""Exact JSON reading for the few lines the JVM parser would alter.

Spark's ``from_json`` reads a bare number into a string column through a double,
so ``4967.60`` becomes ``4967.6`` and ``1e3`` becomes ``1000.0``.  Feeds carry
amounts as bare numbers now and then, and downstream jobs must see them exactly
as delivered.  Lines whose bare numbers would be rewritten are detected with a
JVM regular expression (``RISKY_NUMBER``) and only those lines are parsed here,
in Arrow batches; every other line stays on the JVM parser.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# Ship this module's code with the UDFs so executors need not have the package
# installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A bare number after a colon (an attribute value) whose text the JVM parser
# would not keep: an exponent, a fraction ending in zero, seven or more integer
# digits, ten or more fraction digits, a value below 0.01, or a negative zero.
# Bare numbers inside arrays are nested values, compared as JSON, so they need
# no exact text.  Matching inside string values only costs speed, never
# correctness.
RISKY_NUMBER = (
    r":\s*(?:-0(?![.\d])|-?(?:\d+[eE]|\d+\.\d*0(?!\d)|\d+\.\d+[eE]|\d{7,}\.|\d+\.\d{10,}|0\.00))"
)


def has_risky_number(line: Column) -> Column:
    """True where the JVM parser could change the text of a bare number."""
    return F.coalesce(line.rlike(RISKY_NUMBER), F.lit(False))


class _RawFloat(float):
    """A float that remembers the text it was read from."""

    text: str

    def __new__(cls, text: str):
        obj = super().__new__(cls, text)
        obj.text = text
        return obj


class _RawInt(int):
    """An int that remembers the text it was read from."""

    text: str

    def __new__(cls, text: str):
        obj = super().__new__(cls, text)
        obj.text = text
        return obj


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def _first_wins(pairs):
    out = {}
    for key, value in pairs:
        if key not in out:
            out[key] = value
    return out


def make_decoder() -> json.JSONDecoder:
    """A strict decoder keeping number texts and the first of repeated keys."""
    return json.JSONDecoder(
        parse_float=_RawFloat,
        parse_int=_RawInt,
        parse_constant=_reject_constant,
        object_pairs_hook=_first_wins,
    )


def value_text(value) -> str | None:
    """Text of one attribute value: strings decoded, scalars as written,
    objects and arrays as compact JSON, JSON null as None."""
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if value is True:
        return "true"
    if value is False:
        return "false"
    if isinstance(value, (_RawFloat, _RawInt)):
        return value.text
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _load(line, decoder: json.JSONDecoder):
    if line is None:
        return None
    try:
        return decoder.decode(line)
    except ValueError:
        return None


def record_map(obj) -> dict | None:
    """A JSON object as an ordered text map, first value of a repeated key kept."""
    if not isinstance(obj, dict):
        return None
    return {k: value_text(v) for k, v in obj.items()}


def parse_envelope_text(line, decoder: json.JSONDecoder):
    """(is_object, source, autre, records) for one envelope line."""
    obj = _load(line, decoder)
    if not isinstance(obj, dict):
        return False, None, None, None
    value = obj.get("value")
    records = None
    if isinstance(value, list):
        records = [record_map(e) if isinstance(e, dict) else None for e in value]
    return True, value_text(obj.get("source")), value_text(obj.get("autre")), records


_TEXT_MAP = MapType(StringType(), StringType(), True)
ENVELOPE_TYPE = StructType(
    [
        StructField("is_object", BooleanType()),
        StructField("source", StringType()),
        StructField("autre", StringType()),
        StructField("value", ArrayType(_TEXT_MAP, True)),
    ]
)


# Characters of text whose parsed records, which are many times larger, are held at once.
PARSED_AT_ONCE = 1 << 20


def _short_runs(lines: pd.Series) -> Iterator[pd.Series]:
    """Cut a batch after every ``PARSED_AT_ONCE`` characters; a longer line is a run of its own."""
    start = size = 0
    for i, line in enumerate(lines):
        length = len(line) if line is not None else 0
        if i > start and size + length > PARSED_AT_ONCE:
            yield lines.iloc[start:i]
            start, size = i, 0
        size += length
    yield lines.iloc[start:]


def _parse_envelope_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    decoder = make_decoder()
    for lines in (run for batch in batches for run in _short_runs(batch)):
        rows = [parse_envelope_text(line, decoder) for line in lines]
        yield pd.DataFrame(rows, columns=["is_object", "source", "autre", "value"])


# Marked non-deterministic only so that the optimizer evaluates it once per
# line instead of copying it into pushed-down filters.
parse_envelope_exact = pandas_udf(_parse_envelope_batches, ENVELOPE_TYPE).asNondeterministic()
parse_envelope_exact.__doc__ = "Arrow-batched exact parse of envelope lines."


RECORD_TYPE = StructType(
    [StructField("is_object", BooleanType()), StructField("record", _TEXT_MAP)]
)


def _parse_record_batch(lines: pd.Series) -> pd.DataFrame:
    decoder = make_decoder()
    out = []
    for line in lines:
        rec = record_map(_load(line, decoder))
        out.append((rec is not None, rec))
    return pd.DataFrame(out, columns=["is_object", "record"])


parse_record_exact = pandas_udf(_parse_record_batch, RECORD_TYPE).asNondeterministic()
parse_record_exact.__doc__ = "Arrow-batched exact parse of one-record-per-line text."

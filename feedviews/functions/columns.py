"""Column expressions shared by the jobs, all evaluated on the JVM."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# An amount is readable when, trimmed of spaces, it is an optional minus sign,
# digits, and optionally a point with one or two digits.
READABLE_AMOUNT = r"^-?[0-9]+(\.[0-9]{1,2})?\z"

# ISO-8601 instant: calendar date, 'T', time with optional seconds and fraction,
# and 'Z' or a numeric offset.
ISO_INSTANT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"
)


# Stands beside a text while it is parsed.  No input can hold it, as every process draws its own.
_MARK = uuid.uuid4().hex


def strict_json(text: Column, kind: str, corrupt: str | None = None) -> Column:
    """Parse a text as one JSON value of type ``kind``, to be read with ``sole_value``.

    ``from_json`` alone ignores whatever follows the first value and takes single quotes
    and NaN.  Here the text stands in a list between two marked values of its own type: a
    text that is more or less than one value parts them, drops one or adds to the list.
    ``kind`` is ``string``, ``map<string,string>`` or a struct with a text ``source``.
    ``corrupt`` names a field that is filled when part of the text does not fit ``kind``.
    """
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    schema = f"v array<{kind}>"
    if corrupt:
        schema += f", {corrupt} string"
        options["columnNameOfCorruptRecord"] = corrupt
    mark = f'"{_MARK}"' if kind == "string" else f'{{"source":"{_MARK}"}}'
    return F.from_json(F.concat(F.lit(f'{{"v":[{mark},'), text, F.lit(f",{mark}]}}")), schema, options)


def is_sole_value(parsed: Column, kind: str = "object") -> Column:
    """Whether ``strict_json`` found exactly one JSON value, null included; ``kind`` tells texts (``string``) from objects."""
    first, last = (F.get(parsed["v"], F.lit(i)) for i in (0, 2))
    if kind != "string":
        first, last = first["source"], last["source"]
    return F.coalesce((F.size(parsed["v"]) == 3) & (first == _MARK) & (last == _MARK), F.lit(False))


def sole_value(parsed: Column) -> Column:
    """The object that ``strict_json`` found, NULL if the text was not one value of its type."""
    return F.when(is_sole_value(parsed), F.get(parsed["v"], F.lit(1)))


def first_value_per_key(m: Column) -> Column:
    """Drop repeated keys of a map, keeping the first occurrence and key order.

    Parsed JSON maps keep every occurrence of a repeated attribute; readers of a
    record expect the first one.  Maps without repeats pass through untouched.
    """
    deduped = F.map_from_entries(
        F.filter(
            F.map_entries(m),
            lambda e, i: F.array_position(F.map_keys(m), e["key"]) == i + 1,
        )
    )
    return F.when(F.size(F.array_distinct(F.map_keys(m))) == F.size(m), m).otherwise(
        deduped
    )


def is_readable_amount(text: Column) -> Column:
    """True when the text is a plain decimal amount; False otherwise (NULL too)."""
    return F.coalesce(F.trim(text).rlike(READABLE_AMOUNT), F.lit(False))


def amount_value(text: Column, precision: int = 18) -> Column:
    """The readable amount as decimal(precision, 2), NULL when unreadable."""
    return F.when(
        is_readable_amount(text),
        F.trim(text).try_cast(f"decimal({precision},2)"),
    )


def iso_instant(text: Column) -> Column:
    """The text read as an ISO-8601 instant, NULL when missing or unreadable."""
    with_seconds = F.regexp_replace(text, r"(T[0-9]{2}:[0-9]{2})(?=[Z+-])", "$1:00")  # the cast needs them
    return F.when(F.coalesce(text.rlike(ISO_INSTANT), F.lit(False)), with_seconds.try_cast("timestamp"))


def sorted_map_json(m: Column) -> Column:
    """Compact JSON text of a map with keys in ascending code-point order."""
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(m))))

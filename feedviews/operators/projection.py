"""Projections that give joined tables their business shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedviews.operators.joins import qualified


def split_path(path: str) -> tuple[str, str]:
    """``'BLOCK.field'`` or ``'$..BLOCK.field'`` to (BLOCK, field)."""
    p = path.strip()
    if p.startswith("$.."):
        p = p[3:]
    block, sep, fld = p.partition(".")
    if not sep or not block or not fld:
        raise ValueError(f"bad path {path!r}: expected BLOCK.field")
    return block, fld


def project_paths(joined: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select ``{output: 'BLOCK.field'}`` from a block-qualified table, in order.

    Both path spellings name the same column.  A path that names no column of
    the table raises ``ValueError`` before any job runs.
    """
    cols = []
    for output, path in mapping.items():
        block, fld = split_path(path)
        name = qualified(block, fld)
        if name not in joined.columns:
            raise ValueError(f"path {path!r} for {output!r} names no joined column")
        cols.append(F.col(name).alias(output))
    return joined.select(*cols)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename all columns at once with ``{old: new}``; unmapped names stay.

    Renames apply simultaneously, so swaps work; unused entries are ignored.
    """
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def conform_positional(df: DataFrame, names: list[str]) -> DataFrame:
    """Keep the first ``len(names)`` columns and label them by position.

    This is the legacy labelling, kept for parity checks: values land under
    whatever name holds their position.
    """
    if len(names) > len(df.columns):
        raise ValueError("more names than columns")
    unique = [f"_c{i}" for i in range(len(df.columns))]
    return df.toDF(*unique).select(*unique[: len(names)]).toDF(*names)


def conform(df: DataFrame, names: list[str]) -> DataFrame:
    """Reduce a table to the named columns, by name, in the given order."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*names)

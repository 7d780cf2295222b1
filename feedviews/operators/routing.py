"""Route feed records into typed blocks.

A block is a flat, all-text table for one record type, defined by its name and
field list.  Routed rows of every block share one wide layout: ``block`` names the
block and fields of the other blocks are NULL.  One wide frame lets a single scan
feed all blocks and lets one partitioned write produce every block snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BlockSpec:
    """A block: its name (the record's endPoint), fields, and key roles."""

    name: str
    fields: tuple[str, ...]
    id_field: str
    parent_field: str | None = None
    name_field: str | None = None
    amount_field: str | None = None


# The three blocks of the nested training feed and the fields each keeps.
TRAINING = BlockSpec(
    "training", ("endPoint", "trainingObjectId", "learningName"),
    id_field="trainingObjectId", name_field="learningName",
)
SESSION = BlockSpec(
    "session", ("endPoint", "sessionObjectId", "sessionName", "trainingFk"),
    id_field="sessionObjectId", parent_field="trainingFk", name_field="sessionName",
)
PRICE = BlockSpec(
    "price", ("endPoint", "priceObjectId", "priceAmount", "sessionFk"),
    id_field="priceObjectId", parent_field="sessionFk", amount_field="priceAmount",
)
NESTED_BLOCKS = (TRAINING, SESSION, PRICE)


def field_union(specs) -> list[str]:
    """Fields of all blocks, in block order, each once."""
    out: list[str] = []
    for spec in specs:
        for f in spec.fields:
            if f not in out:
                out.append(f)
    return out


BLOCK_FIELDS = field_union(NESTED_BLOCKS)


def _exact_block(record: Column, specs) -> Column:
    end_point = record.getItem("endPoint")
    expr = None
    for spec in specs:
        expr = (F.when if expr is None else expr.when)(end_point == spec.name, F.lit(spec.name))
    return expr


def _contained_blocks(record: Column, specs) -> Column:
    names = F.array(*[F.lit(s.name) for s in specs])
    keys, values = F.map_keys(record), F.map_values(record)
    return F.filter(
        names,
        lambda n: F.exists(keys, lambda k: F.instr(k, n) > 0)
        | F.exists(values, lambda v: F.coalesce(F.instr(v, n) > 0, F.lit(False))),
    )


def route_records(
    records: DataFrame,
    specs=NESTED_BLOCKS,
    match: str = "exact",
    keep: tuple[str, ...] = ("file_name", "line_no", "record_index", "received_at", "source"),
) -> DataFrame:
    """Split records (a ``record`` map column) into block rows.

    ``match='exact'`` sends a record to the block named exactly by its endPoint,
    so each record reaches at most one block.  ``match='contains'`` reproduces the
    legacy rule: a record enters every block whose name occurs anywhere in its
    keys or values, so child records leak into their parents' blocks.

    Output: block, the ``keep`` columns, every block field (NULL outside the
    record's block) and updatedAt, the record's version stamp as text.
    """
    keep = [c for c in keep if c in records.columns]
    rec = F.col("record")
    if match == "exact":
        routed = records.select(*keep, "record", _exact_block(rec, specs).alias("block")).filter(
            F.col("block").isNotNull()
        )
    elif match == "contains":
        routed = records.select(*keep, "record", F.explode(_contained_blocks(rec, specs)).alias("block"))
    else:
        raise ValueError(f"match must be 'exact' or 'contains', not {match!r}")
    fields = field_union(specs)
    field_cols = []
    for f in fields:
        owners = [s.name for s in specs if f in s.fields]
        field_cols.append(F.when(F.col("block").isin(owners), rec.getItem(f)).alias(f))
    return routed.select(
        "block", *keep, *field_cols, rec.getItem("updatedAt").alias("updatedAt")
    )


def unrouted_records(records: DataFrame, specs=NESTED_BLOCKS) -> DataFrame:
    """Records whose endPoint names no block exactly."""
    names = [s.name for s in specs]
    end_point = F.col("record").getItem("endPoint")
    return records.filter(~F.coalesce(end_point.isin(names), F.lit(False)))


def canonical(block_rows: DataFrame, specs) -> DataFrame:
    """Adds object_id, name, parent_fk and amount from each block's key roles."""

    def pick(role: str) -> Column:
        expr = None
        for s in specs:
            field = getattr(s, role)
            if field is None:
                continue
            expr = (F.when if expr is None else expr.when)(F.col("block") == s.name, F.col(field))
        return expr if expr is not None else F.lit(None).cast("string")

    return block_rows.withColumns(
        {
            "object_id": pick("id_field"),
            "name": pick("name_field"),
            "parent_fk": pick("parent_field"),
            "amount": pick("amount_field"),
        }
    )

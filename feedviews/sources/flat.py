"""Flat tagged JSON feed: one record per line, typed by its ``endPoint`` tag.

The flat feed spells record types and keys differently from the nested feed.
Its rows are brought to the canonical layout shared by both feeds:
block, object_id, name, parent_fk, amount.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedviews.functions.columns import first_value_per_key, is_sole_value, sole_value, strict_json
from feedviews.functions.exact_json import has_risky_number, parse_record_exact

# Flat record tags per canonical block.
FLAT_TAGS: dict[str, tuple[str, ...]] = {
    "training": ("trainingBase", "training_base"),
    "session": ("training_session",),
    "price": ("training_price",),
}
# Id attribute of each canonical block in the flat feed.
FLAT_ID = {"training": "objectId", "session": "sessionObjectId", "price": "priceObjectId"}
CANONICAL_COLUMNS = ["block", "object_id", "name", "parent_fk", "amount"]


def parse_flat_lines(lines: DataFrame, exact: Column | None = None, first_values: bool = True) -> DataFrame:
    """Adds is_object and record (attribute map, first value of a repeated key).

    Lines whose bare numbers the JVM parser would rewrite go to the exact
    Arrow-batched parser and all others to ``from_json``; ``exact`` overrides
    the choice.  Flat lines are short and such lines rare, so the table is
    scanned twice (once per parser) rather than passing every line through
    the Python step.  Without ``first_values`` a record may keep repeated
    keys, which is enough for jobs that only look attributes up.
    """
    choice = has_risky_number(F.col("line")) if exact is None else exact
    # The parse is produced by a one-element explode: filters that later jobs
    # put on the parsed record cannot be pushed below it, so each line is
    # parsed once rather than once in the filter and again in the projection.
    parsed = F.explode(F.array(strict_json(F.col("line"), "map<string,string>"))).alias("_m")
    on_jvm = lines.filter(~choice).select(*lines.columns, parsed).withColumn("_m", sole_value(F.col("_m"))).select(
        *lines.columns,
        F.col("_m").isNotNull().alias("is_object"),
        (first_value_per_key(F.col("_m")) if first_values else F.col("_m")).alias("record"),
    )
    exactly = lines.filter(choice).withColumn("_p", parse_record_exact("line")).select(
        *lines.columns, F.col("_p.is_object").alias("is_object"), F.col("_p.record").alias("record")
    )
    return on_jvm.unionByName(exactly)


def flat_block(record: Column) -> Column:
    """Canonical block of a flat record, by exact tag; NULL for other tags."""
    tag = record.getItem("endPoint")
    expr = None
    for block, tags in FLAT_TAGS.items():
        expr = (F.when if expr is None else expr.when)(tag.isin(list(tags)), F.lit(block))
    return expr


def canonical_rows(records: DataFrame, routed_only: bool = True) -> DataFrame:
    """Flat records in the canonical layout (plus updatedAt).

    Without ``routed_only`` records of no block stay, with NULL as their block.
    """
    r = F.col("record")
    block = flat_block(r)
    price_parent = F.when(F.map_contains_key(r, "tSessFk"), r.getItem("tSessFk")).otherwise(
        r.getItem("tSessionFk")
    )
    keep = [c for c in records.columns if c not in ("record", "line", "is_object")]
    routed = records.withColumn("block", block)
    if routed_only:
        routed = routed.filter(F.col("block").isNotNull())
    b = F.col("block")
    return routed.select(
        *keep,
        "block",
        F.when(b == "training", r.getItem("objectId"))
        .when(b == "session", r.getItem("sessionObjectId"))
        .when(b == "price", r.getItem("priceObjectId"))
        .alias("object_id"),
        F.when(b == "training", r.getItem("learningName"))
        .when(b == "session", r.getItem("sessionName"))
        .alias("name"),
        F.when(b == "session", r.getItem("trainFk")).when(b == "price", price_parent).alias("parent_fk"),
        F.when(b == "price", r.getItem("priceAmount")).alias("amount"),
        r.getItem("updatedAt").alias("updatedAt"),
    )


def quarantine_reason(parsed: DataFrame) -> Column:
    """First failing check of a parsed flat line, NULL when it passes."""
    r = F.col("record")
    tag = r.getItem("endPoint")
    all_tags = [t for tags in FLAT_TAGS.values() for t in tags]
    is_json = is_sole_value(strict_json(F.col("line"), "string"), "string")
    id_value = None
    for block, tags in FLAT_TAGS.items():
        id_value = (F.when if id_value is None else id_value.when)(tag.isin(list(tags)), r.getItem(FLAT_ID[block]))
    return (
        F.when(F.col("line").rlike(r"^\s*$"), "empty")
        .when(~F.col("is_object") & ~is_json, "malformed")
        .when(~F.col("is_object"), "not_object")
        .when(tag.isNull(), "no_tag")
        .when(~tag.isin(all_tags), "unknown_tag")
        .when(id_value.isNull(), "no_id")
    )

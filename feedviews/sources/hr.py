"""Tagged underscore-delimited HR extract: ``BLOCK_igg_<payload>_TAG`` lines.

Each line names its block in the first token, the person key ``igg`` in the
second, the payload fields next and the tag (INIT current state, HIST history)
last.  A line is accepted when its block is known and its token count matches
the block's layout; values stay token text.  Rejected lines and value defects
(bad tag, key or date) are reported with the first failing check.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Payload fields of each HR block, in token order.
HR_LAYOUTS: dict[str, tuple[str, ...]] = {
    "IDENTIFICATION": ("name", "birthDate"),
    "JOBSTATUS": ("jobStatus", "startDate"),
    "NATIONALITY": ("country",),
    "CONTRACT": ("homeHost", "startDate"),
    "DEGREE": ("degreeCode", "startDate"),
    "DEGREELEVEL": ("degreeCode", "level"),
    "JOB": ("homeHost", "jobTitle"),
}
# Key fields of each block besides the person key, used to join blocks that
# share them (a degree and its level share the degree code).
HR_KEYS: dict[str, tuple[str, ...]] = {
    "DEGREE": ("degreeCode",),
    "DEGREELEVEL": ("degreeCode",),
}
HR_TAGS = ("INIT", "HIST")
DATE_FIELDS = ("birthDate", "startDate")
DATE_TEXT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def hr_fields(layouts: dict[str, tuple[str, ...]] = HR_LAYOUTS) -> list[str]:
    """Payload fields of all blocks of ``layouts``, in block order, each once."""
    out: list[str] = []
    for fields in layouts.values():
        for f in fields:
            if f not in out:
                out.append(f)
    return out


HR_FIELDS = hr_fields()
HR_ROW_COLUMNS = ["block", "file_name", "line_no", "igg", *HR_FIELDS, "tag"]


def _by_block(values: dict[str, Column]) -> Column:
    expr = None
    for block, value in values.items():
        expr = (F.when if expr is None else expr.when)(F.col("block") == block, value)
    return expr


def tokenize(lines: DataFrame, layouts: dict[str, tuple[str, ...]] = HR_LAYOUTS, sep: str = "_") -> DataFrame:
    """Adds text (one trailing CR dropped), tokens, block and token checks.

    ``layouts`` gives the payload fields of each block; the first token must
    name a block exactly and a line holds block, key, payload and tag tokens.
    """
    text = F.regexp_replace("line", "\r\\z", "")
    out = lines.withColumn("text", text).withColumn("tokens", F.split("text", re.escape(sep), -1))
    expected = _by_block({b: F.lit(3 + len(fs)) for b, fs in layouts.items()})
    return out.select(
        "*",
        F.get("tokens", 0).alias("block"),
        F.size("tokens").alias("n_tokens"),
        expected.alias("expected_tokens"),
    )


def field_values(layouts: dict[str, tuple[str, ...]] = HR_LAYOUTS) -> dict[str, Column]:
    """Each payload field read from its token position in the line's block."""
    out = {}
    for f in hr_fields(layouts):
        out[f] = _by_block(
            {b: F.get("tokens", 2 + fs.index(f)) for b, fs in layouts.items() if f in fs}
        )
    return out


def block_rows(
    tokenized: DataFrame,
    layouts: dict[str, tuple[str, ...]] = HR_LAYOUTS,
    tags: tuple[str, ...] | None = None,
) -> DataFrame:
    """Accepted lines as block rows, one per line, fields as token text.

    ``tags`` optionally keeps only lines whose tag is one of them.
    """
    ok = F.col("expected_tokens").isNotNull() & (F.col("n_tokens") == F.col("expected_tokens"))
    fields = field_values(layouts)
    tag = F.get("tokens", F.col("n_tokens") - 1)
    if tags is not None:
        ok = ok & tag.isin(list(tags))
    return tokenized.filter(ok).select(
        "block", "file_name", "line_no",
        F.get("tokens", 1).alias("igg"),
        *[fields[f].alias(f) for f in hr_fields(layouts)],
        tag.alias("tag"),
        *[c for c in ("received_at",) if c in tokenized.columns],
    )


def real_date(text: Column) -> Column:
    """The dd/MM/yyyy text as a date if it is a real calendar date, else NULL."""
    d = F.try_to_date(text, "dd/MM/yyyy")
    return F.when(text.rlike(DATE_TEXT) & (F.year(d) >= 1), d)


def date_text(fields: dict[str, Column] | None = None) -> Column:
    """The block's date field (birthDate or startDate), NULL for undated blocks."""
    fields = fields or field_values()
    return F.coalesce(*[fields[f] for f in DATE_FIELDS])


def quarantine_reason() -> Column:
    """First failing check of a tokenized line, NULL when the line passes."""
    tag = F.get("tokens", F.col("n_tokens") - 1)
    igg = F.get("tokens", 1)
    dated = date_text()
    return (
        F.when(F.col("text") == "", "empty")
        .when(F.col("expected_tokens").isNull(), "unknown_block")
        .when(F.col("n_tokens") != F.col("expected_tokens"), "token_count")
        .when(~tag.isin(list(HR_TAGS)), "bad_tag")
        .when(~F.coalesce(igg.rlike("^[1-9][0-9]*$"), F.lit(False)), "bad_igg")
        .when(dated.isNotNull() & real_date(dated).isNull(), "bad_date")
    )


def distinct_init_rows(rows: DataFrame) -> DataFrame:
    """INIT rows of every block, identical (block, igg, payload) counted once."""
    return (
        rows.filter(F.col("tag") == "INIT")
        .select("block", "igg", *HR_FIELDS, "tag")
        .dropDuplicates(["block", "igg", *HR_FIELDS])
    )


def payload_text() -> Column:
    """The payload tokens of a row joined by '_'."""
    return _by_block(
        {b: F.concat_ws("_", *[F.col(f) for f in fs]) for b, fs in HR_LAYOUTS.items()}
    )

"""Left joins along declared parent-child trees, safe against hot keys.

A left equi-join shuffles both sides on the key.  When one parent key owns a
large share of the child rows (one training owning a tenth of all sessions),
the task that receives that key does a large share of the whole join, and
Spark's adaptive skew handling cannot split the right side of a left outer
join.  ``left_join`` therefore measures the child side first: the child rows of keys
holding at least ``hot_share`` of its rows (at most ``1 / hot_share`` keys, so the list
is bounded) are spread over salt buckets, and the few matching parent rows are repeated
for each bucket.  One join on key and bucket then gives exactly the plain left join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_SHARE = 0.01


def hot_keys(df: DataFrame, key: str, share: float = DEFAULT_HOT_SHARE, tracked: int = 4096) -> list:
    """Non-NULL values of ``key`` holding at least ``share`` of the rows.

    One aggregation over the key column: a row count and a frequent-items
    sketch (``approx_top_k``) of bounded size, merged across tasks, so no
    per-key table is shuffled.  A key near the threshold may fall on either
    side, which only changes how it is joined, never the join's result; the
    sketch reports only values that occur.
    """
    limit = int(1 / share)
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(`{key}`, {limit + 1}, {tracked})").alias("top"),
    ).collect()[0]
    if not row["n"]:
        return []
    threshold = max(2, math.ceil(share * row["n"]))
    return [t["item"] for t in row["top"] if t["item"] is not None and t["count"] >= threshold]


def _salt_buckets(df: DataFrame) -> int:
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(8, min(parts, 512))


def left_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str | list[str],
    right_key: str | list[str],
    hot: list | None = None,
    hot_share: float | None = DEFAULT_HOT_SHARE,
    keep_right: bool = False,
) -> DataFrame:
    """``left LEFT JOIN right ON left_key = right_key`` keeping both sides' columns.

    With ``keep_right`` right rows without a match stay too (a full outer join), for
    single keys only.

    Keys may be composite (lists of equal length).  They compare exactly and
    NULL never matches.  Column names of the two sides must not overlap.  For a
    single key, ``hot`` lists right keys to salt; when omitted they are measured
    with ``hot_share`` (``None`` disables the measurement).
    """
    overlap = set(left.columns) & set(right.columns)
    if overlap:
        raise ValueError(f"join sides share column names: {sorted(overlap)}")
    lkeys = [left_key] if isinstance(left_key, str) else list(left_key)
    rkeys = [right_key] if isinstance(right_key, str) else list(right_key)
    if len(lkeys) != len(rkeys) or not lkeys:
        raise ValueError("join keys must pair up")
    if len(lkeys) > 1:
        if keep_right:
            raise ValueError("keep_right needs a single join key")
        return _composite_left_join(left, right, lkeys, rkeys, hot_share)
    how = "full" if keep_right else "left"
    cond = F.col(lkeys[0]) == F.col(rkeys[0])
    if hot is None:
        hot = hot_keys(right, rkeys[0], hot_share) if hot_share else []
    lk, rk = F.col(lkeys[0]), F.col(rkeys[0])
    if not hot:
        return left.join(right, cond, how)

    hot_lit = [F.lit(h) for h in hot]
    buckets = _salt_buckets(left)
    is_hot = F.coalesce(lk.isin(hot_lit), F.lit(False))
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    # The bucket follows from the row's values, so a retried task sends each row to the same one.
    values = [F.col(f"`{name}`") for name, kind in right.dtypes if "map<" not in kind]
    bucket = F.when(rk.isin(hot_lit), F.pmod(F.xxhash64(*values), F.lit(buckets)).cast("int")).otherwise(F.lit(0))
    joined = left.withColumn("_salt_l", F.explode(copies)).join(
        right.withColumn("_salt_r", bucket), cond & (F.col("_salt_l") == F.col("_salt_r")), how
    )
    # Every hot key occurs on the right, so a hot left row matches in some bucket; its
    # copies in buckets without a match are not rows of the join.
    return joined.filter(~is_hot | F.col("_salt_r").isNotNull()).drop("_salt_l", "_salt_r")


def _composite_key(cols: list[str]) -> Column:
    """One text key for several key columns; NULL when any part is NULL, so
    that, as in the column-wise equality, NULL never matches."""
    all_set = None
    for c in cols:
        cond = F.col(c).isNotNull()
        all_set = cond if all_set is None else all_set & cond
    return F.when(all_set, F.to_json(F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(cols)])))


def _composite_left_join(left, right, lkeys, rkeys, hot_share) -> DataFrame:
    """Composite-key left join, hot keys handled on one combined key column."""
    if not hot_share:
        cond = None
        for a, b in zip(lkeys, rkeys):
            eq = F.col(a) == F.col(b)
            cond = eq if cond is None else cond & eq
        return left.join(right, cond, "left")
    joined = left_join(
        left.withColumn("_lkey", _composite_key(lkeys)),
        right.withColumn("_rkey", _composite_key(rkeys)),
        "_lkey", "_rkey", hot_share=hot_share,
    )
    return joined.drop("_lkey", "_rkey")


@dataclass(frozen=True)
class JoinNode:
    """One edge of a join tree: attach ``right_table`` on ``left_key = right_key``.

    ``left_table`` qualifies ``left_key`` so a key name shared by several joined
    blocks stays unambiguous.  A node without ``right_table`` only groups its
    children.  Children extend the accumulated table depth-first, in order.
    """

    left_table: str | None = None
    left_key: str | None = None
    right_table: str | None = None
    right_key: str | None = None
    children: tuple["JoinNode", ...] = field(default_factory=tuple)


def qualified(block: str, column: str) -> str:
    """Column name of ``column`` of ``block`` inside a joined table."""
    return f"{block}__{column}"


def prefixed(df: DataFrame, block: str) -> DataFrame:
    """Rename every column to its block-qualified name."""
    return df.select(*[F.col(c).alias(qualified(block, c)) for c in df.columns])


def join_tree(
    blocks: dict[str, DataFrame],
    root: str,
    nodes: tuple[JoinNode, ...],
    hot_share: float | None = DEFAULT_HOT_SHARE,
) -> DataFrame:
    """Denormalise ``root`` with its descendants; columns are block-qualified.

    Childless parents keep one row with NULLs, orphan children vanish, sibling
    one-to-many branches multiply, and nothing is de-duplicated.
    """
    _check_tree(blocks, root, nodes)
    acc = prefixed(blocks[root], root)

    def visit(acc: DataFrame, node: JoinNode) -> DataFrame:
        if node.right_table is not None:
            right = prefixed(blocks[node.right_table], node.right_table)
            acc = left_join(
                acc,
                right,
                qualified(node.left_table, node.left_key),
                qualified(node.right_table, node.right_key),
                hot_share=hot_share,
            )
        for child in node.children:
            acc = visit(acc, child)
        return acc

    for node in nodes:
        acc = visit(acc, node)
    return acc


def _check_tree(blocks: dict[str, DataFrame], root: str, nodes) -> None:
    if root not in blocks:
        raise ValueError(f"unknown root block {root!r}")
    seen = {root}

    def check(node: JoinNode) -> None:
        if node.right_table is not None:
            for name in (node.left_table, node.right_table):
                if name not in blocks:
                    raise ValueError(f"unknown block {name!r} in join tree")
            if node.left_table not in seen:
                raise ValueError(f"{node.left_table!r} is joined before it is reached")
            if node.right_table in seen:
                raise ValueError(f"block {node.right_table!r} is joined twice")
            if node.left_key not in blocks[node.left_table].columns:
                raise ValueError(f"{node.left_table}.{node.left_key} does not exist")
            if node.right_key not in blocks[node.right_table].columns:
                raise ValueError(f"{node.right_table}.{node.right_key} does not exist")
            seen.add(node.right_table)
        for child in node.children:
            check(child)

    for node in nodes:
        check(node)

"""The business view catalog: read it, validate it, build its views.

A catalog row defines one view: ``needs`` lists HR blocks (the first is the
root) and ``mapping`` goes from output column to ``BLOCK.field`` or
``$..BLOCK.field``.  The catalog is hand-written, so every entry is checked
against the HR block layouts before any view is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedviews.functions.columns import sorted_map_json
from feedviews.plans import hr_views
from feedviews.plans.learning import feed_path, open_run
from feedviews.sources import hr


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(feed_path(tables_dir, "draft_catalog"))


CATALOG_SCHEMA = "entity string, needs string, mapping map<string,string>"


def read_catalog_json(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """A catalog kept as JSON files, each a (possibly multi-line) array of
    definitions: entity, needs, mapping."""
    return spark.read.schema(CATALOG_SCHEMA).option("multiLine", True).json(paths)


def layout_table(spark: SparkSession) -> DataFrame:
    """(block, field) pairs of the HR layouts, igg included in every block."""
    rows = [(b, f) for b, fields in hr.HR_LAYOUTS.items() for f in ("igg", *fields)]
    return spark.createDataFrame(rows, "block string, field string")


def needed_blocks(needs: str) -> list[str]:
    """``needs`` split on ',', items trimmed, empty items dropped."""
    return [n.strip() for n in (needs or "").split(",") if n.strip()]


def catalog_problems(catalog: DataFrame, layouts: DataFrame) -> DataFrame:
    """One row per problem: entity, needs, output_column, path, problem."""
    blocks = layouts.select("block").distinct().withColumn("_known", F.lit(True))
    items = F.filter(
        F.transform(F.split(F.coalesce(F.col("needs"), F.lit("")), ","), lambda x: F.trim(x)),
        lambda x: x != "",
    )
    cat = catalog.withColumn("_needs", items)
    cat = cat.withColumn("_dups", F.count(F.lit(1)).over(Window.partitionBy("entity")))

    none = F.lit(None).cast("string")

    def problem_rows(df: DataFrame, out_col, path, problem: str) -> DataFrame:
        return df.select(
            "entity", "needs", out_col.alias("output_column"), path.alias("path"),
            F.lit(problem).alias("problem"),
        )

    row_level = [
        problem_rows(cat.filter(F.size("_needs") == 0), none, none, "empty_needs"),
        problem_rows(cat.filter(F.col("mapping").isNull() | (F.size("mapping") == 0)), none, none, "no_mapping"),
        problem_rows(cat.filter(F.col("_dups") > 1), none, none, "duplicate_entity"),
    ]
    needed = cat.select("entity", "needs", F.explode("_needs").alias("item")).join(
        blocks.withColumnRenamed("block", "item"), "item", "left"
    )
    unknown_needed = problem_rows(needed.filter(F.col("_known").isNull()), none, F.col("item"), "unknown_block")

    entries = cat.select("entity", "needs", "_needs", F.explode("mapping").alias("output_column", "path"))
    bare = F.regexp_replace("path", r"^\$\.\.", "")
    dot = F.instr(bare, ".")
    entries = entries.withColumn("_block", F.when(dot > 0, F.substring_index(bare, ".", 1))).withColumn(
        "_field", F.when(dot > 0, bare.substr(dot + 1, F.lit(1 << 30)))
    )
    well_formed = F.coalesce((F.col("_block") != "") & (F.col("_field") != ""), F.lit(False))
    entries = entries.join(blocks.withColumnRenamed("block", "_block"), "_block", "left").join(
        layouts.select(F.col("block").alias("_block"), F.col("field").alias("_field"), F.lit(True).alias("_has_field")),
        ["_block", "_field"], "left",
    )
    problem = (
        F.when(~well_formed, "bad_path")
        .when(F.col("_known").isNull(), "unknown_block")
        .when(~F.array_contains("_needs", F.col("_block")), "block_not_needed")
        .when(F.col("_has_field").isNull(), "unknown_field")
    )
    entry_level = entries.select(
        "entity", "needs", "output_column", "path", problem.alias("problem")
    ).filter(F.col("problem").isNotNull())

    out = unknown_needed.unionByName(entry_level)
    for df in row_level:
        out = out.unionByName(df)
    return out


# ---------------------------------------------------------------- jobs


def read_draft_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows with the mapping as compact, key-sorted JSON text."""
    return read_catalog(spark, tables_dir).select(
        "entity", "needs", sorted_map_json(F.col("mapping")).alias("mappingAsJson")
    )


def validate_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every problem of every catalog entry, before any view is built."""
    return catalog_problems(read_catalog(spark, tables_dir), layout_table(spark))


def valid_definitions(spark: SparkSession, tables_dir: str) -> list[tuple[str, list[str], dict]]:
    """(entity, needed blocks, mapping) of the catalog rows without problems.

    The catalog is a handful of hand-written rows, so it is brought to the
    driver to plan one job per view.
    """
    catalog = read_catalog(spark, tables_dir)
    bad = catalog_problems(catalog, layout_table(spark)).select("entity").distinct()
    good = catalog.join(bad, "entity", "left_anti").select(
        "entity", "needs", F.map_entries("mapping").alias("entries")
    ).collect()
    return [(r["entity"], needed_blocks(r["needs"]), _ordered(r["entries"])) for r in good]


def _ordered(entries) -> dict:
    """Map entries, collected as an array to keep their stored order, as a dict."""
    return {e["key"]: e["value"] for e in entries or []}


def catalog_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build every valid catalog view as its own table under the run.

    Returns one row per view row: entity, igg and the row's mapped columns as
    JSON text.
    """
    store = open_run(spark)
    hr_views.write_hr_snapshot(spark, tables_dir, store)
    blocks = hr_views.init_blocks(store.read_all("hr", "part", hr_views.HR_SNAPSHOT_SCHEMA))
    out = None
    for entity, needs, mapping in valid_definitions(spark, tables_dir):
        view = hr_views.assemble_entity(blocks, needs, mapping)
        area = f"views/{entity}"
        store.write(view.withColumn("entity", F.lit(entity)), area, "entity", [entity])
        schema = StructType([*view.schema.fields, StructField("entity", StringType())])
        written = store.read(area, "entity", entity, schema)
        rows = written.select(
            "entity", "igg", F.to_json(F.struct(*[F.col(c) for c in mapping])).alias("columns")
        )
        out = rows if out is None else out.unionByName(rows)
    if out is None:
        return spark.createDataFrame([], "entity string, igg string, columns string")
    return out


def assignment_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog's assignment view: contracts with the person's jobs."""
    rows = (
        read_catalog(spark, tables_dir)
        .filter(F.col("entity") == "assignment_view")
        .select("needs", F.map_entries("mapping").alias("entries"))
        .collect()
    )
    if len(rows) != 1:
        raise ValueError(f"expected one 'assignment_view' definition, found {len(rows)}")
    blocks = hr_views.init_blocks(hr_views.hr_snapshot(spark, tables_dir))
    return hr_views.assemble_entity(blocks, needed_blocks(rows[0]["needs"]), _ordered(rows[0]["entries"]))


# ---------------------------------------------------------------- expected results in SQL
# DuckDB statements over the raw tables that state what two of the jobs return.

READ_DRAFT_CATALOG_SQL = """
SELECT entity, needs,
  CASE WHEN mapping IS NULL THEN NULL
       ELSE CAST(to_json(map_from_entries(list_sort(map_entries(mapping)))) AS VARCHAR) END AS mappingAsJson
FROM draft_catalog"""

ASSIGNMENT_VIEW_SQL = r"""
WITH hr AS (
  SELECT string_split(regexp_replace(line, '\r$', ''), '_') AS tok FROM hr_lines
),
rows AS (
  SELECT DISTINCT tok[1] AS block, tok[2] AS igg, tok[3] AS a, tok[4] AS b
  FROM hr WHERE len(tok) = 5 AND tok[5] = 'INIT' AND tok[1] IN ('CONTRACT', 'JOB')
)
SELECT c.igg, c.a AS site, c.b AS "from", j.b AS title
FROM (SELECT * FROM rows WHERE block = 'CONTRACT') c
LEFT JOIN (SELECT * FROM rows WHERE block = 'JOB') j ON c.igg = j.igg"""

"""HR extract jobs: blocks, quarantine, current state, history and entities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedviews.operators.joins import left_join, prefixed, qualified
from feedviews.operators.projection import split_path
from feedviews.operators.validity import FOREVER, changes
from feedviews.plans.learning import feed_path, open_run
from feedviews.sources import hr
from feedviews.sources.snapshots import RunStore

QUARANTINE = "_quarantine"
HR_SNAPSHOT_SCHEMA = (
    "block string, file_name string, line_no bigint, received_at timestamp, line string, igg string, "
    + ", ".join(f"{f} string" for f in hr.HR_FIELDS)
    + ", tag string, reason string, part string"
)
DATED_BLOCKS = {"JOBSTATUS": "jobStatus", "CONTRACT": "homeHost", "DEGREE": "degreeCode"}
EXPECTED_BLOCKS = ["JOBSTATUS", "NATIONALITY", "CONTRACT", "JOB"]


def write_hr_snapshot(spark: SparkSession, tables_dir: str, store: RunStore) -> None:
    """Parse the extract once; write one table per block and the quarantine.

    A line yields a block row when accepted and a quarantine row when a check
    fails (a line with a bad tag is both); one partitioned write holds all.
    """
    tok = hr.tokenize(spark.read.parquet(feed_path(tables_dir, "hr_lines")))
    ok = tok["expected_tokens"].isNotNull() & (tok["n_tokens"] == tok["expected_tokens"])
    fields = hr.field_values()
    reason = hr.quarantine_reason()
    parts = F.filter(
        F.array(F.when(ok, F.col("block")), F.when(reason.isNotNull(), F.lit(QUARANTINE))),
        lambda p: p.isNotNull(),
    )
    rows = tok.select(
        F.when(ok, F.col("block")).alias("block"),
        "file_name", "line_no", "received_at", "line",
        F.when(ok, F.get("tokens", 1)).alias("igg"),
        *[F.when(ok, fields[f]).alias(f) for f in hr.HR_FIELDS],
        F.when(ok, F.get("tokens", F.col("n_tokens") - 1)).alias("tag"),
        reason.alias("reason"),
        F.explode(parts).alias("part"),
    )
    store.write(rows, "hr", "part", [*hr.HR_LAYOUTS, QUARANTINE])


def hr_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = open_run(spark)
    write_hr_snapshot(spark, tables_dir, store)
    return store.read_all("hr", "part", HR_SNAPSHOT_SCHEMA)


def accepted_rows(snapshot: DataFrame) -> DataFrame:
    return snapshot.filter(F.col("part") != QUARANTINE).select(*hr.HR_ROW_COLUMNS)


def init_blocks(snapshot: DataFrame) -> dict[str, DataFrame]:
    """Distinct INIT rows of each block with igg and the block's own fields."""
    distinct = hr.distinct_init_rows(accepted_rows(snapshot))
    return {
        b: distinct.filter(F.col("block") == b).select("igg", *fields)
        for b, fields in hr.HR_LAYOUTS.items()
    }


def assemble_entity(
    blocks: dict[str, DataFrame], needs: list[str], mapping: dict[str, str]
) -> DataFrame:
    """Root block (first of ``needs``) left-joined to the others on shared keys.

    Every block joins the root on the person key, plus any key field both carry
    (a degree and its level share the degree code).  Output: igg then the
    mapped columns, given as ``BLOCK.field`` or ``$..BLOCK.field``.
    """
    root = needs[0]
    acc = prefixed(blocks[root], root)
    for b in needs[1:]:
        shared = [k for k in hr.HR_KEYS.get(root, ()) if k in hr.HR_KEYS.get(b, ())]
        keys = ["igg", *shared]
        acc = left_join(
            acc, prefixed(blocks[b], b),
            [qualified(root, k) for k in keys], [qualified(b, k) for k in keys],
        )
    cols = [F.col(qualified(root, "igg")).alias("igg")]
    for out, path in mapping.items():
        block, fld = split_path(path)
        cols.append(F.col(qualified(block, fld)).alias(out))
    return acc.select(*cols)


# ---------------------------------------------------------------- jobs


def hr_lines_to_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted HR lines as block rows, read back from the per-block tables."""
    return accepted_rows(hr_snapshot(spark, tables_dir))


def quarantine_bad_hr_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HR lines failing a structural or value check, with the first reason."""
    snap = hr_snapshot(spark, tables_dir)
    return snap.filter(F.col("part") == QUARANTINE).select("file_name", "line_no", "line", "reason")


def hr_feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract file: lines, accepted rows, quarantined lines, rows per block."""
    tok = hr.tokenize(spark.read.parquet(feed_path(tables_dir, "hr_lines")))
    ok = F.col("expected_tokens").isNotNull() & (F.col("n_tokens") == F.col("expected_tokens"))
    per_block = tok.select(
        "file_name",
        F.when(ok, F.col("block")).alias("_block"),
        hr.quarantine_reason().isNotNull().cast("int").alias("_bad"),
    ).groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("_bad").alias("_bad")
    )
    return per_block.groupBy("file_name").agg(
        F.sum("_lines").cast("bigint").alias("lines"),
        F.sum(F.when(F.col("_block").isNotNull(), F.col("_lines")).otherwise(0)).cast("bigint").alias("accepted"),
        F.sum("_bad").cast("bigint").alias("quarantined"),
        F.map_from_entries(
            F.collect_list(F.when(F.col("_block").isNotNull(), F.struct("_block", F.col("_lines").cast("bigint"))))
        ).alias("per_block"),
    )


def hr_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct INIT rows of every block."""
    rows = hr.distinct_init_rows(accepted_rows(hr_snapshot(spark, tables_dir)))
    return rows.select("block", "igg", *hr.HR_FIELDS, "tag")


def hr_typed_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HR rows with the person key as a number and the date as a date."""
    rows = accepted_rows(hr_snapshot(spark, tables_dir))
    igg_number = F.when(F.col("igg").rlike("^[0-9]{1,18}$"), F.col("igg").try_cast("bigint"))
    date_value = hr.real_date(F.coalesce(*[F.col(f) for f in hr.DATE_FIELDS]))
    return rows.select(
        "block", "file_name", "line_no", "igg",
        igg_number.alias("igg_number"), date_value.alias("date_value"), "tag",
    )


def hr_history_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals per person and dated block, from INIT and HIST rows.

    Distinct dates per (block, igg) get their successor with a window over
    dates only, then tuples pick up their date's successor by an equi-join, so
    a person with many rows on one date adds no work to the window.
    """
    rows = accepted_rows(hr_snapshot(spark, tables_dir)).filter(
        F.col("block").isin(list(DATED_BLOCKS)) & F.col("tag").isin(list(hr.HR_TAGS))
    )
    value = None
    for b, f in DATED_BLOCKS.items():
        value = (F.when if value is None else value.when)(F.col("block") == b, F.col(f))
    tuples = rows.select(
        "block", "igg", value.alias("value"), hr.real_date(F.col("startDate")).alias("valid_from")
    ).filter(F.col("valid_from").isNotNull()).distinct()
    dates = tuples.select("block", "igg", "valid_from").distinct()
    nxt = dates.withColumn(
        "valid_to", F.lead("valid_from").over(Window.partitionBy("block", "igg").orderBy("valid_from"))
    )
    return tuples.join(nxt, ["block", "igg", "valid_from"]).select(
        "block", "igg", "value", "valid_from", "valid_to"
    )


def hr_person_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person and day: how many dated block values start then, and in which blocks.

    Built on the validity intervals, one row per (igg, day) on which a job
    status, contract or degree value starts; a partial aggregate, so a person
    with many rows does not weigh on one task.
    """
    intervals = hr_history_intervals(spark, tables_dir)
    return intervals.groupBy("igg", F.col("valid_from").alias("day")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.array_sort(F.collect_set("block")).alias("blocks"),
    )


def status_headcount(held: DataFrame) -> DataFrame:
    """Persons per job status after every day on which somebody gains or loses it.

    ``held (igg, value, valid_from, valid_to)`` are job statuses with their spans; a
    valid_to of NULL never comes.  A status that starts anew without a gap does not count
    as lost.  Days without a change have no row.
    """
    spans = held.withColumn("valid_to", F.coalesce("valid_to", F.lit(FOREVER).cast("date")))
    per_day = changes(spans, ["igg", "value"]).groupBy(F.col("value").alias("job_status"), "day").agg(
        F.count_if(F.col("change") > 0).alias("gained"), F.count_if(F.col("change") < 0).alias("lost")
    )
    until = Window.partitionBy("job_status").orderBy("day")
    return per_day.withColumn("headcount", F.sum(F.col("gained") - F.col("lost")).over(until))


def hr_status_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many persons hold each job status over time."""
    return status_headcount(hr_history_intervals(spark, tables_dir).filter(F.col("block") == "JOBSTATUS"))


def person_documents(rows: DataFrame) -> DataFrame:
    """One nested document per person that has an identification, from INIT rows of all blocks.

    Lists hold distinct rows in code-point order of their fields, and are empty where a
    person has none.  A branch is a list of its own, so branches do not multiply, and all
    are gathered in one shuffle by person.  Equal rows are dropped before it.
    """

    def listed(block: str, *fields: str) -> Column:
        row = F.struct(*fields) if len(fields) > 1 else F.col(fields[0])
        return F.sort_array(F.collect_set(F.when(F.col("block") == block, row)))

    persons = rows.groupBy("igg").agg(
        listed("IDENTIFICATION", "name", "birthDate").alias("identities"),
        listed("JOBSTATUS", "jobStatus", "startDate").alias("statuses"),
        listed("NATIONALITY", "country").alias("nationalities"),
        listed("CONTRACT", "homeHost", "startDate").alias("contracts"),
        listed("JOB", "homeHost", "jobTitle").alias("jobs"),
        listed("DEGREE", "degreeCode", "startDate").alias("degrees"),
        listed("DEGREELEVEL", "degreeCode", "level").alias("_levels"),
    )

    def with_levels(degree: Column) -> Column:
        own = F.filter("_levels", lambda level: level["degreeCode"] == degree["degreeCode"])
        levels = F.transform(own, lambda level: level["level"])
        return F.struct(degree["degreeCode"].alias("degreeCode"), degree["startDate"].alias("startDate"), levels.alias("levels"))

    return persons.filter(F.size("identities") > 0).withColumn("degrees", F.transform("degrees", with_levels)).drop("_levels")


def employee_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's complete current HR file as one nested document."""
    rows = accepted_rows(hr_snapshot(spark, tables_dir))
    return person_documents(rows.filter(F.col("tag") == "INIT"))


def hr_init_vs_hist_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads present under only one of INIT and HIST, per person and block."""
    rows = accepted_rows(hr_snapshot(spark, tables_dir)).filter(F.col("tag").isin(list(hr.HR_TAGS)))
    per_payload = rows.select(
        "block", "igg", hr.payload_text().alias("payload"), "tag"
    ).groupBy("block", "igg", "payload").agg(
        F.max((F.col("tag") == "INIT").cast("int")).alias("i"),
        F.max((F.col("tag") == "HIST").cast("int")).alias("h"),
    )
    both = per_payload.groupBy("block", "igg").agg(F.max("i").alias("bi"), F.max("h").alias("bh")).filter(
        (F.col("bi") == 1) & (F.col("bh") == 1)
    )
    side = F.when(F.col("i") == 1, "only_init").otherwise("only_hist")
    return (
        per_payload.filter(F.col("i") + F.col("h") == 1)
        .join(both.select("block", "igg"), ["block", "igg"], "left_semi")
        .select("block", "igg", side.alias("side"), "payload")
    )


def hr_incomplete_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons with an identification whose current record lacks a block."""
    rows = hr.distinct_init_rows(accepted_rows(hr_snapshot(spark, tables_dir)))
    flags = rows.groupBy("igg").agg(
        F.max((F.col("block") == "IDENTIFICATION").cast("int")).alias("_id"),
        *[F.max((F.col("block") == b).cast("int")).alias(b) for b in EXPECTED_BLOCKS],
    )
    missing = F.filter(
        F.array(*[F.when(F.col(b) == 0, F.lit(b)) for b in EXPECTED_BLOCKS]), lambda x: x.isNotNull()
    )
    return flags.filter(F.col("_id") == 1).select("igg", missing.alias("missing")).filter(F.size("missing") > 0)


def qualification_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degrees with their level, joined on person and degree code."""
    blocks = init_blocks(hr_snapshot(spark, tables_dir))
    return assemble_entity(
        blocks, ["DEGREE", "DEGREELEVEL"],
        {"qualification": "DEGREE.degreeCode", "obtainedOn": "DEGREE.startDate", "level": "DEGREELEVEL.level"},
    )


def employee_assembly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identification as root, job status joined on the person key."""
    blocks = init_blocks(hr_snapshot(spark, tables_dir))
    return assemble_entity(
        blocks, ["IDENTIFICATION", "JOBSTATUS"],
        {"fullName": "IDENTIFICATION.name", "status": "JOBSTATUS.jobStatus", "since": "JOBSTATUS.startDate"},
    )


def person_nationality_contract_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons with both branches, nationalities and contracts, multiplied."""
    blocks = init_blocks(hr_snapshot(spark, tables_dir))
    return assemble_entity(
        blocks, ["IDENTIFICATION", "NATIONALITY", "CONTRACT"],
        {"name": "IDENTIFICATION.name", "country": "NATIONALITY.country",
         "homeHost": "CONTRACT.homeHost", "startDate": "CONTRACT.startDate"},
    )


# ---------------------------------------------------------------- expected results in SQL
# DuckDB statements over the raw tables (registered under their own names) that
# state what the jobs above return; the tests compare each job with its SQL.

_HR_TOKENS = r"""
hr_tok AS (
  SELECT file_name, line_no, line, received_at, text, string_split(text, '_') AS tok
  FROM (SELECT *, regexp_replace(line, '\r$', '') AS text FROM hr_lines)
),
hr_checked AS (
  SELECT *, tok[1] AS blk, len(tok) AS n,
    CASE tok[1] WHEN 'IDENTIFICATION' THEN 5 WHEN 'JOBSTATUS' THEN 5 WHEN 'NATIONALITY' THEN 4
      WHEN 'CONTRACT' THEN 5 WHEN 'DEGREE' THEN 5 WHEN 'DEGREELEVEL' THEN 5 WHEN 'JOB' THEN 5 END AS expected
  FROM hr_tok
),
hr_rows AS (
  SELECT blk AS block, file_name, line_no, tok[2] AS igg,
    CASE WHEN blk = 'IDENTIFICATION' THEN tok[3] END AS name,
    CASE WHEN blk = 'IDENTIFICATION' THEN tok[4] END AS birthDate,
    CASE WHEN blk = 'JOBSTATUS' THEN tok[3] END AS jobStatus,
    CASE WHEN blk IN ('JOBSTATUS', 'CONTRACT', 'DEGREE') THEN tok[4] END AS startDate,
    CASE WHEN blk = 'NATIONALITY' THEN tok[3] END AS country,
    CASE WHEN blk IN ('CONTRACT', 'JOB') THEN tok[3] END AS homeHost,
    CASE WHEN blk IN ('DEGREE', 'DEGREELEVEL') THEN tok[3] END AS degreeCode,
    CASE WHEN blk = 'DEGREELEVEL' THEN tok[4] END AS level,
    CASE WHEN blk = 'JOB' THEN tok[4] END AS jobTitle,
    tok[n] AS tag
  FROM hr_checked WHERE n = expected
),
hr_init AS (
  SELECT DISTINCT block, igg, name, birthDate, jobStatus, startDate, country, homeHost,
    degreeCode, level, jobTitle, tag
  FROM hr_rows WHERE tag = 'INIT'
)"""


def _real_date_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches({col}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') "
        f"AND year(try_strptime({col}, '%d/%m/%Y')) >= 1 "
        f"THEN CAST(try_strptime({col}, '%d/%m/%Y') AS DATE) END"
    )


HR_LINES_TO_BLOCKS_SQL = f"WITH {_HR_TOKENS} SELECT * FROM hr_rows"

_HR_REASON = f"""CASE
      WHEN text = '' THEN 'empty'
      WHEN expected IS NULL THEN 'unknown_block'
      WHEN n <> expected THEN 'token_count'
      WHEN tok[n] NOT IN ('INIT', 'HIST') THEN 'bad_tag'
      WHEN NOT regexp_matches(tok[2], '^[1-9][0-9]*$') THEN 'bad_igg'
      WHEN blk IN ('IDENTIFICATION', 'JOBSTATUS', 'CONTRACT', 'DEGREE')
        AND {_real_date_sql('tok[4]')} IS NULL THEN 'bad_date'
    END"""

QUARANTINE_BAD_HR_LINES_SQL = f"""WITH {_HR_TOKENS},
reasons AS (SELECT file_name, line_no, line, {_HR_REASON} AS reason FROM hr_checked)
SELECT * FROM reasons WHERE reason IS NOT NULL"""

HR_CURRENT_STATE_SQL = f"WITH {_HR_TOKENS} SELECT * FROM hr_init"

HR_TYPED_BLOCKS_SQL = f"""WITH {_HR_TOKENS}
SELECT block, file_name, line_no, igg,
  CASE WHEN regexp_matches(igg, '^[0-9]{{1,18}}$') THEN CAST(igg AS BIGINT) END AS igg_number,
  {_real_date_sql('coalesce(birthDate, startDate)')} AS date_value,
  tag
FROM hr_rows"""

HR_HISTORY_INTERVALS_SQL = f"""WITH {_HR_TOKENS},
tuples AS (
  SELECT DISTINCT block, igg,
    CASE block WHEN 'JOBSTATUS' THEN jobStatus WHEN 'CONTRACT' THEN homeHost ELSE degreeCode END AS value,
    {_real_date_sql('startDate')} AS valid_from
  FROM hr_rows
  WHERE block IN ('JOBSTATUS', 'CONTRACT', 'DEGREE') AND tag IN ('INIT', 'HIST')
)
SELECT t.block, t.igg, t.value, t.valid_from,
  (SELECT min(u.valid_from) FROM tuples u
   WHERE u.block = t.block AND u.igg = t.igg AND u.valid_from > t.valid_from) AS valid_to
FROM tuples t WHERE t.valid_from IS NOT NULL"""

HR_INIT_VS_HIST_CHANGES_SQL = f"""WITH {_HR_TOKENS},
p AS (
  SELECT block, igg, tag,
    CASE block
      WHEN 'IDENTIFICATION' THEN name || '_' || birthDate
      WHEN 'JOBSTATUS' THEN jobStatus || '_' || startDate
      WHEN 'NATIONALITY' THEN country
      WHEN 'CONTRACT' THEN homeHost || '_' || startDate
      WHEN 'DEGREE' THEN degreeCode || '_' || startDate
      WHEN 'DEGREELEVEL' THEN degreeCode || '_' || level
      WHEN 'JOB' THEN homeHost || '_' || jobTitle
    END AS payload
  FROM hr_rows WHERE tag IN ('INIT', 'HIST')
),
both_tags AS (
  SELECT block, igg FROM p GROUP BY block, igg HAVING count(DISTINCT tag) = 2
),
flags AS (
  SELECT block, igg, payload, max(tag = 'INIT') AS i, max(tag = 'HIST') AS h
  FROM p GROUP BY block, igg, payload
)
SELECT f.block, f.igg, CASE WHEN f.i THEN 'only_init' ELSE 'only_hist' END AS side, f.payload
FROM flags f JOIN both_tags USING (block, igg)
WHERE f.i <> f.h"""

HR_INCOMPLETE_PERSONS_SQL = f"""WITH {_HR_TOKENS},
f AS (
  SELECT igg,
    max(block = 'IDENTIFICATION') AS has_id,
    max(block = 'JOBSTATUS') AS js, max(block = 'NATIONALITY') AS na,
    max(block = 'CONTRACT') AS co, max(block = 'JOB') AS jo
  FROM hr_init GROUP BY igg
)
SELECT igg, list_filter(
  [CASE WHEN NOT js THEN 'JOBSTATUS' END, CASE WHEN NOT na THEN 'NATIONALITY' END,
   CASE WHEN NOT co THEN 'CONTRACT' END, CASE WHEN NOT jo THEN 'JOB' END], lambda x: x IS NOT NULL) AS missing
FROM f WHERE has_id AND NOT (js AND na AND co AND jo)"""

QUALIFICATION_VIEW_SQL = f"""WITH {_HR_TOKENS}
SELECT d.igg, d.degreeCode AS qualification, d.startDate AS obtainedOn, l.level
FROM (SELECT * FROM hr_init WHERE block = 'DEGREE') d
LEFT JOIN (SELECT * FROM hr_init WHERE block = 'DEGREELEVEL') l
  ON d.igg = l.igg AND d.degreeCode = l.degreeCode"""

EMPLOYEE_ASSEMBLY_SQL = f"""WITH {_HR_TOKENS}
SELECT i.igg, i.name AS fullName, s.jobStatus AS status, s.startDate AS since
FROM (SELECT * FROM hr_init WHERE block = 'IDENTIFICATION') i
LEFT JOIN (SELECT * FROM hr_init WHERE block = 'JOBSTATUS') s ON i.igg = s.igg"""

PERSON_NATIONALITY_CONTRACT_TREE_SQL = f"""WITH {_HR_TOKENS}
SELECT i.igg, i.name, n.country, c.homeHost, c.startDate
FROM (SELECT * FROM hr_init WHERE block = 'IDENTIFICATION') i
LEFT JOIN (SELECT * FROM hr_init WHERE block = 'NATIONALITY') n ON i.igg = n.igg
LEFT JOIN (SELECT * FROM hr_init WHERE block = 'CONTRACT') c ON i.igg = c.igg"""

HR_FEED_RECONCILIATION_SQL = f"""WITH {_HR_TOKENS},
per_line AS (
  SELECT file_name, CASE WHEN n = expected THEN blk END AS block, ({_HR_REASON}) IS NOT NULL AS bad
  FROM hr_checked
),
per_block AS (
  SELECT file_name, block, count(*) AS c FROM per_line WHERE block IS NOT NULL GROUP BY file_name, block
)
SELECT l.file_name, count(*) AS lines, count(l.block) AS accepted, sum(CAST(l.bad AS BIGINT)) AS quarantined,
  coalesce((SELECT map_from_entries(list({{'key': pb.block, 'value': pb.c}})) FROM per_block pb
   WHERE pb.file_name = l.file_name), MAP {{}}) AS per_block
FROM per_line l GROUP BY l.file_name"""

HR_STATUS_HEADCOUNT_SQL = f"""WITH held AS (
  SELECT igg, value, valid_from, valid_to FROM ({HR_HISTORY_INTERVALS_SQL}) WHERE block = 'JOBSTATUS'
),
days AS (SELECT value, valid_from AS day FROM held UNION SELECT value, valid_to FROM held WHERE valid_to IS NOT NULL),
counts AS (
  SELECT value AS job_status, day,
    (SELECT count(DISTINCT igg) FROM held h WHERE h.value = d.value AND valid_from <= day AND (valid_to IS NULL OR valid_to > day)) AS headcount,
    (SELECT count(DISTINCT igg) FROM held h WHERE h.value = d.value AND valid_from = day
       AND NOT EXISTS (FROM held b WHERE b.igg = h.igg AND b.value = h.value AND b.valid_to = day)) AS gained,
    (SELECT count(DISTINCT igg) FROM held h WHERE h.value = d.value AND valid_to = day
       AND NOT EXISTS (FROM held b WHERE b.igg = h.igg AND b.value = h.value AND b.valid_from = day)) AS lost
  FROM days d
)
SELECT job_status, day, gained, lost, headcount FROM counts WHERE gained + lost > 0"""

EMPLOYEE_DOCUMENTS_SQL = f"""WITH {_HR_TOKENS},
persons AS (SELECT DISTINCT igg FROM hr_init WHERE block = 'IDENTIFICATION'),
lists AS (
  SELECT igg,
    list(DISTINCT {{'name': name, 'birthDate': birthDate}}) FILTER (block = 'IDENTIFICATION') AS identities,
    list(DISTINCT {{'jobStatus': jobStatus, 'startDate': startDate}}) FILTER (block = 'JOBSTATUS') AS statuses,
    list(DISTINCT country) FILTER (block = 'NATIONALITY') AS nationalities,
    list(DISTINCT {{'homeHost': homeHost, 'startDate': startDate}}) FILTER (block = 'CONTRACT') AS contracts,
    list(DISTINCT {{'homeHost': homeHost, 'jobTitle': jobTitle}}) FILTER (block = 'JOB') AS jobs
  FROM hr_init GROUP BY igg
),
degrees AS (
  SELECT d.igg, list({{'degreeCode': d.degreeCode, 'startDate': d.startDate, 'levels': coalesce((
      SELECT list_sort(list(DISTINCT l.level)) FROM hr_init l
      WHERE l.block = 'DEGREELEVEL' AND l.igg = d.igg AND l.degreeCode = d.degreeCode), [])}}) AS degrees
  FROM hr_init d WHERE d.block = 'DEGREE' GROUP BY d.igg
)
SELECT igg, identities.list_sort() AS identities, coalesce(statuses.list_sort(), []) AS statuses,
  coalesce(nationalities.list_sort(), []) AS nationalities, coalesce(contracts.list_sort(), []) AS contracts,
  coalesce(jobs.list_sort(), []) AS jobs, coalesce(degrees.list_sort(), []) AS degrees
FROM persons JOIN lists USING (igg) LEFT JOIN degrees USING (igg)"""

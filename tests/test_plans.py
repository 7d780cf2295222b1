"""Physical plans: JVM-only operators, pruned scans, partition filters."""

import contextlib
import io

from feedviews.plans import hr_views, learning, scores


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_draft_from_snapshot_reads_only_needed_columns(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    store = learning.open_run(spark)
    learning.write_block_snapshots(spark, d, store)
    plan = plan_text(learning.learning_draft(learning.read_block_snapshots(store)))
    assert "EvalPython" not in plan
    assert "PartitionFilters: [isnotnull(block" in plan
    for line in plan.splitlines():
        if line.startswith("ReadSchema:"):
            assert "updatedAt" not in line and "received_at" not in line, line


def test_feed_parse_uses_python_only_for_rewritten_numbers(spark, data_dir):
    plan = plan_text(learning.feed_to_raw_view(spark, f"{data_dir}/sf0.01"))
    tree = plan.split("\n\n")[0]
    assert tree.count("ArrowEvalPython") == 1
    assert "RLIKE" in plan.upper()


def test_map_merges_aggregate_partially_without_python(spark, data_dir):
    plan = plan_text(scores.score_map_totals(spark, f"{data_dir}/sf0.01"))
    assert "EvalPython" not in plan
    assert plan.count("HashAggregate") + plan.count("ObjectHashAggregate") + plan.count("SortAggregate") >= 4


def test_hr_views_stay_on_the_jvm(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    for job in (hr_views.hr_history_intervals, hr_views.person_nationality_contract_tree, hr_views.hr_typed_blocks):
        assert "EvalPython" not in plan_text(job(spark, d))

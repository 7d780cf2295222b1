"""Jobs against DuckDB statements of their expected results, over the sf0.01 tables."""

import pytest

from feedviews.plans import catalog_views, feed_reports, hr_views, scores
from tests import oracle

PAIRS = [
    (catalog_views.read_draft_catalog, catalog_views.READ_DRAFT_CATALOG_SQL),
    (catalog_views.assignment_view, catalog_views.ASSIGNMENT_VIEW_SQL),
    (feed_reports.feed_reconciliation, feed_reports.FEED_RECONCILIATION_SQL),
    (feed_reports.unrouted_records, feed_reports.UNROUTED_RECORDS_SQL),
    (feed_reports.oversized_envelopes, feed_reports.OVERSIZED_ENVELOPES_SQL),
    (feed_reports.redelivered_envelopes, feed_reports.REDELIVERED_ENVELOPES_SQL),
    (feed_reports.childless_trainings, feed_reports.CHILDLESS_TRAININGS_SQL),
    (feed_reports.orphan_children, feed_reports.ORPHAN_CHILDREN_SQL),
    (feed_reports.draft_fanout_stats, feed_reports.DRAFT_FANOUT_STATS_SQL),
    (feed_reports.hot_join_keys, feed_reports.HOT_JOIN_KEYS_SQL),
    (feed_reports.late_arrivals, feed_reports.LATE_ARRIVALS_SQL),
    (hr_views.hr_lines_to_blocks, hr_views.HR_LINES_TO_BLOCKS_SQL),
    (hr_views.quarantine_bad_hr_lines, hr_views.QUARANTINE_BAD_HR_LINES_SQL),
    (hr_views.hr_feed_reconciliation, hr_views.HR_FEED_RECONCILIATION_SQL),
    (hr_views.hr_current_state, hr_views.HR_CURRENT_STATE_SQL),
    (hr_views.hr_typed_blocks, hr_views.HR_TYPED_BLOCKS_SQL),
    (hr_views.hr_history_intervals, hr_views.HR_HISTORY_INTERVALS_SQL),
    (hr_views.hr_init_vs_hist_changes, hr_views.HR_INIT_VS_HIST_CHANGES_SQL),
    (hr_views.hr_incomplete_persons, hr_views.HR_INCOMPLETE_PERSONS_SQL),
    (hr_views.qualification_view, hr_views.QUALIFICATION_VIEW_SQL),
    (hr_views.employee_assembly, hr_views.EMPLOYEE_ASSEMBLY_SQL),
    (hr_views.person_nationality_contract_tree, hr_views.PERSON_NATIONALITY_CONTRACT_TREE_SQL),
    (hr_views.hr_status_headcount, hr_views.HR_STATUS_HEADCOUNT_SQL),
    (hr_views.employee_documents, hr_views.EMPLOYEE_DOCUMENTS_SQL),
    (scores.score_map_totals, scores.SCORE_MAP_TOTALS_SQL),
    (scores.score_map_latest, scores.SCORE_MAP_LATEST_SQL),
    (scores.score_map_ordered_fold, scores.SCORE_MAP_ORDERED_FOLD_SQL),
    (scores.score_map_global_totals, scores.SCORE_MAP_GLOBAL_TOTALS_SQL),
    (scores.score_totals_normalized, scores.SCORE_TOTALS_NORMALIZED_SQL),
]


@pytest.fixture(scope="module")
def con(data_dir):
    return oracle.duck(f"{data_dir}/sf0.01")


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_duckdb_sql(spark, data_dir, con, job, sql):
    df = job(spark, f"{data_dir}/sf0.01")
    expected = oracle.duck_rows(con, sql, df.columns)
    actual = oracle.spark_rows(df)
    assert actual == expected, oracle.diff(expected, actual)


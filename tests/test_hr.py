"""HR extract parsing and checks on made-up lines."""

import datetime as dt

from feedviews.plans import hr_views

# Made-up HR extract lines, one per odd case.
LINES = [
    "IDENTIFICATION_101_ANNA-LEE_01/02/1980_INIT",
    "JOBSTATUS_101_ACTIVE_13/03/2003_INIT",
    "JOB_101_ORIGIN_TRAINER_INIT",
    "DEGREE_101_DG1_16/05/2007_INIT",
    "DEGREELEVEL_101_DG1_L2_INIT",
    "CONTRACT_101_ORIGIN_25/12/1994_HIST\r",
    "IDENTIFICATION_102_ANNA_LEE_01/02/1980_INIT",
    "NATIONALITY_102_INIT",
    "identification_103_X_01/01/1990_INIT",
    "DEGREES_103_DG1_01/01/2000_INIT",
    "JOBSTATUS_0104_ACTIVE_01/01/2000_INIT",
    "CONTRACT_105_ORIGIN_01/13/2000_INIT",
    "NATIONALITY_106_FR_OTHER",
    "",
]


def test_person_timeline_sums_intervals(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    intervals = hr_views.hr_history_intervals(spark, d).collect()
    expected = {}
    for r in intervals:
        key = (r["igg"], r["valid_from"])
        n, blocks = expected.get(key, (0, set()))
        expected[key] = (n + 1, blocks | {r["block"]})
    got = {(r["igg"], r["day"]): (r["changes"], set(r["blocks"]))
           for r in hr_views.hr_person_timeline(spark, d).collect()}
    assert got == expected

"""Reading envelope lines: exact values, odd lines, repeated keys, positions."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F
from feedviews.functions.exact_json import RISKY_NUMBER
from feedviews.sources.envelopes import explode_records, parse_envelopes

T0 = dt.datetime(2026, 1, 1)

# Made-up feed lines for the test, covering the odd shapes a feed can carry.
LINES = [
    '{"source": "price", "autre": "v2", "value": [{"endPoint": "price", "priceObjectId": "p1", "priceAmount": 12.50}, null, {"endPoint": "price", "priceObjectId": "p2", "priceAmount": "N/A"}]}',
    '{"source": "session", "value": [{"endPoint": "session", "sessionObjectId": "s1", "num": 1000, "error": true, "meta": {"a": [1, 2]}}]}',
    '{"source": "bulk", "value": [{"endPoint": "training", "endPoint": "price", "trainingObjectId": "t1", "learningName": "Café 大"}]}',
    '{"source": "training", "value": []}',
    '{"source": "training", "value": null}',
    '{"source": "training"}',
    '{"value": [{"endPoint": "training", "trainingObjectId": "t2"}]}',
    '{"source": "price", "value": [{"endPoint": "price", "priceAmount": 1e3}',
    "",
    "   ",
    '[{"endPoint": "training"}]',
    ' \t{"source": "price", "value": [{"endPoint": "price", "priceAmount": 3344}]}\r',
]


def _lines(spark, lines=LINES):
    rows = [("f.json", i + 1, T0, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, received_at timestamp, line string")


def test_envelope_flags(spark):
    got = {r["line_no"]: r["is_envelope"] for r in parse_envelopes(_lines(spark)).collect()}
    assert got == {1: True, 2: True, 3: True, 4: True, 5: True, 6: True, 7: True, 8: False,
                   9: False, 10: False, 11: False, 12: True}


def test_records_keep_exact_text_and_positions(spark):
    recs = {
        (r["line_no"], r["record_index"]): (r["source"], r["record"])
        for r in explode_records(parse_envelopes(_lines(spark))).collect()
    }
    assert set(recs) == {(1, 0), (1, 2), (2, 0), (3, 0), (7, 0), (12, 0)}
    assert recs[(1, 0)][1]["priceAmount"] == "12.50"
    assert recs[(1, 2)][1]["priceAmount"] == "N/A"
    s = recs[(2, 0)][1]
    assert (s["num"], s["error"]) == ("1000", "true")
    assert s["meta"].replace(" ", "") == '{"a":[1,2]}'
    t = recs[(3, 0)][1]
    assert t["endPoint"] == "training"
    assert t["learningName"] == "Café 大"
    assert recs[(7, 0)][0] is None
    assert recs[(12, 0)][1]["priceAmount"] == "3344"


def test_jvm_and_exact_parsers_agree_on_safe_lines(spark):
    safe = [l for l in LINES if l.strip()]
    df = _lines(spark, safe)
    risky = df.filter(F.col("line").rlike(RISKY_NUMBER)).count()
    assert 0 < risky < len(safe)
    safe_lines = df.filter(~F.col("line").rlike(RISKY_NUMBER))
    jvm = parse_envelopes(safe_lines, exact=F.lit(False))
    exact = parse_envelopes(safe_lines, exact=F.lit(True))

    def norm(parsed):
        out = {}
        for r in explode_records(parsed).collect():
            rec = {k: (v.replace(" ", "") if v else v) for k, v in r["record"].items()}
            out[(r["line_no"], r["record_index"])] = (r["source"], rec)
        flags = {r["line_no"]: r["is_envelope"] for r in parsed.collect()}
        return out, flags

    assert norm(jvm) == norm(exact)


def test_risky_number_pattern():
    import re

    pat = re.compile(RISKY_NUMBER)
    for text in ['{"a": 12.50}', '{"a": 1e3}', '{"a":1.0}', '{"a": 12345678.5}', '{"a": -0}', '{"a": 0.001}']:
        assert pat.search(text), text
    for text in ['{"a": 12.5}', '{"a": 3344}', '{"a": "12.50"}', '{"a": 2835.59}', '{"a": [1.0]}']:
        assert not pat.search(text), text


def test_default_parse_equals_all_exact_parse_on_tables(spark, data_dir):
    import json
    import os

    def norm(v):
        if v is not None and v[:1] in "[{":
            try:
                return json.dumps(json.loads(v), sort_keys=True)
            except ValueError:
                return v
        return v

    for name in ("sf0.01", "odd"):
        path = os.path.join(data_dir, name, "envelope_lines.parquet")
        if not os.path.exists(path):
            continue
        lines = spark.read.parquet(path)

        def records(parsed):
            return {
                (r["file_name"], r["line_no"], r["record_index"]): (r["source"], {k: norm(v) for k, v in r["record"].items()})
                for r in explode_records(parsed).collect()
            }

        assert records(parse_envelopes(lines)) == records(parse_envelopes(lines, exact=F.lit(True)))

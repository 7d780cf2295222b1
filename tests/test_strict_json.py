"""Only a text that is one JSON object counts as an envelope or a record."""

from feedviews.sources.envelopes import explode_records, parse_envelopes
from feedviews.sources.flat import parse_flat_lines, quarantine_reason

# Made up for the test: deliberately broken JSON around one good record.
RECORD = '{"endPoint":"training_price","priceObjectId":"p"}'
ENVELOPE = '{"source":"s","value":[' + RECORD + "]}"


def _joined(good):
    """Texts that close the list they might be put in."""
    return [good + '],"x":[' + good, good + '],"v":[' + good, good + "]}", good + ',{}],"v":[{},' + good]


def _broken(good):
    return [good + " trailing", good + good, good + "," + good, good + ',"x":1', good.replace('"', "'"), good[:-1] + ',"n":NaN}', good[:-1], *_joined(good), "", "[" + good + "]", "1, 2", "null", "7"]


def _lines(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "line_no int, line string")


def test_envelopes(spark):
    texts = [ENVELOPE, f"\t {ENVELOPE} \r", '{"source":"s","value":"text"}', "{}", *_broken(ENVELOPE), None]
    parsed = parse_envelopes(_lines(spark, texts))
    assert [r.line_no for r in parsed.filter("is_envelope").orderBy("line_no").collect()] == [0, 1, 2, 3]
    assert [r.record["priceObjectId"] for r in explode_records(parsed).collect()] == ["p", "p"]


def test_flat_records(spark):
    number = RECORD[:-1] + ',"priceAmount":12.50}'
    texts = [RECORD, f" {RECORD}\t", number, *_broken(RECORD), number + " x"]
    parsed = parse_flat_lines(_lines(spark, texts))
    assert [r.line_no for r in parsed.filter("is_object").orderBy("line_no").collect()] == [0, 1, 2]
    reasons = [r.reason for r in parsed.withColumn("reason", quarantine_reason(parsed)).orderBy("line_no").collect()]
    assert reasons == [None] * 3 + ["malformed"] * 11 + ["empty", "not_object", "malformed", "not_object", "not_object", "malformed"]

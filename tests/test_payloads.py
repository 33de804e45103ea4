import json

from pyspark.sql.functions import col, when
from candlewake.sources.payloads import validate_payloads, decode_candles
from tests.builders import day, payloads, collect_sorted_rows

GOOD = {
    "s": "ok",
    "t": [1704067200, 1704153600],
    "o": [1, None],
    "h": [2, 3],
    "l": [1, 2],
    "c": [2, 3],
    "v": [5, 0.5],
}


def make_payload(**overrides):
    return json.dumps(GOOD | overrides)


# Synthetic responses, many deliberately malformed: (payload, expected rejection reason, expected bar count).
CASES = [
    (make_payload(), None, 2),
    (
        " \n"
        + json.dumps(dict(reversed(GOOD.items())) | {"note": {"t": "x"}}, indent=1)
        + "\r\n",
        None,
        2,
    ),
    (make_payload(c=[2, None]), None, 1),
    (make_payload(t=[None, 1748736000000]), None, 1),
    (make_payload(t=[None, 1e30]), "impossible_time", 0),
    (make_payload(t=[1, -1e13]), "impossible_time", 0),
    (make_payload(C=["other case"]), None, 2),
    ('{"s": "stale", ' + make_payload()[1:], None, 2),
    (make_payload(s="OK"), None, 0),
    (make_payload(s="error", c="broken"), None, 0),
    (make_payload(s=["ok"]), None, 0),
    (make_payload(t=[], c="broken"), None, 0),
    (make_payload(t=None), None, 0),
    ('{"s": "no_data"}', None, 0),
    ("{}", None, 0),
    (None, "not_json", 0),
    ("", "not_json", 0),
    ("null", "not_json", 0),
    ('"ok"', "not_json", 0),
    (f"[{make_payload()}]", "not_json", 0),
    (make_payload()[:-1], "not_json", 0),
    (make_payload() + " trailing", "not_json", 0),
    (make_payload() + "," + make_payload(), "not_json", 0),
    (make_payload() + "]}", "not_json", 0),
    (make_payload().replace('"', "'"), "not_json", 0),
    (make_payload(c=[2, float("nan")]), "not_json", 0),
    ("<html>busy</html>", "not_json", 0),
    (make_payload(v=None), "missing_array", 0),
    (make_payload(c="[2, 3]"), "missing_array", 0),
    (make_payload(t=5), "missing_array", 0),
    (make_payload(v={}, c=[2]), "missing_array", 0),
    (make_payload(c=[2]), "ragged_arrays", 0),
    (make_payload(c=["x"]), "ragged_arrays", 0),
    (make_payload(c=[2, "3"]), "bad_value", 0),
    (make_payload(c=[2, "NaN"]), "bad_value", 0),
    (make_payload(c=[2, ""]), "bad_value", 0),
    (make_payload(h=[True, 3]), "bad_value", 0),
    (make_payload(l=[[1], {}]), "bad_value", 0),
]


def test_payloads_are_validated_independently(spark):
    validated_df = validate_payloads(
        payloads(spark, [("A", text) for text, _, _ in CASES], first_id=0)
    )
    bar_counts = dict(
        collect_sorted_rows(decode_candles(validated_df).groupBy("payload_id").count())
    )
    results = collect_sorted_rows(validated_df, "payload_id", "payload", "reason")
    assert [
        (text, reason, bar_counts.get(payload_id, 0))
        for payload_id, text, reason in results
    ] == CASES


def test_non_200_status_is_an_error_regardless_of_body(spark):
    payloads_df = payloads(spark, [("A", make_payload()), ("A", make_payload())])
    validated_df = validate_payloads(
        payloads_df.withColumn("http_status", when(col("payload_id") == 1, 502))
    )
    assert (
        collect_sorted_rows(validated_df, "reason", "candles")
        == [("http_error", None)] * 2
    )


def test_decode_preserves_original_positions_and_null_opens(spark):
    decoded_df = decode_candles(
        validate_payloads(payloads(spark, [("A", make_payload(c=[None, 3]))]))
    )
    assert collect_sorted_rows(decoded_df, "pos", "ts", "o", "h", "l", "c", "v") == [
        (1, day(2), None, 3.0, 2.0, 3.0, 0.5)
    ]

"""Tests for decoding event JSON. The malformed payloads are synthetic."""

import json
import math
from datetime import timedelta

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallymill.functions.json_values import is_single_json_value
from tallymill.operators import decoding
from tallymill.schemas import EVENT_LOG, SUBMISSIONS
from tests.support import at, make_dataframe, collect_sorted_rows

ARRIVAL_TIME = at("2024-01-01T12:00")
EVENT = {
    "event_id": "e1",
    "tenant_id": "t1",
    "type": "api",
    "quantity": 2.5,
    "timestamp": "2024-01-01T10:00:00Z",
}


def body(**overrides):
    return json.dumps({**EVENT, **overrides})


def with_members(members):
    return f"{body()[:-1]}, {members}}}"


def decode(spark, bodies, **options):
    rows = [(seq, ARRIVAL_TIME, text) for seq, text in enumerate(bodies)]
    return decoding.decode_submissions(
        make_dataframe(spark, SUBMISSIONS, rows), **options
    )


def decode_column_by_body(spark, bodies, column, **options):
    rows = collect_sorted_rows(decode(spark, bodies, **options), "seq", column)
    return {text: value for text, (_, value) in zip(bodies, rows, strict=True)}


def test_assigns_rejection_reasons(spark):
    valid = [
        body(),
        body(unknown={"type": 5, "list": [1e300]}),
        body(type=" ", quantity=-3, resource_id=None, metadata=None),
        body(_malformed="a field of that name"),
        f" \n\t{body()} trailing text",
        with_members('"other": {"k": 1, "k": 2}'),
        with_members(f'"deep": {"[" * 990}{"]" * 990}, "long": 0.{"1" * 2000}'),
        body().upper(),
        body(metadata={"k" * 49_000: "v"}),
        body(metadata={"note": 'long \\ "text" ' * 20_000}),
    ]
    incomplete = [body(type=None), body(tenant_id=""), "{}", "null", " null,"]
    invalid = [
        None,
        "",
        " \n",
        "text",
        "5",
        '"text"',
        "[]",
        f"[{body()}]",
        body()[:-1],
        "﻿{}",
    ]
    invalid += [
        body().replace('"', "'"),
        body()[:-1] + ",}",
        with_members('"other": NaN'),
    ]
    invalid += [
        body(quantity=value) for value in ["5", "NaN", "", True, [], math.nan, 10**400]
    ]
    invalid += [
        body(event_id=1),
        body(type=True),
        body(resource_id={}),
        body(timestamp=1706500000),
    ]
    invalid += [
        body(metadata=value) for value in [{"k": 69}, {"quantity": 1}, ["k"], "{}", ""]
    ]
    invalid += [
        with_members(m) for m in ['"quantity": 1e999', '"typ\\u0065": 5', '"a": "\t"']
    ]
    invalid += [body(metadata={key: 1}) for key in ['a"quantity', "metadata", "a:"]]
    invalid += [with_members(m) for m in ['"type" :5', '"type"\n:\n5', '"type":  true']]
    invalid += [body(metadata={"k" * 50_001: "v"})]
    invalid += [with_members(f'"deep": {"[" * 1001}{"]" * 1001}')]
    duplicate_members = [
        '"event_id": 7, "event_id": "again"',
        '"quantity": "5", "quantity": 5',
        '"Quantity": 1e999, "quantity": 5',
        '"TIMESTAMP": "now", "timestamp": "2024-01-01T10:00:00Z"',
        '"metadata": "none", "metadata": {}',
        '"metadata": 5, "metadata": {"k": "v"}',
        '"metadata": {"k": true, "k": null}',
        '"type": {"k": 1, "k": 2}, "type": "api"',
    ]
    invalid += map(with_members, duplicate_members)

    expected = dict.fromkeys(valid) | dict.fromkeys(incomplete, "missing_field")
    expected |= dict.fromkeys(invalid, "invalid_body")
    assert decode_column_by_body(spark, list(expected), "reason") == expected


def test_field_names_are_case_insensitive_and_duplicates_are_merged(spark):
    cases = {
        '"TYPE": "a", "Type": null': ("a", None, {}),
        '"typ\\u0045": "b", "re\u017fource_id": "r", "resource_\u0130d": "x"': (
            "b",
            "r",
            {},
        ),
        '"type": ""': (None, None, {}),
        '"metadata":{"a":"1","A":"2"},"Metadata":{"a":null}': (
            "api",
            None,
            {"a": "", "A": "2"},
        ),
        '"metadata":{"a":"1"},"metadata":null,"metadata":{"b":"2"}': (
            "api",
            None,
            {"b": "2"},
        ),
        '"metadata": {"Type": "~x"}': ("api", None, {"Type": "~x"}),
    }
    decoded_df = decode(spark, map(with_members, cases)).orderBy("seq")
    assert decoded_df.select("event_type", "resource_id", "metadata").collect() == list(
        cases.values()
    )


def test_timestamp_parsing(spark):
    cases = {
        None: ARRIVAL_TIME,
        "0001-01-01T00:00:00Z": ARRIVAL_TIME,
        "0001-01-01T05:30:00+05:30": ARRIVAL_TIME,
        "2024-01-01T01:00:00+02:00": at("2023-12-31T23:00"),
        "2024-01-01T00:00:00-23:59": at("2024-01-01T23:59"),
        "2024-02-29T10:00:00.123456999Z": at("2024-02-29T10:00:00.123456"),
        "1969-12-31T23:59:59.5Z": at("1969-12-31T23:59:59.5"),
    }
    invalid = [
        "",
        "2024-01-01",
        "2024-01-01T10:00:00",
        "2024-01-01 10:00:00Z",
        "2024-01-01T10:00Z",
    ]
    invalid += [
        "2023-02-29T10:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T10:00:00Z\n",
    ]
    cases |= dict.fromkeys(invalid)
    expected = {body(timestamp=text): event_time for text, event_time in cases.items()}
    assert decode_column_by_body(spark, list(expected), "occurred_at") == expected


def test_reports_all_rule_violations(spark):
    future_timestamp = "2024-01-01T12:05:00.000001Z"
    expected = {
        body(timestamp="2024-01-01T12:05:00Z"): [],
        body(timestamp=future_timestamp, type=""): ["missing_type", "future_timestamp"],
        "null": ["missing_event_id", "missing_tenant_id", "missing_type"],
        "{": ["invalid_body"],
    }
    max_clock_lead = timedelta(minutes=5)
    violations = decoding.list_rule_violations(max_clock_lead)
    assert (
        decode_column_by_body(
            spark, list(expected), violations, max_clock_lead=max_clock_lead
        )
        == expected
    )


def test_log_records_must_be_committed_and_have_a_timestamp(spark):
    values = [
        body(),
        body(timestamp=None),
        None,
        body(type=""),
        body(quantity=1e19),
        body(),
    ]
    rows = [
        {"seq": n, "committed": n != 5, "record_value": v} for n, v in enumerate(values)
    ]
    decoded_df = decoding.decode_log(
        make_dataframe(spark, EVENT_LOG, rows), for_metering=True
    )
    reasons = [
        None,
        "missing_timestamp",
        "invalid_body",
        "missing_field",
        "absurd_quantity",
    ]
    assert collect_sorted_rows(decoded_df, "seq", "reason") == list(enumerate(reasons))


def test_is_single_json_value(spark):
    valid = ["{}", " 5 ", '"text"', "null", '{"a": 1, "a": 2}', "[1e999]"]
    invalid = [
        "",
        " ",
        "{} {}",
        "1, 2",
        "1] x",
        '1,"x"]',
        "[1,]",
        "NaN",
        "{'a': 1}",
        '"open',
        "01",
    ]
    df = make_dataframe(spark, "text string", [(text,) for text in valid + invalid])
    actual = dict(collect_sorted_rows(df, "text", is_single_json_value(col("text"))))
    assert actual == {text: text in valid for text in valid + invalid}


def reference_decode(text):
    """Return (decoded, event_id, quantity, metadata) using Python's standard JSON parser."""
    invalid_result = (False, None, None, None)
    event_id = None
    quantity = 0.0
    metadata = {}
    for key, value in json.loads(text, object_pairs_hook=list):
        match key.lower(), value:
            case "metadata", None:
                metadata = {}
            case ("other", _) | (_, None):
                pass
            case "event_id", str():
                event_id = value or None
            case "quantity", int() | float() if not isinstance(value, bool):
                quantity = float(value)
            case "metadata", list() if all(isinstance(v, str | None) for _, v in value):
                metadata |= {k: v or "" for k, v in value}
            case _:
                return invalid_result
    return True, event_id, quantity, metadata


def json_objects(values):
    keys = st.sampled_from(
        ["event_id", "Event_ID", "quantity", "metadata", "METADATA", "other"]
    )
    members = st.lists(
        st.tuples(keys, st.sampled_from([":", " : "]), values), max_size=4
    )
    return members.map(
        lambda entries: "{" + ",".join(f'"{k}"{sep}{v}' for k, sep, v in entries) + "}"
    )


JSON_SCALARS = st.one_of(
    st.text(max_size=5),
    st.none(),
    st.booleans(),
    st.integers(),
    st.floats(-1e300, 1e300),
).map(json.dumps)


# Skip shrinking: it runs a Spark job per attempt, and the assertion already shows the failing body.
@settings(max_examples=12, deadline=None, derandomize=True, phases=[Phase.generate])
@given(
    st.lists(
        json_objects(JSON_SCALARS | json_objects(JSON_SCALARS)),
        min_size=60,
        max_size=60,
    )
)
def test_decoding_matches_reference_json_parser(spark, bodies):
    columns = ["decoded", "event_id", "quantity", "metadata"]
    decoded_df = decode(spark, bodies).orderBy("seq").select(*columns)
    decoded_by_body = dict(zip(bodies, map(tuple, decoded_df.collect()), strict=True))
    assert decoded_by_body == {text: reference_decode(text) for text in bodies}

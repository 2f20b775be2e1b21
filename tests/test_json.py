"""Tests for serialising JSON message bodies and parsing JSON Lines input."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from queuecast.functions.bodies import from_json_body, row_to_json_body
from queuecast.jobs.records import publish_json_lines, publish_purchase_events
from queuecast.operators.dead_letters import publish_spooled
from queuecast.sources.json_lines import parse_messages
from queuecast.sources.tables import read_table
from tests.support import get_executed_plan, collect_row_counts, read_table_rows

# Synthetic input lines, most of them intentionally invalid.
BAD_LINES = {
    "malformed": [
        "",
        " ",
        "null",
        "7",
        '"text"',
        "{",
        '{"value":"a"',
        "{'value':'a'}",
        '{"value":"a",}',
        '[{"value":"a"}]',
        '{"value":"a"}{"value":"b"}',
        '{"value":"a"} x',
        '{"value":"raw\ttab"}',
        '{"value":"\\x"}',
        '{value:"a"}',
        '{"value":"a","n":NaN}',
        '{"value":"a","n":01}',
        '{"value":"a"/**/}',
        '\x0c{"value":"a"}',
        '\N{ZERO WIDTH NO-BREAK SPACE}{"value":"a"}',
        "[" * 200_000,
    ],
    "bad_value": [
        "{}",
        '{"VALUE":"a"}',
        '{"value":null}',
        '{"value":1,"group_id":1}',
        '{"value":"a","value":{}}',
    ],
    "bad_group": [
        '{"value":"a","group_id":7,"msg_attributes":7}',
        '{"value":"a","group_id":false}',
    ],
    "bad_attributes": [
        f'{{"value":"a","msg_attributes":{attributes}}}'
        for attributes in (
            "[]",
            '""',
            "0",
            "false",
            '[{"k":"v"}]',
            '{"k":null}',
            '{"k":true}',
            '{"k":1.0}',
            '{"k":1e2}',
            '{"k":{}}',
        )
    ],
}
GOOD_LINES = {
    ' \t{"value": ""}\r': ("", None, {}),
    '{"value":1,"value":"last","Group_Id":1,"extra":[1.5]}': ("last", None, {}),
    '{"value":"a","group_id":null,"msg_attributes":null}': ("a", None, {}),
    '{"value":"\\u00e9\\ud83d\\ude9a","group_id":""}': ("é🚚", "", {}),
    '{"value":"\\ud83d"}': ("\N{REPLACEMENT CHARACTER}", None, {}),
    '{"value":"a","msg_attributes":{"k":1.5,"k":-48,"z":-0,"n":'
    + "9" * 5000
    + "}}": ("a", None, {"k": "-48", "z": "0", "n": "9" * 5000}),
}


def test_parses_verdict_and_message_for_each_line(spark):
    expected = {
        line: (verdict, None, None, None)
        for verdict, lines in BAD_LINES.items()
        for line in lines
    }
    expected |= {line: ("published", *message) for line, message in GOOD_LINES.items()}
    parsed_df = parse_messages(
        spark.createDataFrame([(line,) for line in expected], "line string"), "line"
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == expected


def test_nesting_depth_does_not_affect_validation(spark):
    def build_nested_json(key, inner_value, closing_count=12_000):
        return (
            f'{{"value": "]", "{key}": '
            + '[{"a":' * 12_000
            + inner_value
            + "}]" * closing_count
            + "}"
        )

    expected = {
        build_nested_json("other", '"}"'): "published",
        build_nested_json("other", "1,"): "malformed",
        build_nested_json("other", "1", closing_count=11_999): "malformed",
        build_nested_json("msg_attributes", "1"): "bad_attributes",
    }
    parsed_df = parse_messages(
        spark.createDataFrame([(line,) for line in expected], "line string"), "line"
    )
    assert dict(parsed_df.select("line", "verdict").collect()) == expected


def test_jvm_parsing_of_simple_lines_matches_python_reference(spark):
    lines = [
        r'{"value":"a\n\u00e9\/\"","group_id":null}',
        r'{"value":"a","msg_attributes":{"k":"1","\u006b":"2"}}',
        '{"value":"a","group_id":"g","msg_attributes":{"k":"v"},"value":"b","group_id":null,"msg_attributes":null}',
        '{ "group_id" : "g" }',
        '{"value":"' + "x\\n" * 100_000 + '"}',
    ]
    parsed_df = parse_messages(
        spark.createDataFrame([(line,) for line in lines], "line string"), "line"
    )
    assert get_executed_plan(parsed_df).count("from_json") == 1
    for row in parsed_df.collect():
        attributes_str = (
            row.msg_attributes
            if row.msg_attributes is None
            else ";".join(map("=".join, row.msg_attributes.items()))
        )
        assert (
            row.verdict,
            row.value,
            row.group_id,
            attributes_str,
        ) == get_expected_outcome(row.line)


def test_invalid_lines_are_quarantined_unchanged(spark, queue, tmp_path):
    lines_df = spark.createDataFrame(
        [(1, '{"value":"a"}'), (2, ' {"value": 1} ')], "line_id int, line string"
    )
    publish_spooled(lines_df, "line", queue.options(), str(tmp_path))
    assert collect_row_counts(spark.read.parquet(str(tmp_path))) == {
        (2, ' {"value": 1} ', "bad_value"): 1
    }
    assert collect_row_counts(queue.messages().select("body", "group_id")) == {
        ("a", None): 1
    }


def get_expected_outcome(line):
    try:
        record = json.loads(line)
    except ValueError:
        record = None
    if type(record) is not dict:
        return "malformed", None, None, None
    attributes = (
        {} if record.get("msg_attributes") is None else record["msg_attributes"]
    )
    if type(record.get("value")) is not str:
        return "bad_value", None, None, None
    if type(record.get("group_id")) not in (str, type(None)):
        return "bad_group", None, None, None
    if type(attributes) is not dict or {
        type(value) for value in attributes.values()
    } - {str, int}:
        return "bad_attributes", None, None, None
    return (
        "published",
        record["value"],
        record.get("group_id"),
        ";".join(f"{k}={attributes[k]}" for k in sorted(attributes)),
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
def test_publish_json_lines_matches_python_reference(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    expected = Counter(
        (row["line_id"], *get_expected_outcome(row["line_text"]))
        for row in read_table_rows(input_dir, "spool_lines")
    )
    assert collect_row_counts(publish_json_lines(spark, input_dir)) == expected


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
def test_purchase_events_round_trip(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    keys = ("event_id", "user_id", "props")
    received_rows = publish_purchase_events(spark, input_dir).collect()
    purchases = (
        row
        for row in read_table_rows(input_dir, "events")
        if row["event_type"] == "purchase"
    )
    assert Counter(row[1:] for row in received_rows) == Counter(
        tuple(row[key] for key in keys) for row in purchases
    )
    assert all(
        json.loads(row.body) == dict(zip(keys, row[1:])) for row in received_rows
    )


def test_typed_rows_round_trip_through_json(spark, awkward_dir):
    changes_df = read_table(spark, awkward_dir, "record_changes")
    round_trip_df = changes_df.select(
        from_json_body(row_to_json_body(changes_df), changes_df.schema).alias("row")
    ).select("row.*")
    assert round_trip_df.toArrow().to_pylist() == read_table_rows(
        awkward_dir, "record_changes"
    )


def test_serialises_each_data_type_to_expected_json(spark):
    df = spark.sql(
        """SELECT array(named_struct('d', -0.50BD, 'n', NULL)) AS nested, TIMESTAMP_NTZ '2025-03-09 02:30:00' AS wall,
                  TIMESTAMP '2025-03-01 08:05:00.5+02:00' AS instant, DATE '2025-03-01' AS day, X'FFFF' AS bytes"""
    )
    assert json.loads(df.select(row_to_json_body(df)).first()[0]) == {
        "nested": [{"d": "-0.50", "n": None}],
        "wall": "2025-03-09T02:30:00.000000Z",
        "instant": "2025-03-01T06:05:00.500000Z",
        "day": "2025-03-01",
        "bytes": "//8=",
    }


def test_malformed_body_raises_instead_of_returning_nulls(spark):
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        spark.range(1).select(from_json_body(F.lit("{"), "a int")).collect()

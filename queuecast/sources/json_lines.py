"""Parse JSON Lines strictly against the message schema.

Spark's built-in JSON readers are too permissive for validating messages: they coerce numbers and objects
to strings and ignore text after the first value. They are used only as a fast path for lines that a regex
identifies as simple messages. All other lines fall back to Python's strict parser in an Arrow UDF.
"""

from __future__ import annotations

import json
import re
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from queuecast.sink.messages import ATTRIBUTES, BODY, GROUP, to_string_list

PUBLISHED = "published"

_PARSED_STRUCT = pa.struct(
    {
        "verdict": pa.string(),
        BODY: pa.string(),
        GROUP: pa.string(),
        ATTRIBUTES: pa.map_(pa.string(), pa.string()),
    }
)
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")
_BRACKET_OR_OTHER = re.compile(r'"(?:[^"\\]|\\.)*"|[^][{}"]+|.', re.DOTALL)

# Fast-path lines contain only message keys, strings and nulls, with no escapes that could encode a surrogate.
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u(?![dD])[0-9a-fA-F]{4})*+"'
_PAIR = f"{_STRING} *: *{_STRING} *"
_MEMBER = (
    f'(?:"{BODY}" *: *{_STRING}|"{GROUP}" *: *(?:{_STRING}|null)'
    rf'|"{ATTRIBUTES}" *: *(?:null|\{{ *(?:{_PAIR}(?:, *{_PAIR})*+)?\}})) *'
)
_SIMPLE_LINE_PATTERN = rf"\A *\{{ *{_MEMBER}(?:, *{_MEMBER})*+\}} *\z"
_MESSAGE_SCHEMA = f"{BODY} string, {GROUP} string, {ATTRIBUTES} map<string,string>"


def parse_messages(lines: DataFrame, column: str) -> DataFrame:
    """Add ``verdict`` and the message columns to ``lines``. Message columns are null for invalid lines.

    ``verdict`` is the first matching status:

    * ``malformed``: the line is not exactly one valid JSON object;
    * ``bad_value``: ``value`` is missing or not a string;
    * ``bad_group``: ``group_id`` is non-null and not a string;
    * ``bad_attributes``: ``msg_attributes`` is non-null and not an object of strings and integers;
    * ``published``: the line is valid.

    Keys are case-sensitive, unknown keys are ignored, and duplicate keys use the last value. Nesting depth is unlimited.
    """
    parse_udf = F.arrow_udf(_parse_lines, from_arrow_type(_PARSED_STRUCT))
    spark_parsed = F.col("_plain")
    attributes = F.coalesce(
        spark_parsed[ATTRIBUTES], F.create_map().cast("map<string,string>")
    )
    use_fast_path = spark_parsed[BODY].isNotNull() & (
        F.size(F.array_distinct(F.map_keys(attributes))) == F.size(attributes)
    )
    fields = {
        "verdict": F.lit(PUBLISHED),
        BODY: spark_parsed[BODY],
        GROUP: spark_parsed[GROUP],
        ATTRIBUTES: attributes,
    }
    fast_path_result = F.struct(*(field.alias(name) for name, field in fields.items()))
    return (
        lines.withColumn(
            "_plain",
            F.from_json(
                F.when(F.col(column).rlike(_SIMPLE_LINE_PATTERN), F.col(column)),
                _MESSAGE_SCHEMA,
            ),
        )
        .withColumn("_doubtful", parse_udf(F.when(~use_fast_path, F.col(column))))
        .select(
            *lines.columns,
            F.when(use_fast_path, fast_path_result)
            .otherwise(F.col("_doubtful"))
            .alias("_parsed"),
        )
        .select(*lines.columns, "_parsed.*")
    )


class _RawInteger:
    """A JSON integer of arbitrary length, stored as a string."""

    def __init__(self, digits: str):
        self.text = "0" if digits == "-0" else digits


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(parse_int=_RawInteger, parse_constant=_reject_constant)


def _parse_lines(lines: pa.Array) -> pa.Array:
    """Parse a batch of lines. Nulls yield ``malformed``, which is ignored for lines handled by the fast path."""
    non_null_mask = lines.is_valid().to_numpy(zero_copy_only=False)
    parsed = pa.array(
        [
            {"verdict": "malformed"},
            *map(_parse_line, to_string_list(lines.drop_null())),
        ],
        _PARSED_STRUCT,
    )
    return parsed.take(non_null_mask.cumsum() * non_null_mask)


def _decode(line: str) -> Any:
    try:
        return _DECODER.decode(line)
    except RecursionError:
        return _DECODER.decode(_collapse_deep_nesting(line))


def _collapse_deep_nesting(line: str) -> str:
    """Validate containers nested deeper than the attributes, innermost first, and replace each with an empty array."""
    stack: list[list[str]] = [[]]
    for token in _BRACKET_OR_OTHER.findall(line):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            value = "".join(stack.pop())
            if len(stack) > 2:
                _DECODER.decode(value)
                value = "[]"
            stack[-1].append(value)
    if len(stack) > 1:
        raise ValueError("A bracket is not closed")
    return "".join(stack[0])


def _parse_line(line: str) -> dict[str, Any]:
    try:
        record = _decode(line)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return {"verdict": "malformed"}
    body, group_id, attributes = (
        record.get(BODY),
        record.get(GROUP),
        record.get(ATTRIBUTES),
    )
    attributes = {} if attributes is None else attributes
    if not isinstance(body, str):
        return {"verdict": "bad_value"}
    if group_id is not None and not isinstance(group_id, str):
        return {"verdict": "bad_group"}
    if not isinstance(attributes, dict) or not all(
        isinstance(v, (str, _RawInteger)) for v in attributes.values()
    ):
        return {"verdict": "bad_attributes"}
    attributes = {_text(name): _text(value) for name, value in attributes.items()}
    return {
        "verdict": PUBLISHED,
        BODY: _text(body),
        GROUP: group_id and _text(group_id),
        ATTRIBUTES: attributes,
    }


def _text(value: str | _RawInteger) -> str:
    """Return a UTF-8 encodable string, replacing lone surrogates (which JSON escapes can produce) with U+FFFD."""
    if isinstance(value, _RawInteger):
        return value.text
    return (
        value
        if value.isascii()
        else _LONE_SURROGATE.sub("\N{REPLACEMENT CHARACTER}", value)
    )

"""Tests for converting rows to FIFO and standard queue messages in a single write."""

import pyarrow as pa

from queuecast.sink.messages import MessageColumns

ROWS = pa.record_batch(
    {
        "value": ["a", "b", "c", None],
        "group": ["g", None, "g", None],
        "dedup": ["d", None, None, None],
    }
)


def test_dedup_id_is_required_only_for_grouped_messages():
    fifo, standard, missing_dedup, null_body = MessageColumns(
        optional_group="group", dedup_id="dedup"
    ).entries(ROWS)
    assert (fifo["MessageGroupId"], fifo["MessageDeduplicationId"]) == ("g", "d")
    assert standard.keys() == {"Id", "MessageBody"}
    assert (missing_dedup.part, null_body.part) == ("dedup", "value")


def test_dedup_id_is_always_required_without_optional_group():
    assert MessageColumns(dedup_id="dedup").entries(ROWS)[1].part == "dedup"


def test_null_body_is_rejected_when_also_used_as_dedup_id():
    assert (
        MessageColumns(optional_group="group", dedup_id="value").entries(ROWS)[3].part
        == "value"
    )

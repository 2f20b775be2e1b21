"""Unit tests for sending a single partition, without Spark."""

import sys
import threading
import time
import uuid
from itertools import pairwise
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from queuecast import QueueOptions
from queuecast.rehearsal.connector import FakeClientError
from queuecast.sink.connector import Caller
from queuecast.sink.errors import (
    LookupFailed,
    MessagesRejected,
    NoReply,
    NullInMessage,
    RequestRefused,
)
from queuecast.sink.format import send_partition
from queuecast.sink.messages import MessageColumns, entry_bytes, random_ids
from tests.support import ScriptedService

COLUMNS_WITH_METADATA = MessageColumns(attributes="msg_attributes", group="group_id")
THROTTLED = ("Throttled", "slow down")


@pytest.fixture(scope="module", autouse=True)
def arrow_is_loaded():
    """Warm up Arrow so its lazy pandas import does not count against the first Hypothesis example's deadline."""
    send(ScriptedService(), batch_of(["x"]))


def batch_of(bodies, attributes=None, **others):
    columns = {"value": pa.array(bodies, pa.string())} | {
        name: pa.array(values) for name, values in others.items()
    }
    if attributes is not None:
        columns["msg_attributes"] = pa.array(
            attributes, pa.map_(pa.string(), pa.string())
        )
    return pa.record_batch(columns)


def send(service, *batches, columns=MessageColumns(), **options):
    return send_partition(batches, service.options(**options), columns, Caller())


@given(
    st.lists(st.lists(st.text(max_size=3), max_size=12), max_size=6), st.integers(1, 9)
)
def test_requests_are_independent_of_arrow_batch_boundaries(batches, batch_size):
    service = ScriptedService()
    send(service, *map(batch_of, batches), batch_size=batch_size)
    bodies = sum(batches, [])
    assert service.bodies == [
        bodies[start : start + batch_size]
        for start in range(0, len(bodies), batch_size)
    ]


@given(
    st.lists(
        st.tuples(
            st.text(max_size=6),
            st.dictionaries(st.text(max_size=2), st.text(max_size=2), max_size=2),
        )
    )
)
def test_requests_are_filled_up_to_count_and_byte_limits(rows):
    service = ScriptedService()
    batch = batch_of([body for body, _ in rows], [attributes for _, attributes in rows])
    send(
        service,
        batch,
        columns=MessageColumns(attributes="msg_attributes"),
        batch_size=4,
        max_request_bytes=30,
    )
    sizes = [[entry_bytes(entry) for entry in request] for request in service.requests]
    expected = [
        len((body + "".join(k + "String" + v for k, v in attributes.items())).encode())
        for body, attributes in rows
    ]
    assert sum(sizes, []) == expected
    assert all(
        len(request) == 1 or (len(request) <= 4 and sum(request) <= 30)
        for request in sizes
    )
    assert all(
        len(request) == 4 or sum(request) + next_request[0] > 30
        for request, next_request in pairwise(sizes)
    )


def test_empty_partition_looks_up_queue_and_sends_nothing():
    service = ScriptedService()
    send(service)
    assert (service.lookups, service.requests, service.closed) == (
        [{"QueueName": "q"}],
        [],
        True,
    )


def test_connection_options_are_passed_to_client_and_queue_lookup():
    service = ScriptedService()
    send(
        service,
        region="us-east-2",
        endpoint="http://queue.invalid",
        owner_account="1234567890",
    )
    assert service.connections == [("us-east-2", "http://queue.invalid")]
    assert service.lookups == [
        {"QueueName": "q", "QueueOwnerAWSAccountId": "1234567890"}
    ]


def test_missing_queue_fails_before_sending():
    service = ScriptedService()
    with pytest.raises(LookupFailed, match="no such queue"):
        send(service, batch_of(["a"]), queue_name="missing")
    assert service.requests == []


def test_entries_match_sdk_request_format():
    service = ScriptedService()
    batch = batch_of(
        ["skipped", "a", ""],
        [{"x": "0"}, {"k": "v", "": ""}, {}],
        group_id=["s", "g", ""],
    )
    send(service, batch[1:], columns=COLUMNS_WITH_METADATA)
    first, second = (
        {key: value for key, value in entry.items() if key != "Id"}
        for entry in service.requests[0]
    )
    attributes = {
        "k": {"DataType": "String", "StringValue": "v"},
        "": {"DataType": "String", "StringValue": ""},
    }
    assert first == {
        "MessageBody": "a",
        "MessageAttributes": attributes,
        "MessageGroupId": "g",
    }
    assert second == {"MessageBody": "", "MessageGroupId": ""}


def test_entry_ids_are_distinct_version_4_uuids():
    ids = random_ids(1000)
    assert len(set(ids)) == 1000 and random_ids(0) == []
    assert all(
        str(uuid.UUID(entry_id)) == entry_id and uuid.UUID(entry_id).version == 4
        for entry_id in ids
    )


@pytest.mark.parametrize(
    ("body", "attributes", "group", "part"),
    [
        (None, None, None, "msg_attributes"),
        (None, {"k": None}, None, "value"),
        ("x", {"j": "v", "k": None}, None, "attribute_value"),
        ("x", {}, None, "group_id"),
    ],
)
def test_null_field_fails_at_its_row_and_discards_buffered_entries(
    body, attributes, group, part
):
    service = ScriptedService()
    batch = batch_of(
        ["a", "b", "c", body, "e"],
        [{}, {"k": "v"}, {}, attributes, {}],
        group_id=[*"ggg", group, "g"],
    )
    with pytest.raises(NullInMessage, match=f"its {part} is null"):
        send(service, batch, columns=COLUMNS_WITH_METADATA, batch_size=2)
    assert service.bodies == [["a", "b"]] and service.closed


def test_rejection_stops_sender_and_lists_distinct_reasons_in_order():
    service = ScriptedService(
        {
            "a": ("Long", "too long"),
            "b": ("Bad", "bad attribute"),
            "d": ("Long", "too long"),
        }
    )
    with pytest.raises(MessagesRejected, match=r"\[too long; bad attribute\]$"):
        send(service, batch_of(list("abcdef")), batch_size=4)
    assert service.bodies == [list("abcd")]


def test_refused_request_is_not_split_or_retried():
    service = ScriptedService(
        {}, FakeClientError("BatchRequestTooLong", "too many bytes")
    )
    with pytest.raises(RequestRefused, match="too many bytes") as exc_info:
        send(service, batch_of(list("abcdef")), batch_size=2, throttle_retries=3)
    assert service.bodies == [["a", "b"], ["c", "d"]] and exc_info.value.sender_fault


@pytest.mark.parametrize(
    ("error", "raised"), [(ConnectionResetError(), NoReply), (KeyError(), KeyError)]
)
def test_transport_error_raises_no_reply_and_other_errors_propagate(error, raised):
    with pytest.raises(raised):
        send(ScriptedService(error), batch_of(["a"]))


def test_only_throttled_entries_are_retried():
    service = ScriptedService(
        {"b": THROTTLED, "c": THROTTLED},
        FakeClientError("RequestThrottled", ""),
        {"c": THROTTLED},
    )
    [sender] = send(service, batch_of(list("abc")), throttle_retries=3)
    assert service.bodies == [["a", "b", "c"], ["b", "c"], ["b", "c"], ["c"]]
    assert sender.progress.delivered == 3


def test_fails_when_throttle_retries_are_exhausted():
    service = ScriptedService(*[{"a": THROTTLED}] * 3)
    with pytest.raises(MessagesRejected, match="slow down"):
        send(service, batch_of(["a"]), throttle_retries=2)
    assert len(service.requests) == 3


def test_rate_limited_task_waits_before_every_request():
    start_time = time.monotonic()
    send(
        ScriptedService(),
        batch_of(["x"] * 30),
        batch_size=10,
        task_messages_per_second=100,
    )
    assert time.monotonic() - start_time >= 0.3


class ConcurrencyTrackingService(ScriptedService):
    """Fake service that blocks until four requests are in flight and records peak concurrency."""

    def __init__(self):
        super().__init__()
        self.crowd = threading.Barrier(4, timeout=10)
        self.waiting = set()
        self.most_waiting = 0

    def send_message_batch(self, QueueUrl, Entries):
        self.waiting.add(Entries[0]["Id"])
        self.most_waiting = max(self.most_waiting, len(self.waiting))
        self.crowd.wait()
        self.waiting.remove(Entries[0]["Id"])
        return super().send_message_batch(QueueUrl, Entries)


def test_concurrent_requests_preserve_batching_and_respect_in_flight_limit():
    service = ConcurrencyTrackingService()
    bodies = [f"{n:02}" for n in range(35)]
    [sender] = send(service, batch_of(bodies), batch_size=3, requests_in_flight=4)
    assert sorted(service.bodies) == [
        bodies[start : start + 3] for start in range(0, 35, 3)
    ]
    assert (
        service.most_waiting,
        sender.progress.requests,
        sender.progress.delivered,
    ) == (4, 12, 35)


@pytest.mark.parametrize("bad_row", [0, 99])
def test_rejection_in_any_concurrent_request_fails_task(bad_row):
    service = ScriptedService(*[{str(bad_row): ("Long", "too long")}] * 100)
    with pytest.raises(MessagesRejected, match="too long"):
        send(
            service,
            batch_of(list(map(str, range(100)))),
            batch_size=1,
            requests_in_flight=4,
        )
    assert len(service.requests) <= bad_row + 4 and service.closed


def test_concurrent_requests_share_task_rate_limit():
    start_time = time.monotonic()
    send(
        ScriptedService(),
        batch_of(["x"] * 30),
        batch_size=10,
        task_messages_per_second=100,
        requests_in_flight=3,
    )
    assert time.monotonic() - start_time >= 0.3


def test_rows_with_queue_name_column_are_batched_per_queue():
    service = ScriptedService()
    batch = batch_of(
        list("abcde"),
        to=list("pqpqp"),
        group=[None, "g", None, "g", None],
        dedup=list("12345"),
    )
    send(
        service,
        batch,
        columns=MessageColumns(
            queue_name="to", optional_group="group", dedup_id="dedup"
        ),
        batch_size=2,
    )
    assert service.lookups == [{"QueueName": "p"}, {"QueueName": "q"}]
    assert service.bodies == [["a", "c"], ["b", "d"], ["e"]]
    assert [
        (r[0].get("MessageGroupId"), r[0]["MessageDeduplicationId"])
        for r in service.requests[:2]
    ] == [(None, "1"), ("g", "2")]


@pytest.mark.parametrize("endpoint", [None, "http://queue.invalid"])
def test_sqs_connector_uses_default_credentials_and_calls_only_lookup_and_send_apis(
    endpoint,
):
    sdk = mock.Mock()
    client = sdk.Session.return_value.client.return_value
    client.get_queue_url.return_value = {"QueueUrl": "url"}
    client.send_message_batch.return_value = {"Successful": [{}]}
    with mock.patch.dict(
        sys.modules, {"boto3": sdk, "botocore": sdk, "botocore.config": sdk}
    ):
        send_partition(
            [batch_of(["a"])],
            QueueOptions("q", "us-east-2", endpoint),
            MessageColumns(),
            Caller(),
        )
    sdk.Session.assert_called_once_with(profile_name=None)
    sdk.Config.assert_called_once_with(max_pool_connections=1024)
    sdk.Session.return_value.client.assert_called_once_with(
        "sqs",
        region_name="us-east-2",
        endpoint_url=endpoint,
        config=sdk.Config.return_value,
    )
    assert [call[0] for call in client.method_calls] == [
        "get_queue_url",
        "send_message_batch",
        "close",
    ]
    assert client.send_message_batch.call_args.kwargs["QueueUrl"] == "url"


def test_sqs_connector_reports_missing_boto3():
    with mock.patch.dict(sys.modules, boto3=None), pytest.raises(
        RuntimeError, match="needs boto3"
    ):
        send_partition([], QueueOptions("q"), MessageColumns(), Caller())

"""Small edge-case tables with nulls, duplicates, ties, boundary sizes and a skewed key that holds a third of the rows.

All content is synthetic test data, including the malformed text.
"""

import random
import uuid
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()
TIME = pa.timestamp("us")
SCHEMAS = {
    "outbox": {
        "msg_id": LONG,
        "shard_id": LONG,
        "queue_name": TEXT,
        "value": TEXT,
        "msg_attributes": pa.map_(TEXT, TEXT),
        "group_id": TEXT,
        "created_at": TIME,
        "resend_of": LONG,
        "producer": TEXT,
    },
    "send_log": {
        "entry_id": TEXT,
        "msg_id": LONG,
        "queue_name": TEXT,
        "task_id": LONG,
        "attempt": INT,
        "request_no": INT,
        "pos": INT,
        "body_bytes": INT,
        "sent_at": TIME,
        "duration_ms": pa.float64(),
        "accepted": pa.bool_(),
        "error_code": TEXT,
        "sender_fault": pa.bool_(),
    },
    "text_files": {
        "file_id": LONG,
        "file_path": TEXT,
        "landed_at": TIME,
        "modified_at": TIME,
        "file_text": TEXT,
    },
    "spool_lines": {"line_id": LONG, "spool_name": TEXT, "line_text": TEXT},
    "record_changes": {
        "record_id": LONG,
        "revision": INT,
        "change_kind": TEXT,
        "changed_at": TIME,
        "tier": TEXT,
        "balance": pa.decimal128(18, 2),
        "due_on": pa.date32(),
        "tag_list": pa.list_(TEXT),
        "place": pa.struct({"town": TEXT, "district": INT}),
        "token": pa.binary(),
    },
    "queues": {
        "queue_id": LONG,
        "queue_name": TEXT,
        "region_name": TEXT,
        "owner_account": TEXT,
        "max_bytes": INT,
    },
    "routes": {
        "route_id": LONG,
        "queue_name": TEXT,
        "region_name": TEXT,
        "owner_account": TEXT,
        "endpoint": TEXT,
        "service": TEXT,
        "batch_size": TEXT,
        "save_mode": TEXT,
    },
    "events": {
        "event_id": LONG,
        "ts": TIME,
        "user_id": LONG,
        "event_type": TEXT,
        "value": pa.float64(),
        "props": TEXT,
    },
    "orders": {"o_orderkey": LONG, "o_custkey": LONG},
    "lineitem": {"l_orderkey": LONG, "l_partkey": LONG, "l_linenumber": INT},
    "documents": {"doc_id": LONG, "text": TEXT},
    "conversations": {"conv_id": LONG, "turn": LONG, "text": TEXT},
}

# US daylight saving time starts on this day: clocks skip from 02:00 to 03:00.
START = datetime(2025, 3, 9, 1, 30)
OWN, OTHER = "000000000001", "000000000002"
QUEUE_NAMES = (
    ["a.fifo"] * 6 + ["b"] * 3 + ["c.fifo", "A.fifo", "b ", "unknown", "", None]
)
EDGE_CASE_BODIES = [
    None,
    "",
    " ",
    "two\nlines",
    "tab\there",
    "bell\x07",
    "nul\x00",
    "é" * 512,
    "é" * 512 + "x",
    "x" * 1024,
    "x" * 1025,
    "x" * 1023 + "🚚" + "é" * 700,
    '{"payload":"00","bytes":1}',
]
HUGE_BODIES = ["y" * 100_000, "y" * 162_144, "z" * 262_144, "ü" * 131_072 + "!"]
EDGE_CASE_ATTRIBUTES = [
    None,
    {"k": None},
    {"": ""},
    {"key": "k", "value": "v"},
    {"k": "v", "K": "V", "é": "=;"},
    {"\U00010000": "1", "\uffff": "2"},
    {f"k{n}": "v" for n in range(10)},
    {f"k{n}": "v" for n in range(11)},
]


def write(folder, keep=tuple(SCHEMAS)):
    """Write all tables to ``folder`` as Parquet; tables not in ``keep`` are written empty."""
    rng = random.Random(7)
    outbox = _outbox(rng)
    tables = {
        "outbox": outbox,
        "send_log": _make_send_log(rng, outbox),
        "text_files": _make_text_files(),
        "spool_lines": [
            (n, "spool", line)
            for n, line in enumerate(['{"value":"a"}', "", "{", '{"value":1}'] * 2)
        ],
        "record_changes": _make_record_changes(rng),
        "queues": _make_queues(),
        "routes": _make_routes(),
        **_make_shared_tables(rng),
    }
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables[name]] if name in keep else []
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)), folder / f"{name}.parquet"
        )
    return str(folder)


def _with_duplicates(rng, rows, many):
    return rows + rng.sample(rows, len(rows) // 10) + [rows[5]] * many


def _outbox(rng):
    rows = []
    for index in range(420):
        msg_id = 3 * index - 30
        shard = 1 if rng.random() < 0.36 else rng.randrange(2, 14)
        is_clean = shard in (1, 2, 3) and index < 330
        body = rng.choice(["beat", "beat", f"body {index}"])
        if not is_clean and rng.random() < 0.3:
            body = rng.choice(EDGE_CASE_BODIES if rng.random() < 0.7 else HUGE_BODIES)
        attributes = (
            rng.choice(EDGE_CASE_ATTRIBUTES)
            if not is_clean and rng.random() < 0.15
            else rng.choice([{}, {"k": "v"}])
        )
        group = rng.choice(
            ["hub"] * 6
            + ["Hub", "hub ", "", f"g{index % 9}", "g1" if is_clean else None]
        )
        created_at = START + timedelta(
            seconds=rng.choice([0, 300, rng.randrange(7200), 60 * rng.randrange(120)])
        )
        resend_of = rng.choice(
            [None, None, -30, -30, msg_id, msg_id + 3, msg_id - 1, msg_id - 3]
        )
        resend_of = msg_id - 3 if 100 < index < 140 else resend_of
        rows.append(
            (
                msg_id,
                shard,
                rng.choice(QUEUE_NAMES),
                body,
                attributes,
                group,
                created_at,
                resend_of,
                "test",
            )
        )
    rows.append((9001, 99, "b", None, {}, "g", START, None, "test"))
    rows += [
        (
            9100 + n,
            98,
            "b",
            HUGE_BODIES[n % 2],
            {},
            "g",
            START + timedelta(days=1),
            None,
            "test",
        )
        for n in range(7)
    ]
    return _with_duplicates(rng, rows, many=25)


def _make_send_log(rng, outbox):
    rows = []
    for _ in range(700):
        msg_id, _, queue_name, *_, created_at, _, _ = rng.choice(
            outbox[:8] if rng.random() < 0.3 else outbox
        )
        accepted = rng.choice([True] * 5 + [False, False, None])
        delay = timedelta(
            seconds=rng.choice(
                [-5, 60, 3600, 3601, rng.randrange(-4 * 86400, 4 * 86400)]
            )
        )
        body_bytes = rng.randrange(2000)
        rows.append(
            (
                str(uuid.UUID(int=rng.getrandbits(128))),
                rng.choice([msg_id] * 12 + [None, 777_777]),
                queue_name if queue_name is not None and rng.random() < 0.95 else "b",
                rng.choice([10] * 5 + list(range(1, 12))),
                rng.randrange(3),
                rng.randrange(12),
                rng.randrange(10),
                body_bytes,
                created_at + delay,
                rng.choice(
                    [20 + body_bytes / 100 + rng.random()] * 20
                    + [None, float("nan"), float("inf")]
                ),
                accepted,
                (
                    None
                    if accepted
                    else rng.choice(["Throttled", "BodyTooLong", "Unknown", None])
                ),
                None if accepted else rng.choice([True, True, False, None]),
            )
        )
    rows += [
        (f"poison-{n}", 777, "b", 50, n, 0, 0, 5, START, None, False, None, True)
        for n in range(2)
    ]
    return _with_duplicates(rng, rows, many=40)


def _make_text_files():
    bom = "\ufeff"
    texts = [
        "",
        bom,
        bom + "\n",
        bom + bom + "a",
        "\n",
        "\r",
        "\r\n",
        "\n\r",
        "\r\r\n\n",
        "a",
        "a\n",
        "a\n",
        "a\nb\nc",
        "a\r\nb\rc\n\nd\n" + bom + "e",
        " padded \n\u2028\x85\x0b\x0c\n",
        "x" * 1024 + "\n" + "x" * 1025 + "\n\n" + "é" * 512,
        "x" * 1025,
        "x" * 1023 + "\n\n\n",
        "".join(f"line {n} ü\n" for n in range(400)),
    ]
    paths = [
        "a b/c d.txt",
        "_hidden.txt",
        ".dot/x.txt",
        "packed.gz",
        "50%+[x]*.txt",
        "ü:~.txt",
        "n" * 300,
    ]
    paths += [f"drop/{n}.txt" for n in range(len(texts))]
    landed_at = [START + timedelta(days=n % 7 - 3) for n in range(len(texts))]
    return [
        (n, paths[n], landed_at[n], landed_at[n] - timedelta(days=30), text)
        for n, text in enumerate(texts)
    ]


def _make_record_changes(rng):
    revisions_by_id = {
        1: [*range(1, 70), 71, 72],
        2: [2, 3],
        3: [-1, 0, 1, 2],
        4: [0],
        5: [1, 2**31 - 1],
        -6: [1],
    }
    revisions_by_id |= {
        record_id: rng.sample(range(1, 7), rng.randrange(1, 7))
        for record_id in range(10, 45)
    }
    rows = [
        (
            record_id,
            revision,
            rng.choice(["upsert", "upsert", "delete", "DELETE"]),
            START
            + timedelta(
                minutes=rng.choice([45, rng.randrange(-6000, 3000)]),
                microseconds=rng.choice([0, 7]),
            ),
            rng.choice([None, "", "gold", "Gold", 'quo"te\\\n']),
            rng.choice(
                [
                    None,
                    Decimal("0.00"),
                    Decimal("-0.50"),
                    Decimal("9999999999999999.99"),
                ]
            ),
            rng.choice([None, date(2025, 3, 9), date(1999, 12, 31)]),
            rng.choice([None, [], ["a", None]]),
            rng.choice(
                [None, {"town": None, "district": None}, {"town": "🚚", "district": 3}]
            ),
            rng.choice([None, b"", b"\x00", bytes(range(200))]),
        )
        for record_id, revisions in revisions_by_id.items()
        for revision in revisions
    ]
    return _with_duplicates(rng, rows, many=10)


def _make_queues():
    return [
        (1, "a.fifo", "us-east-1", OWN, 262_144),
        (2, "b", "us-east-1", OWN, 1024),
        (3, "b", "us-east-2", OWN, 100_000),
        (4, "b", "us-east-1", OTHER, 2048),
        (5, "c.fifo", "us-east-1", OTHER, 1024),
        (6, "idle", "us-east-1", OWN, 1024),
    ]


def _make_routes():
    options = [
        ("a.fifo", None, None, None, None, None, "append"),
        ("a.fifo", "", "", "", "\tsNs\n", "+007", "APPEND"),
        ("b", "us-east-2", OWN, "http://queue.invalid", "sqs", "-2147483648", "append"),
        ("b", "US-EAST-2", None, None, "", "2147483647", "append"),
        ("b", None, OTHER, None, None, "0", "Append"),
        ("b", None, " ", " ", "\u00a0SQS", "2147483648", "append"),
        ("b", None, None, None, None, "10\n", "append"),
        ("b", None, None, None, None, "١٠", None),
        ("c.fifo", None, OTHER, None, None, "3", "overwrite"),
        ("idle", None, None, None, None, "5", "append"),
        ("", None, None, None, None, "5", "append"),
        ("nowhere/else", "a/b", None, None, None, "5", "append"),
    ]
    return [(route_id, *route) for route_id, route in enumerate(options, start=1)]


def _make_shared_tables(rng):
    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    props = ['{"k": 1}', "not json", "", 'quo"te\\\n\x01🚚', None]
    event_types = ["purchase", "purchase", "Purchase", "view", None]
    timestamps = (
        maybe_null(START + timedelta(minutes=15 * rng.randrange(12)))
        for _ in range(200)
    )
    return {
        "events": [
            (
                n % 150,
                ts,
                maybe_null(n),
                rng.choice(event_types),
                1.5,
                rng.choice(props),
            )
            for n, ts in enumerate(timestamps)
        ],
        "orders": [
            (order_key, maybe_null(order_key % 5)) for order_key in range(1, 30)
        ],
        "lineitem": [
            (
                rng.choice([1, 1, 404, rng.randrange(25)]),
                maybe_null(rng.randrange(12)),
                maybe_null(rng.randrange(12)),
            )
            for _ in range(400)
        ],
        "documents": list(enumerate([None, "", "a\nb", "a\nb", "é" * 5000 + "\r\n"])),
        "conversations": [
            (rng.choice([1, n % 7]), maybe_null(n // 3), maybe_null(f"turn {n}"))
            for n in range(240)
        ],
    }

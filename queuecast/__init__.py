"""Publish Spark DataFrames and streams to message queues, and audit what was delivered."""

from queuecast.operators.publish import (
    publish,
    publish_at_rate,
    publish_conforming,
    publish_in_order,
)
from queuecast.session import register
from queuecast.sink.errors import SendFailure, WriteRefused
from queuecast.sink.options import QueueOptions

__all__ = [
    "QueueOptions",
    "SendFailure",
    "WriteRefused",
    "publish",
    "publish_at_rate",
    "publish_conforming",
    "publish_in_order",
    "register",
]

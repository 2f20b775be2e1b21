"""Connectors that create and manage service clients for a task."""

from __future__ import annotations

import importlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple, Protocol

from queuecast.sink.options import MAX_REQUESTS_IN_FLIGHT, QueueOptions


class Caller(NamedTuple):
    """Caller context for connectors that log or trace their calls."""

    sender: tuple[tuple[str, Any], ...] = ()
    attempt: int = 0
    first_request_no: int = 0


class Client(Protocol):
    """The SQS operations used by the library. Workers need permissions for only these two calls."""

    def get_queue_url(self, **request: Any) -> dict[str, Any]: ...

    def send_message_batch(self, **request: Any) -> dict[str, Any]: ...


class Connector(Protocol):
    """Per-task client factory. It is instantiated on the worker, so its state is never pickled."""

    def client(self, region: str, endpoint: str | None, caller: Caller) -> Client: ...

    def close(self) -> None: ...


class HostedConnector:
    """Creates Amazon SQS clients using the worker's default credentials, or the profile named by ``config``."""

    def __init__(self, config: str = ""):
        try:
            import boto3
            from botocore.config import Config
        except ImportError as error:
            raise RuntimeError(
                "Publishing to the hosted service needs boto3 on every worker; "
                "install it or set the connector option"
            ) from error
        self._session = boto3.Session(profile_name=config or None)
        self._config = Config(max_pool_connections=MAX_REQUESTS_IN_FLIGHT)
        self._clients: dict[tuple[str, str | None], Any] = {}

    def client(self, region: str, endpoint: str | None, caller: Caller) -> Client:
        cache_key = (region, endpoint)
        if cache_key not in self._clients:
            self._clients[cache_key] = self._session.client(
                "sqs", region_name=region, endpoint_url=endpoint, config=self._config
            )
        return self._clients[cache_key]

    def close(self) -> None:
        for client in self._clients.values():
            client.close()


@contextmanager
def connect(options: QueueOptions) -> Iterator[Connector]:
    """Instantiate the connector configured in ``options`` and close it on exit, even if the task fails."""
    module_name, _, factory_name = options.connector.partition(":")
    connector = getattr(importlib.import_module(module_name), factory_name)(
        options.connector_config
    )
    try:
        yield connector
    finally:
        connector.close()

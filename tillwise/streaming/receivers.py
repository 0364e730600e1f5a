"""Sinks for dashboard rows. A receiver is any callable that takes a ``Delivery`` and raises on failure.

Receivers run inside Spark tasks and may receive the same delivery more than once.
"""

import hashlib
import json
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple
from uuid import uuid4

from pyarrow import fs


class Delivery(NamedTuple):
    """A JSON array of dashboard rows in ``body``, with the source message offset of each row."""

    offsets: list[int]
    body: str

    @property
    def key(self) -> str:
        """An idempotency key that is stable across retries of this delivery."""
        return hashlib.sha256(f"{self.offsets}{self.body}".encode()).hexdigest()[:32]


Receiver = Callable[[Delivery], None]


@dataclass(frozen=True)
class HttpReceiver:
    """Posts each JSON array to a dashboard's push URL. The URL may contain an API key and is never logged."""

    url: str = field(repr=False)
    timeout_seconds: float = 30.0

    def __call__(self, delivery: Delivery) -> None:
        headers = {"Content-Type": "application/json", "Idempotency-Key": delivery.key}
        request = urllib.request.Request(
            self.url, delivery.body.encode(), headers, method="POST"
        )
        urllib.request.urlopen(request, timeout=self.timeout_seconds).close()


@dataclass(frozen=True)
class FolderReceiver:
    """Writes each delivery to an existing shared folder as a JSON file: ``{"offsets": [...], "rows": [...]}``."""

    uri: str

    def __call__(self, delivery: Delivery) -> None:
        filesystem, path = fs.FileSystem.from_uri(
            self.uri.removeprefix("file:").replace("s3a://", "s3://", 1)
        )
        staging_path = f"{path}/_draft-{uuid4().hex}"
        with filesystem.open_output_stream(staging_path) as stream:
            stream.write(
                f'{{"offsets": {json.dumps(delivery.offsets)}, "rows": {delivery.body}}}\n'.encode()
            )
        filesystem.move(staging_path, f"{path}/{delivery.key}-{uuid4().hex[:8]}.json")

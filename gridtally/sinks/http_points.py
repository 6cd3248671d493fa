"""A client for time-series databases that accept line protocol over the v2 HTTP API."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from http import HTTPStatus
from typing import Any
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

from gridtally.sinks.points import Target


@dataclass(frozen=True)
class HttpPointClient:
    """Writes to the buckets of one organisation. Use it through `ClientSink`.

    A failed request raises, which makes Spark retry the task.
    """

    url: str
    org: str
    token: str = field(repr=False)
    timeout_seconds: float = 60
    open_request: Callable[..., Any] = urlopen

    def ensure_target(self, target: Target) -> None:
        """Create the bucket with the target's retention period if it does not exist."""
        if self._has_bucket(target.name):
            return
        seconds = int(timedelta(days=target.retention_days).total_seconds())
        bucket = {
            "orgID": self._call("orgs", {"org": self.org})["orgs"][0]["id"],
            "name": target.name,
            "retentionRules": (
                [{"type": "expire", "everySeconds": seconds}] if seconds else []
            ),
        }
        self._call("buckets", {}, json.dumps(bucket))

    def write(self, target: Target, lines: Sequence[str]) -> None:
        """Post one batch of points."""
        query = {"org": self.org, "bucket": target.name, "precision": "ns"}
        self._call("write", query, "\n".join(lines), "text/plain")

    def _has_bucket(self, name: str) -> bool:
        try:
            return bool(
                self._call("buckets", {"org": self.org, "name": name})["buckets"]
            )
        except HTTPError as error:
            if error.code != HTTPStatus.NOT_FOUND:
                raise
            return False

    def _call(
        self,
        endpoint: str,
        query: dict[str, str],
        body: str | None = None,
        content_type: str = "application/json",
    ) -> Any:
        request = Request(
            f"{self.url.rstrip('/')}/api/v2/{endpoint}?{urlencode(query)}",
            data=None if body is None else body.encode(),
            headers={
                "Authorization": f"Token {self.token}",
                "Content-Type": f"{content_type}; charset=utf-8",
            },
        )
        with self.open_request(request, timeout=self.timeout_seconds) as response:
            return json.loads(response.read() or "null")

"""Clients for the two models that a flow may call, a layout model and a language model, over HTTP or replayed."""

import itertools
import json
import random
import time
import urllib.request
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from http.client import HTTPException
from pathlib import Path
from typing import Any, ClassVar, NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StringType, StructField, StructType

from billfold.functions.binding import let
from billfold.functions.python import try_call

Transport = Callable[[str, bytes, Mapping[str, str], float], bytes]

# HTTP statuses for transient failures, and for credential or URL errors that occur regardless of the payload.
RETRYABLE_HTTP_STATUSES = frozenset({408, 429, 500, 502, 503, 504})
ACCESS_ERROR_HTTP_STATUSES = frozenset({401, 402, 403, 404, 405, 407})

NO_REPLY = "no reply"

# Struct column holding each row's recorded response for replay: the ``ModelResponse`` fields plus ``origin``.
RECORDED_COLUMN = "_recorded"


class ModelResponse(NamedTuple):
    """A model's response for one document."""

    result: str | None
    error_message: str | None = None
    request_id: str | None = None


_RESPONSE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ModelResponse._fields]
)


class ServiceError(Exception):
    """A service-level error unrelated to any document. It fails the micro-batch, which is retried on restart."""


class ServiceUnavailableError(ServiceError):
    """The service was unreachable or overloaded on every attempt."""


@dataclass(frozen=True)
class FileUploadProtocol:
    """Protocol for a model that accepts raw file bytes, with ``options`` sent as query parameters."""

    options: Mapping[str, str] = field(default_factory=dict)

    def send(self, endpoint: "Endpoint", content: bytes) -> ModelResponse:
        """Upload the file content and return the model's response."""
        return ModelResponse(
            endpoint.post(content, "application/octet-stream", self.options)
        )

    def response(self, model_response: ModelResponse) -> bytes:
        """Serialize a model response as an HTTP response body."""
        return (model_response.result or "").encode()


@dataclass(frozen=True)
class ChatProtocol:
    """The chat-completions protocol. Without a ``prompt``, only the text is sent, for task-specific models."""

    model: str
    prompt: str | None = None

    def send(self, endpoint: "Endpoint", text: str) -> ModelResponse:
        """Send a chat-completions request and parse the response."""
        request = {
            "model": self.model,
            "temperature": 0,
            "messages": [{"role": "user", "content": text}],
        }
        if self.prompt:
            request["messages"].insert(0, {"role": "system", "content": self.prompt})
            request["response_format"] = {"type": "json_object"}
        response = json.loads(
            endpoint.post(json.dumps(request).encode(), "application/json")
        )
        content = (
            response["choices"][0]["message"]["content"]
            if response.get("choices")
            else None
        )
        return ModelResponse(
            content, (response.get("error") or {}).get("message"), response.get("id")
        )

    def response(self, model_response: ModelResponse) -> bytes:
        """Serialize a model response as an HTTP response body."""
        choices = [{"message": {"content": model_response.result}}]
        error = {"message": model_response.error_message}
        return json.dumps(
            {"id": model_response.request_id, "choices": choices, "error": error}
        ).encode()


class Service(ABC):
    """Base class for backends that serve model requests."""

    # Whether requests go to a live model, which makes them expensive to repeat.
    calls_model: ClassVar[bool] = True

    @abstractmethod
    def prepared(self, df: DataFrame) -> DataFrame:
        """Prepare a DataFrame for ``call``."""

    @abstractmethod
    def call(
        self, protocol: FileUploadProtocol | ChatProtocol, payload: Column
    ) -> Column:
        """Send each non-null payload and return its ``ModelResponse`` as a struct, or null if there is none."""

    @abstractmethod
    def origin(self) -> Column:
        """Return a column identifying the source of each prepared row's response."""


def bearer_token(token_file: str) -> dict[str, str]:
    """Build an auth header from a token file, such as a mounted secret. Each call rereads it to support rotation."""
    return {"Authorization": f"Bearer {Path(token_file).read_text().strip()}"}


def http_post(
    url: str, body: bytes, headers: Mapping[str, str], timeout: float
) -> bytes:
    """Send a POST request and return the response body."""
    with urllib.request.urlopen(
        urllib.request.Request(url, body, dict(headers)), timeout=timeout
    ) as response:
        return response.read()


@dataclass(frozen=True)
class Endpoint(Service):
    """An HTTP model endpoint with its concurrency and retry settings.

    ``headers`` is called on the executor for every request, so it can fetch fresh credentials there
    and keep them out of the query plan. Concurrent requests are limited to ``calls_per_task`` times the
    number of running tasks; set ``max_tasks`` to cap that on a cluster that could overload the service.
    With ``reports_outages``, an outage is returned as an error starting with ``UNAVAILABLE:`` for the caller to retry.
    """

    url: str
    headers: Callable[[], Mapping[str, str]] = field(default=dict, repr=False)
    calls_per_task: int = 4
    max_tasks: int | None = None
    attempts: int = 4
    backoff_seconds: float = 1.0
    timeout_seconds: float = 120.0
    reports_outages: bool = False
    transport: Transport = field(default=http_post, repr=False)

    def prepared(self, df: DataFrame) -> DataFrame:
        """Repartition rows evenly across the tasks allowed to call the service, regardless of data size."""
        return df.repartition(
            self.max_tasks or df.sparkSession.sparkContext.defaultParallelism
        )

    def call(
        self, protocol: FileUploadProtocol | ChatProtocol, payload: Column
    ) -> Column:
        def send_request(value: Any) -> ModelResponse:
            try:
                return protocol.send(self, value)
            except ServiceUnavailableError as error:
                if not self.reports_outages:
                    raise
                return ModelResponse(None, f"UNAVAILABLE: {error}")

        return _call_model(send_request, payload, self.calls_per_task)

    def origin(self) -> Column:
        return lit("model")

    def post(
        self, body: bytes, content_type: str, options: Mapping[str, str] | None = None
    ) -> str:
        """Send a request, retrying outages and rate limits with exponential backoff and honoring ``Retry-After``."""
        url = (
            f"{self.url}{'&' if '?' in self.url else '?'}{urlencode(options)}"
            if options
            else self.url
        )
        for attempt in itertools.count(1):
            try:
                headers = {"Content-Type": content_type, **self.headers()}
                return self.transport(url, body, headers, self.timeout_seconds).decode()
            except (OSError, HTTPException) as error:
                if (
                    isinstance(error, HTTPError)
                    and error.code in ACCESS_ERROR_HTTP_STATUSES
                ):
                    raise ServiceError(
                        f"the service refuses access: {error}"
                    ) from error
                if (
                    isinstance(error, HTTPError)
                    and error.code not in RETRYABLE_HTTP_STATUSES
                ):
                    raise
                if attempt >= self.attempts:
                    raise ServiceUnavailableError(
                        f"no answer in {attempt} attempts: {error}"
                    ) from error
                delay = (
                    self.backoff_seconds * 2 ** (attempt - 1) * random.uniform(0.5, 1.5)
                )
                time.sleep(max(delay, _get_retry_after_seconds(error)))


@dataclass(frozen=True)
class ReplayService(Service):
    """Replays recorded responses through the real client with a stub transport, without calling a model.

    ``with_answers`` adds ``RECORDED_COLUMN`` to a DataFrame.
    """

    with_answers: Callable[[DataFrame], DataFrame]
    calls_model = False

    def prepared(self, df: DataFrame) -> DataFrame:
        return self.with_answers(df.drop(RECORDED_COLUMN))

    def call(
        self, protocol: FileUploadProtocol | ChatProtocol, payload: Column
    ) -> Column:
        def replay_request(row: dict[str, Any]) -> ModelResponse:
            response_body = protocol.response(ModelResponse(**row["answer"]))
            return protocol.send(
                Endpoint("replay:", transport=lambda *_: response_body), row["payload"]
            )

        recorded = col(RECORDED_COLUMN).dropFields("origin")
        request = struct(payload.alias("payload"), recorded.alias("answer"))
        return _call_model(
            replay_request,
            when(payload.isNotNull() & recorded.isNotNull(), request),
            threads=1,
        )

    def origin(self) -> Column:
        return col(RECORDED_COLUMN)["origin"]


def _call_model(
    send_request: Callable[[Any], ModelResponse], payload: Column, threads: int
) -> Column:
    def to_response(outcome: Column) -> Column:
        error_response = struct(lit(None), outcome["error_message"], lit(None)).cast(
            _RESPONSE_SCHEMA
        )
        return when(outcome["error_message"].isNull(), outcome["result"]).otherwise(
            error_response
        )

    outcomes = try_call(
        send_request,
        payload,
        _RESPONSE_SCHEMA,
        threads=threads,
        repeatable=False,
        fatal=(ServiceError,),
    )
    return let(outcomes, to_response)


def _get_retry_after_seconds(error: Exception) -> int:
    seconds = (
        (error.headers or {}).get("Retry-After", "")
        if isinstance(error, HTTPError)
        else ""
    )
    return int(seconds) if seconds.isdecimal() else 0

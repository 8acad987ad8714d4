"""Labeling services: a client function that maps a prompt to a reply, plus its rate limits."""

import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from http import HTTPStatus

from pyspark.sql import SparkSession

from postlytics.functions.labels import NEGATIVE, NEUTRAL, POSITIVE
from postlytics.labeling.protocol import (
    BATCH_SIZE,
    BLOCKED,
    MAX_ATTEMPTS,
    REPLY_KEY,
    MissingKeyError,
    ServiceError,
    prompt_texts,
)

Client = Callable[[str], str | None]

ENDPOINT_SETTING = "spark.postlytics.labeling.endpoint"
MODEL_SETTING = "spark.postlytics.labeling.model"
CONCURRENCY_SETTING = "spark.postlytics.labeling.concurrency"
API_KEY_ENV_VAR = "POSTLYTICS_API_KEY"

HOSTED_CONCURRENCY = 8
TEMPERATURE = 0.2

_FAILURE_BY_STATUS = {
    HTTPStatus.UNAUTHORIZED: "Unauthenticated",
    HTTPStatus.FORBIDDEN: "PermissionDenied",
    HTTPStatus.NOT_FOUND: "NotFound",
    HTTPStatus.REQUEST_TIMEOUT: "DeadlineExceeded",
    HTTPStatus.TOO_MANY_REQUESTS: "ResourceExhausted",
    HTTPStatus.GATEWAY_TIMEOUT: "DeadlineExceeded",
}


@dataclass(frozen=True)
class LabelService:
    """Connection, rate-limit and retry settings for a labeling service.

    ``connect`` runs once per task and returns the client. At most ``concurrency`` tasks call the
    service at a time, by default one per core. Each task sleeps for ``pause_s`` after a batch, and
    for ``backoff_s`` times the attempt number after a transient failure. Labels are saved after
    every ``calls_per_task`` calls in each task.
    """

    connect: Callable[[], Client]
    concurrency: int | None = None
    batch_size: int = BATCH_SIZE
    attempts: int = MAX_ATTEMPTS
    calls_per_task: int = 500
    pause_s: float = 0.1
    backoff_s: float = 2.0
    sleep: Callable[[float], None] = time.sleep


def keyword_client(prompt: str) -> str:
    """Label texts offline by keyword: negative for ``bad``, else positive for ``good``, else neutral."""
    word_lists = (text.split(" ") for text in prompt_texts(prompt))
    labels = [
        NEGATIVE if "bad" in words else POSITIVE if "good" in words else NEUTRAL
        for words in word_lists
    ]
    return json.dumps({REPLY_KEY: labels})


def keyword_service() -> LabelService:
    """Create a stub service for dry runs of the labeling jobs, with no API cost."""
    return LabelService(
        lambda: keyword_client, calls_per_task=100_000, pause_s=0.0, backoff_s=0.0
    )


def hosted_service(
    endpoint: str | None,
    model: str | None,
    concurrency: int = HOSTED_CONCURRENCY,
    api_key_env_var: str = API_KEY_ENV_VAR,
    timeout_s: float = 60.0,
    urlopen: Callable = urllib.request.urlopen,
) -> LabelService:
    """Create a service that calls a hosted model through a chat-completions HTTP endpoint.

    The API key is read from the executor's environment, so it is never serialized into a task or
    a query plan.
    """

    def connect() -> Client:
        api_key = os.environ.get(api_key_env_var)
        if not api_key:
            raise MissingKeyError(api_key_env_var)
        if not model or not str(endpoint).startswith("https://"):
            raise ValueError(
                "a hosted service needs an https endpoint and a model name"
            )

        def complete(prompt: str) -> str | None:
            try:
                with urlopen(
                    _build_request(endpoint, model, api_key, prompt), timeout=timeout_s
                ) as response:
                    choice = json.load(response)["choices"][0]
            except OSError as error:
                raise ServiceError(_classify_failure(error)) from error
            if choice.get("finish_reason") == "content_filter":
                raise ServiceError(BLOCKED)
            return choice["message"].get("content")

        return complete

    return LabelService(connect, concurrency)


def configured_service(spark: SparkSession) -> LabelService:
    """Create a hosted service from the session's ``spark.postlytics.labeling.*`` settings."""
    return hosted_service(
        spark.conf.get(ENDPOINT_SETTING, None),
        spark.conf.get(MODEL_SETTING, None),
        int(spark.conf.get(CONCURRENCY_SETTING, str(HOSTED_CONCURRENCY))),
    )


def _build_request(
    endpoint: str, model: str, api_key: str, prompt: str
) -> urllib.request.Request:
    body = {
        "model": model,
        "temperature": TEMPERATURE,
        "response_format": {"type": "json_object"},
        "messages": [{"role": "user", "content": prompt}],
    }
    headers = {"Content-Type": "application/json"}
    request = urllib.request.Request(endpoint, json.dumps(body).encode(), headers)
    request.add_unredirected_header("Authorization", f"Bearer {api_key}")
    return request


def _classify_failure(error: OSError) -> str:
    if isinstance(error, urllib.error.HTTPError):
        is_server_error = error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
        default = "InternalServerError" if is_server_error else "InvalidArgument"
        return _FAILURE_BY_STATUS.get(error.code, default)
    timed_out = isinstance(getattr(error, "reason", error), TimeoutError)
    return "DeadlineExceeded" if timed_out else "InternalServerError"

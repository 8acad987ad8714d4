"""Fake labelling services for counting calls and injecting failures in tests."""

import json
import uuid
from pathlib import Path

from postlytics.labeling.protocol import ServiceError, prompt_texts
from postlytics.labeling.services import LabelService, keyword_client


def recording_service(calls_dir: Path, flaky: bool = False) -> LabelService:
    """Return a keyword service that records each successful call as a file in ``calls_dir``.

    Prompts containing ``poison`` get a malformed reply. If ``flaky``, every other call fails.
    """
    calls_dir.mkdir(exist_ok=True)

    def connect():
        attempts = []

        def client(prompt: str) -> str:
            attempts.append(prompt)
            if flaky and len(attempts) % 2:
                raise ServiceError("InternalServerError")
            if "poison" in prompt:
                return "not JSON"
            (calls_dir / uuid.uuid4().hex).write_text(json.dumps(prompt_texts(prompt)))
            return keyword_client(prompt)

        return client

    return LabelService(connect, pause_s=0.0, backoff_s=0.0)


def read_recorded_calls(calls_dir: Path) -> list[list[str]]:
    """Return the input texts of each call recorded by ``recording_service``."""
    return [json.loads(path.read_text()) for path in calls_dir.iterdir()]


def failing_service(error_type: type[Exception]) -> LabelService:
    """Return a service that raises ``error_type`` on connect."""

    def connect():
        raise error_type

    return LabelService(connect)

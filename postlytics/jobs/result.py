"""The result type returned by jobs."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """A job's main output DataFrame and its metrics report, which is logged on creation."""

    rows: DataFrame
    report: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.report:
            log.info("job finished: %s", self.report)

"""Persistent log of job runs, with one row per step, for troubleshooting after a job has exited."""

import datetime
import logging
import os
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kerbline.sources.filesystem import PathLike
from kerbline.sources.readers import read_if_present, create_small_table

log = logging.getLogger(__name__)

RUN_LOG_SCHEMA = (
    "run_no int, started_at timestamp, step_no int, step string, status string, row_count bigint, "
    "null_dates bigint, seconds double, warnings array<string>, error string"
)


@dataclass
class Step:
    """Status and metrics of one step. Set ``row_count`` directly, or pass ``written`` to the table writer."""

    status: str = "not_run"
    row_count: int | None = None
    null_dates: int | None = None
    seconds: float | None = None
    warnings: list[str] = field(default_factory=list)
    error: str | None = None
    written: Observation | None = None

    def warn(self, message: str) -> None:
        """Log a warning immediately and record it for the run log."""
        log.warning(message)
        self.warnings.append(message)


class RunLog:
    """Context manager that tracks a job run and, if ``path`` is set, appends it to that table on exit."""

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike | None,
        steps: Sequence[str],
        after_step: Callable[[str], None],
    ) -> None:
        self._spark = spark
        self._path = path
        self._after_step = after_step
        self._steps = {
            name: Step(written=Observation() if path else None) for name in steps
        }
        self._started_at = datetime.datetime.now(datetime.UTC).isoformat()

    @contextmanager
    def step(self, name: str) -> Iterator[Step]:
        """Record a step's duration and status, re-raising any exception."""
        step, start = self._steps[name], time.monotonic()
        try:
            yield step
            if step.written and step.row_count is None:
                step.row_count = step.written.get["row_count"]
            step.status = "warn" if step.warnings else "ok"
        except BaseException as error:
            step.status, step.error = "failed", f"{type(error).__name__}: {error}"
            raise
        finally:
            step.seconds = time.monotonic() - start
        self._after_step(name)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if not self._path:
            return
        run_no = (
            read_run_log(self._spark, self._path).agg(F.max("run_no")).first()[0] or 0
        ) + 1
        rows = [
            (run_no, self._started_at, step_no, name, step.status)
            + (step.row_count, step.null_dates, step.seconds, step.warnings, step.error)
            for step_no, (name, step) in enumerate(self._steps.items(), 1)
        ]
        create_small_table(self._spark, rows, RUN_LOG_SCHEMA).write.parquet(
            os.fspath(self._path), mode="append"
        )


def read_run_log(spark: SparkSession, path: PathLike) -> DataFrame:
    """Read all logged runs. A step's ``status`` is ``ok``, ``warn``, ``failed`` or ``not_run``."""
    return read_if_present(spark, path, RUN_LOG_SCHEMA)

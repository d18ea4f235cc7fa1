"""Run a job's stages in order, with a persisted run log so that an interrupted run can resume."""

import json
import logging
import time
import uuid
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql.functions import col

from tillbook.functions.dates import resolve_utc_datetime
from tillbook.plans.validation import FAILED, SUCCESS
from tillbook.session import create_report_df
from tillbook.sources.tables import Table

logger = logging.getLogger(__name__)

NOT_RUN = "NOT_RUN"

_RUN_LOG_SCHEMA = (
    "run_id string, stage string, status string, attempt int, finished_at timestamp, "
    "duration_seconds double, error string, metrics string"
)

# A stage does its work and returns its metrics. It must be idempotent.
Stage = Callable[[], Mapping[str, object]]


class DataRejectedError(Exception):
    """Non-retryable error raised when a stage runs correctly but rejects the data."""

    def __init__(self, message: str, metrics: Mapping[str, object]):
        super().__init__(message)
        self.metrics = metrics


@dataclass(frozen=True)
class StageResult:
    """The status and metrics of a stage's latest attempt."""

    status: str
    attempt: int = 0
    duration_seconds: float = 0.0
    error: str | None = None
    metrics: Mapping[str, object] = field(default_factory=dict)


@dataclass(frozen=True)
class RunReport:
    """The outcome of a run: SUCCESS only if every stage succeeded."""

    run_id: str
    status: str
    stages: Mapping[str, StageResult]

    def raise_if_failed(self) -> None:
        """Raise `RuntimeError` if any stage failed, for callers that depend on the run's tables."""
        for name, result in self.stages.items():
            if result.status == FAILED:
                raise RuntimeError(
                    f"Run {self.run_id} failed in {name}: {result.error}"
                )


def new_run_id() -> str:
    """Generate a unique run ID that sorts by start time."""
    return f"{resolve_utc_datetime():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def run_stages(
    stages: Mapping[str, Stage],
    run_log: Table,
    run_id: str,
    attempts: int = 3,
    retry_wait_seconds: float = 5.0,
) -> RunReport:
    """Run `stages` in order, stopping if one rejects the data or fails `attempts` times.

    Every attempt is logged. Pass the ID of an earlier run to resume it, skipping its successful stages.
    """
    if attempts < 1:
        raise ValueError("A stage needs at least one attempt")
    logger.info("Starting run %s", run_id)
    results = dict.fromkeys(stages, StageResult(NOT_RUN))
    results |= {
        n: result
        for n, result in _read_latest_attempts(run_log, run_id).items()
        if n in stages
    }

    for name, stage in stages.items():
        attempts_left = attempts
        while results[name].status != SUCCESS and attempts_left:
            time.sleep(retry_wait_seconds * (attempts - attempts_left))
            results[name], is_terminal = _run_attempt(
                name, stage, results[name].attempt + 1
            )
            _log_attempt(run_log, run_id, name, results[name])
            attempts_left = 0 if is_terminal else attempts_left - 1
        if results[name].status != SUCCESS:
            return RunReport(run_id, FAILED, results)
    return RunReport(run_id, SUCCESS, results)


def _run_attempt(
    stage_name: str, stage: Stage, attempt: int
) -> tuple[StageResult, bool]:
    """Run a stage once and return its result and whether it is terminal (should not be retried)."""
    start_time = time.monotonic()
    status = FAILED
    error = None
    metrics = {}
    is_terminal = True
    try:
        status, metrics = SUCCESS, stage()
    except DataRejectedError as rejection:
        error, metrics = str(rejection), rejection.metrics
    except Exception as exc:
        error, is_terminal = f"{type(exc).__name__}: {exc}", False
    if error:
        logger.error("Stage %s failed on attempt %d: %s", stage_name, attempt, error)
    return (
        StageResult(status, attempt, time.monotonic() - start_time, error, metrics),
        is_terminal,
    )


def _log_attempt(
    run_log: Table, run_id: str, stage_name: str, result: StageResult
) -> None:
    entry = asdict(result) | {
        "run_id": run_id,
        "stage": stage_name,
        "finished_at": resolve_utc_datetime(),
        "metrics": json.dumps(result.metrics, default=str),
    }
    run_log.append(create_report_df(run_log.spark, [entry], _RUN_LOG_SCHEMA))


def _read_latest_attempts(run_log: Table, run_id: str) -> dict[str, StageResult]:
    if not run_log.exists():
        return {}
    entries = run_log.read().filter(col("run_id") == run_id).collect()
    return {
        e.stage: StageResult(
            e.status, e.attempt, e.duration_seconds, e.error, json.loads(e.metrics)
        )
        for e in sorted(entries, key=lambda entry: entry.attempt)
    }

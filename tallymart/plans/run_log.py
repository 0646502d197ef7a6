"""Run logging: one row per run, with stage timings, row counters and error details."""

import json
import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from random import randrange
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymart.marts.sales import SALES_MART
from tallymart.operators.row_changes import RowChanges
from tallymart.sources.schemas import RUN_LOG_SCHEMA
from tallymart.sources.scratch import short_lived_scratch
from tallymart.sources.stores import TableStore

RUN_LOG = "etl_job_log"
RUN_EVENTS = "run_events"
# Constant values written to every log row.
FIXED_FIELDS = {"job_type": "DW_MASTER_ETL", "main_table": SALES_MART}
# Stage names used in the log for the landing zone, warehouse and mart loads.
LOAD_STAGES = ("s3", "dw", "dm")
# Prefixes of the log's time columns.
STAGES = ("total", *LOAD_STAGES)

_MAX_COUNTER_VALUE = 2**31 - 1

_logger = logging.getLogger(__name__)


class Step(NamedTuple):
    """A pipeline step and its error identifiers in the run log and progress events."""

    name: str
    activity: str
    seq: int
    error_id: str
    error_event: str


EXTRACT = Step("extract", "reading the source", 10, "ERROR_010", "extract_error")
LANDING = Step("landing", "writing the landing zone", 20, "ERROR_020", "landing_error")
WAREHOUSE = Step("warehouse", "loading the warehouse", 30, "ERROR_030", "dw_error")
MART = Step("mart", "building the mart", 40, "ERROR_040", "dm_error")
STEPS = (EXTRACT, LANDING, WAREHOUSE, MART)


class StepFailedError(RuntimeError):
    """Raised when a pipeline step fails. Subsequent steps are skipped."""

    def __init__(self, step: Step, reason: str):
        super().__init__(f"{step.activity} failed: {reason}")
        self.step = step


def conform_to_log_schema(df: DataFrame) -> DataFrame:
    """Cast to the 29-column log schema, filling missing columns from ``FIXED_FIELDS`` or null."""
    values = {name: F.lit(value) for name, value in FIXED_FIELDS.items()}
    values |= {name: F.col(name) for name in df.columns}
    columns = [
        values.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(RUN_LOG_SCHEMA)
    ]
    return df.select(columns)


class RunRecord:
    """Collects the timings, counters and error details of a run in progress.

    ``redact`` removes credentials from error messages before they are logged or raised. If a
    ``progress`` store is given, each start, end and error event is appended to it immediately.
    """

    def __init__(
        self,
        job_name: str,
        redact: Callable[[str], str] = str,
        progress: TableStore | None = None,
    ):
        self.run_id = str(uuid4())
        self._redact = redact
        self._progress = progress
        self._fields: dict[str, object] = {
            "job_name": job_name,
            "job_run_id": self.run_id,
        }
        self._counters: dict[str, int] = {}

    @contextmanager
    def timed(self, stage: str) -> Iterator[None]:
        """Time a stage. A failed stage records a start time, but no end or elapsed time."""
        start_time = self._fields[f"{stage}_start_time"] = self._mark(f"{stage}_start")
        yield
        end_time = self._fields[f"{stage}_end_time"] = self._mark(f"{stage}_end")
        self._fields[f"{stage}_elapsed_time"] = str(end_time - start_time)

    @contextmanager
    def step(self, step: Step) -> Iterator[None]:
        """Record any exception in the block against ``step`` and raise ``StepFailedError``."""
        try:
            yield
        except Exception as error:
            reason = self._redact(str(error))
            failure = StepFailedError(step, reason)
            self._fields.update(
                seq=step.seq,
                error_id=step.error_id,
                error_desc=str(failure),
                error_time=self._mark(step.error_event, str(failure)),
            )
            # Suppress the cause if it contains credentials, which would leak in the traceback.
            raise failure from (error if reason == str(error) else None)

    def count(self, counters: Mapping[str, int]) -> None:
        """Set row counters by their column names."""
        self._counters.update(counters)

    def count_warehouse(self, changes: RowChanges | None) -> None:
        """Set the warehouse row counters. They stay null if the changes are unknown."""
        if changes is not None:
            self.count(dict(zip(("insert_cnt", "update_cnt", "delete_cnt"), changes)))

    def count_mart(self, changes: RowChanges | None) -> None:
        """Set the mart row counters. They stay null if the changes are unknown."""
        if changes is not None:
            names = (
                f"process_{kind}_cnt"
                for kind in ("insert", "update", "delete", "total")
            )
            self.count(dict(zip(names, (*changes, sum(changes)))))

    def log_row(self, spark: SparkSession) -> DataFrame:
        """Return the run as a single-row DataFrame in the log schema.

        Counter columns are 32-bit integers. To avoid failing a completed load, a counter that
        overflows is left null and its full value is written to ``job_exec_info`` as JSON.
        """
        overflowed = {
            name: n for name, n in self._counters.items() if n > _MAX_COUNTER_VALUE
        }
        fields = self._fields | {
            name: n for name, n in self._counters.items() if name not in overflowed
        }
        if overflowed:
            fields["job_exec_info"] = json.dumps(overflowed)
            _logger.warning(
                "counters beyond 32 bits are logged in job_exec_info: %s", overflowed
            )
        values = [F.lit(value).alias(name) for name, value in fields.items()]
        return conform_to_log_schema(spark.range(1, numPartitions=1).select(values))

    def _mark(self, event_type: str, detail: str | None = None) -> datetime:
        """Emit a progress event and return its timestamp. A failed write does not fail the run."""
        now = datetime.now(UTC)
        if self._progress is None:
            return now
        event = self._progress.spark.range(1, numPartitions=1).select(
            # IDs are time-ordered; the random suffix distinguishes events from concurrent runs.
            (F.unix_micros(F.lit(now)) * 1000 + randrange(1000)).alias("event_id"),
            F.lit(self.run_id).alias("job_run_id"),
            F.lit(self._fields["job_name"]).alias("job_name"),
            F.lit(event_type).alias("event_type"),
            F.lit(now).alias("event_time"),
            F.lit(detail).cast("string").alias("detail"),
        )
        try:
            self._progress.append(RUN_EVENTS, event)
        except Exception as error:
            _logger.warning(
                "lost mark %s: %s", event_type, self._progress.redact(str(error))
            )
        return now


@contextmanager
def logged_run(
    job_name: str,
    log: TableStore,
    redact: Callable[[str], str] = str,
    progress: TableStore | None = None,
) -> Iterator[RunRecord]:
    """Time a block as one run and append its row to ``log`` on success or step failure.

    The original failure is re-raised even if the log write also fails. The run's scratch tables
    are cleaned up on exit.
    """
    run = RunRecord(job_name, redact, progress)
    try:
        with run.timed("total"), short_lived_scratch(log.spark):
            yield run
    except StepFailedError as failure:
        try:
            log.append(RUN_LOG, run.log_row(log.spark))
        except Exception as log_error:
            failure.add_note(f"the run could not be logged: {redact(str(log_error))}")
        raise
    log.append(RUN_LOG, run.log_row(log.spark))

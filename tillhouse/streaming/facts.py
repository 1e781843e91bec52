"""Incrementally update the fact table, and optionally the mart, from a stream of sale lines."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model.branch import ROW_KEY, SALE_ITEM
from tillhouse.model.star import FACT_SALES, SKIPPED_LINE
from tillhouse.plans.facts import parents_of, get_retryable_lines
from tillhouse.plans.load import LoadRun
from tillhouse.plans.mart import Mart
from tillhouse.plans.warehouse import Warehouse
from tillhouse.runtime.scratch import temporary_table
from tillhouse.sources.branches import BranchTables
from tillhouse.streaming.sinks import start

ARRIVAL_ORDER = ("modified_date", *ROW_KEY)
RETRY_AFTER = timedelta(minutes=10)


class FactStream:
    """Loads streaming sale lines into the fact table, keeping the first eligible line per uid.

    The query is stateless. Lines are deduplicated against the uids in the fact table, so duplicates
    are detected however late they arrive and batch replays are idempotent. The mart tracks which
    facts it has processed, so a replay recovers from a crash between the two writes.

    Each batch looks up its parent rows in the tables that ``branch_reader`` returns at that time.
    Lines that cannot be loaded are quarantined with a reason. Those missing a parent are retried
    when the job is initialized, and then after a batch at most once per ``retry_interval``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        registry: DataFrame,
        branch_reader: Callable[[], BranchTables],
        clock: Callable[[], datetime],
        mart: Mart | None = None,
        retry_interval: timedelta = RETRY_AFTER,
    ) -> None:
        """Run a full dimension load, then retry the lines that were missing a parent."""
        self.warehouse, self.mart = warehouse, mart
        self._open_branches = branch_reader
        self._clock = clock
        self._retry_after = retry_interval
        run = LoadRun(warehouse, clock(), [FACT_SALES])
        self._registry = run.register(registry)
        run.load_dimensions(self._registered())
        self.retry()

    def start(
        self, lines_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the streaming query, processing each micro-batch as one load run."""
        writer = lines_df.writeStream.foreachBatch(
            lambda batch_df, _: self.store(batch_df)
        )
        return [start(writer, f"{self.warehouse.root}/_progress", every)]

    def store(self, lines_df: DataFrame) -> None:
        """Append a micro-batch's new facts and refresh the affected mart rows."""
        self._load(lines_df)
        if self._clock() >= self._next_retry:
            self.retry()

    def retry(self) -> None:
        """Reprocess the lines that were skipped because of a missing parent."""
        self._next_retry = self._clock() + self._retry_after
        skipped = self.warehouse.tables[SKIPPED_LINE]
        if not skipped.is_empty():
            retry_df = get_retryable_lines(skipped.read()).select(
                *SALE_ITEM.as_delivered().columns
            )
            with temporary_table(retry_df) as lines_df:
                self._load(lines_df)

    def _load(self, lines_df: DataFrame) -> None:
        now = self._clock()
        run = LoadRun(self.warehouse, now, [FACT_SALES, SKIPPED_LINE], small_batch=True)
        with parents_of(self._registered(), lines_df) as parents:
            run.load_dimensions(parents)
            run.load_lines(lines_df, parents, ARRIVAL_ORDER)
        if self.mart:
            self.mart.catch_up(self.warehouse, now)

    def _registered(self) -> BranchTables:
        return self._open_branches().registered_in(self._registry)

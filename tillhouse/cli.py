"""Run Tillhouse jobs against persistent storage.

Each public method of ``Commands`` is a subcommand. Parameters without a default become positional
arguments, the others become options, and the docstring is used as the help text.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.model.branch import PRODUCT, SALE, SALE_ITEM
from tillhouse.model.feeds import (
    BRANCH_REGISTRY,
    CATEGORY_KEYWORD,
    DELETE_REQUEST,
    PRODUCT_FEED,
    TILL_LINE,
    TILL_RECEIPT,
)
from tillhouse.model.period import Period
from tillhouse.operators.integrity import require_no_violations
from tillhouse.plans.catalogue import merge_feed
from tillhouse.plans.compaction import compact_warehouse
from tillhouse.plans.controls import control_totals
from tillhouse.plans.deletes import apply_deletes
from tillhouse.plans.export import export_facts
from tillhouse.plans.generate import STAPLE_KEYWORDS, GenerationSpec, generate_branches
from tillhouse.plans.incremental import load_changes
from tillhouse.plans.landing import write_snapshots, land_extracts, build_manifest
from tillhouse.plans.load import load_branches
from tillhouse.plans.mart import Mart
from tillhouse.plans.mart_audit import audit_mart
from tillhouse.plans.posting import Postings
from tillhouse.plans.reconcile import load_all_layers
from tillhouse.plans.reopen import reopen_branch
from tillhouse.plans.repair import repair_branches
from tillhouse.plans.restore import restore_branches
from tillhouse.plans.reversals import Reversals
from tillhouse.plans.sync import sync_branches
from tillhouse.plans.totals import recompute_totals
from tillhouse.plans.warehouse import Warehouse
from tillhouse.queries.index import get_all_queries
from tillhouse.reports.index import WAREHOUSE_REPORTS, run_report
from tillhouse.runtime.scratch import create_scratch_folder
from tillhouse.runtime.session import build_session
from tillhouse.sources.branches import BranchTables, read_branches, read_registry
from tillhouse.sources.files import read_table, table_path
from tillhouse.sources.jdbc import BranchDatabase, fetch_databases, read_databases
from tillhouse.sources.jdbc_schema import create_tables
from tillhouse.streaming.facts import FactStream
from tillhouse.streaming.inbox import await_all, read_inbox
from tillhouse.streaming.matching import LineMatcher
from tillhouse.streaming.prices import PriceList
from tillhouse.streaming.receipts import ReceiptIntake
from tillhouse.streaming.visits import VisitSessionizer

MAX_DISPLAY_ROWS = 50

STREAM_JOBS = {
    "receipts": (ReceiptIntake, [TILL_RECEIPT]),
    "prices": (PriceList, [PRODUCT_FEED]),
    "visits": (VisitSessionizer, [SALE]),
    "matches": (LineMatcher, [SALE_ITEM, SALE]),
}

ARGUMENTS = {
    "source": {"help": "folder of delivered tables"},
    "target": {"help": "folder to write to"},
    "warehouse": {"help": "the warehouse's folder"},
    "mart": {"help": "the mart's folder"},
    "inbox": {"help": "folder with a subfolder of arriving files per table"},
    "branch": {"help": "a branch's database name"},
    "period": {
        "nargs": 2,
        "type": date.fromisoformat,
        "help": "first and last day, as YYYY-MM-DD",
    },
    "overlap": {
        "type": float,
        "help": "hours to reach back before the last change pulled",
    },
    "databases": {
        "help": "JSON file of connection settings; {database} stands for a branch's"
    },
    "every": {"help": "keep running at this interval, such as '1 minute'"},
    "disorder": {
        "type": float,
        "help": "for matches, the hours by which a row may come late",
    },
    "megabytes": {"type": int, "help": "the size that files are merged towards"},
    "staples": {"nargs": "*", "help": "pieces of the names of everyday products"},
    "scale": {"type": float, "help": "size relative to the source"},
    "seed": {"type": int},
    "job": {"choices": STREAM_JOBS},
    "report_name": {
        "choices": WAREHOUSE_REPORTS,
        "metavar": "report",
        "help": "%(choices)s",
    },
    "query_name": {
        "choices": get_all_queries(),
        "metavar": "query",
        "help": "%(choices)s",
    },
}


class Commands:
    """CLI subcommands, sharing a Spark session and the clock used to timestamp rows."""

    def __init__(self, spark: SparkSession, clock: Callable[[], datetime]) -> None:
        self._spark, self._clock = spark, clock

    def land(self, source: str, target: str, databases: str | None = None) -> DataFrame:
        """Write per-branch snapshots from source extracts or the branch databases."""
        if not databases:
            return land_extracts(self._spark, source, target)
        registry, branches = self._in_full(source, databases)
        return build_manifest(
            registry, branches, write_snapshots(registry, branches, target)
        )

    def load(
        self, source: str, warehouse: str, databases: str | None = None
    ) -> DataFrame:
        """Run a full load of the registered branches, inserting rows missing from the warehouse."""
        dwh = Warehouse(self._spark, warehouse)
        load_branches(dwh, *self._in_full(source, databases), self._clock())
        return dwh.statistics()

    def pull(
        self,
        source: str,
        warehouse: str,
        overlap: float = 24,
        databases: str | None = None,
    ) -> DataFrame:
        """Incrementally load changes since the last pull, from files or the branch databases."""
        spark = self._spark
        registry = read_registry(self._spark, source)
        if databases:
            branches = read_databases(registry, _load_connector(databases))
        else:
            branches = read_branches(spark, source)
        dwh = Warehouse(spark, warehouse)
        load_changes(dwh, registry, branches, self._clock(), timedelta(hours=overlap))
        return dwh.statistics()

    def refresh(self, warehouse: str, mart: str, period: Period | None = None) -> None:
        """Rebuild the mart for the weeks in a period, or by default for weeks with new facts."""
        dwh = self._loaded(warehouse)
        weekly_mart = Mart(self._spark, mart)
        if period:
            rows_written = weekly_mart.refresh(dwh.facts(), self._clock(), period)
        else:
            rows_written = weekly_mart.catch_up(dwh, self._clock())
        print(f"{rows_written} mart rows written")

    def nightly(
        self, source: str, warehouse: str, mart: str, databases: str | None = None
    ) -> DataFrame:
        """Load the warehouse, refresh the mart and reconcile all three layers."""
        return load_all_layers(
            *self._in_full(source, databases), warehouse, mart, self._clock()
        )

    def audit(
        self, warehouse: str, mart: str | None = None, target: str | None = None
    ) -> DataFrame:
        """Validate the warehouse, and optionally a mart against it, failing on any violation."""
        dwh = self._loaded(warehouse)
        require_no_violations(dwh.violations())
        if mart:
            output_dir = target or create_scratch_folder(self._spark, "audit")
            for violations_df in audit_mart(Mart(self._spark, mart), dwh, output_dir):
                require_no_violations(violations_df)
        return dwh.statistics()

    def compact(self, warehouse: str, megabytes: int = 128) -> None:
        """Compact the small files left by repeated loads without changing any rows or keys."""
        for name, report in compact_warehouse(
            self._loaded(warehouse), megabytes << 20
        ).items():
            print(
                f"{name}: {report.files_before} files before, {report.files_after} after"
            )

    def reverse(
        self, source: str, warehouse: str, databases: str | None = None
    ) -> None:
        """Reverse facts whose source lines were deleted, and write net weekly totals."""
        _, branches = self._in_full(source, databases)
        count = Reversals(self._loaded(warehouse)).reverse_vanished(
            branches, self._clock()
        )
        print(f"{count} facts reversed")

    def restore(
        self,
        warehouse: str,
        target: str,
        branch: str | None = None,
        period: Period | None = None,
    ) -> DataFrame:
        """Rebuild lost branch tables from the warehouse."""
        dwh = self._loaded(warehouse)
        branch_keys = _get_branch_keys(dwh, branch)
        return control_totals(
            restore_branches(dwh, target, self._clock(), period, branch_keys)
        )

    def prepare(self, branch: str, databases: str) -> None:
        """Create the six tables and their constraints in a new branch database."""
        create_tables(self._spark, _load_connector(databases)(branch))

    def push(
        self, source: str, warehouse: str, branch: str, databases: str
    ) -> DataFrame:
        """Load the output of restore into an empty branch database and list the renamed SKUs."""
        (branch_key,) = _get_branch_keys(self._loaded(warehouse), branch)
        restored = read_branches(self._spark, source).where(
            col("branch_key") == branch_key
        )
        return reopen_branch(restored, _load_connector(databases)(branch)).renamed

    def export(
        self, warehouse: str, target: str, period: Period, branch: str | None = None
    ) -> DataFrame:
        """Export a period's facts as denormalized rows with names from the dimensions."""
        dwh = self._loaded(warehouse)
        return export_facts(dwh, target, period, _get_branch_keys(dwh, branch))

    def report(
        self, report_name: str, warehouse: str, period: Period | None = None
    ) -> DataFrame:
        """Run a report or model on an existing warehouse."""
        dwh = self._loaded(warehouse)
        return run_report(report_name, dwh, self._clock().date(), period)

    def post(self, source: str, target: str) -> DataFrame:
        """Post till receipts as new sales, and count all rejected receipts to date by reason."""
        spark = self._spark
        postings = Postings(self._spark, target)
        receipts_df, lines_df = (
            read_table(spark, source, table) for table in (TILL_RECEIPT, TILL_LINE)
        )
        postings.post(
            receipts_df, lines_df, read_branches(spark, source), self._clock()
        )
        return postings.rejected_receipts.read().groupBy("reason").count()

    def merge(self, source: str, target: str) -> DataFrame:
        """Merge the product feed into the branch catalogues and write the result."""
        products_df = read_branches(self._spark, source)[PRODUCT]
        feed_df = read_table(self._spark, source, PRODUCT_FEED)
        return (
            merge_feed(products_df, feed_df, target, self._clock())
            .groupBy("action")
            .count()
        )

    def totals(self, source: str, target: str) -> DataFrame:
        """Recompute sale totals from their line items and write the updated sales."""
        return recompute_totals(
            read_branches(self._spark, source), target, self._clock()
        )

    def delete(self, source: str, target: str) -> DataFrame:
        """Apply delete requests to the branch tables and write the result."""
        requests_df = read_table(self._spark, source, DELETE_REQUEST)
        deleted_df = apply_deletes(
            requests_df, read_branches(self._spark, source), target
        )
        return deleted_df.groupBy("table_name").count()

    def repair(self, source: str, target: str) -> DataFrame:
        """Write the branch tables with duplicates merged and invalid rows quarantined."""
        log_df = repair_branches(
            read_branches(self._spark, source), target, self._clock()
        )
        return log_df.groupBy("table_name", "action").count()

    def sync(self, source: str, target: str) -> DataFrame:
        """Write the branch tables with rows that share a uid updated to the latest version."""
        log_df = sync_branches(
            read_branches(self._spark, source), target, self._clock()
        )
        return log_df.groupBy("table_name", "outcome").count()

    def generate(
        self,
        source: str,
        target: str,
        scale: float = 1.0,
        seed: int = 0,
        staples: Sequence[str] = STAPLE_KEYWORDS,
    ) -> DataFrame:
        """Generate a ready-to-load synthetic dataset modelled on the source data."""
        spark = self._spark
        spec = GenerationSpec.learned_from(read_branches(spark, source), scale, staples)
        rules_df = read_table(spark, source, CATEGORY_KEYWORD)
        generated = generate_branches(spec, rules_df, target, seed, self._clock())
        read_registry(spark, source).write.parquet(
            table_path(target, BRANCH_REGISTRY.name)
        )
        return control_totals(generated)

    def ingest(
        self,
        source: str,
        inbox: str,
        warehouse: str,
        mart: str | None = None,
        every: str | None = None,
    ) -> None:
        """Stream incoming sale lines into the fact table, and refresh the mart if one is given."""
        spark = self._spark
        job = FactStream(
            Warehouse(spark, warehouse),
            read_registry(spark, source),
            lambda: read_branches(spark, source),
            self._clock,
            Mart(spark, mart) if mart else None,
        )
        await_all(job.start(read_inbox(spark, inbox, SALE_ITEM), every))

    def stream(
        self,
        job: str,
        inbox: str,
        target: str,
        every: str | None = None,
        disorder: float | None = None,
    ) -> None:
        """Run the receipts, prices, visits or matches streaming job on incoming files."""
        job_class, tables = STREAM_JOBS[job]
        if disorder is not None and job_class is not LineMatcher:
            raise SystemExit(f"{job} takes rows however late they come")
        job_kwargs = {} if disorder is None else {"disorder": timedelta(hours=disorder)}
        streams = [read_inbox(self._spark, inbox, table) for table in tables]
        await_all(
            job_class(self._spark, target, **job_kwargs).start(*streams, every=every)
        )

    def query(self, query_name: str, source: str) -> DataFrame:
        """Run any job, check or report ad hoc on source extracts, keeping only its result."""
        return get_all_queries()[query_name](self._spark, source)

    def _in_full(
        self, source: str, databases: str | None
    ) -> tuple[DataFrame, BranchTables]:
        """Read the registry and full branch tables, from the databases if given, else extracts."""
        registry = read_registry(self._spark, source)
        if databases:
            return registry, fetch_databases(registry, _load_connector(databases))
        return registry, read_branches(self._spark, source)

    def _loaded(self, path: str) -> Warehouse:
        """Open a loaded warehouse or exit, so a mistyped path is not read as an empty one."""
        warehouse = Warehouse(self._spark, path)
        if not warehouse.runs.value():
            raise SystemExit(f"no warehouse has been loaded in {path}")
        return warehouse


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per public method of ``Commands``."""
    parser = argparse.ArgumentParser(
        prog="tillhouse", description=__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, method in vars(Commands).items():
        if name.startswith("_"):
            continue
        subparser = subparsers.add_parser(
            name, help=method.__doc__, description=method.__doc__
        )
        for parameter in list(inspect.signature(method).parameters.values())[1:]:
            options = ARGUMENTS[parameter.name]
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **options)
            else:
                subparser.add_argument(
                    f"--{parameter.name}", default=parameter.default, **options
                )
        subparser.add_argument(
            "--now", type=datetime.fromisoformat, help="run time, UTC by default"
        )
        subparser.add_argument(
            "--output", help="write the result here instead of showing its start"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand and display its result or write it as Parquet."""
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    command, now, output = (
        arguments.pop(name) for name in ("command", "now", "output")
    )
    if arguments.get("period"):
        try:
            arguments["period"] = Period(*arguments["period"])
        except ValueError as error:
            parser.error(str(error))

    session = spark or build_session(f"tillhouse {command}")
    commands = Commands(session, lambda: now or datetime.now(timezone.utc))
    result = getattr(commands, command)(**arguments)
    if result is not None and output:
        result.write.parquet(output)
    elif result is not None:
        result.orderBy(*result.columns).show(MAX_DISPLAY_ROWS, truncate=False)


def _load_connector(settings_file: str) -> Callable[[str], BranchDatabase]:
    """Return a ``BranchDatabase`` factory. Settings come from a file to avoid exposing passwords."""
    template = Path(settings_file).read_text(encoding="utf-8")
    return lambda name: BranchDatabase(
        **json.loads(template.replace("{database}", name))
    )


def _get_branch_keys(
    warehouse: Warehouse, database_name: str | None
) -> list[int] | None:
    if database_name is None:
        return None
    keys = warehouse.branch_keys(database_name)
    if not keys:
        raise SystemExit(f"no registered branch has the database name {database_name}")
    return keys

"""Sale totals. Branches do not maintain ``in_total``, so revenue always comes from sale lines."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, zeroifnull

from tillhouse.functions.money import cast_revenue, line_total
from tillhouse.model.branch import SALE_JOIN_KEY, ROW_KEY, SALE, SALE_ITEM
from tillhouse.operators.conform import conform_to_schema
from tillhouse.operators.integrity import out_of_bounds, require_no_violations
from tillhouse.operators.updates import update_from
from tillhouse.runtime.scratch import checkpoint
from tillhouse.sources.branches import BranchTables, get_extract_name
from tillhouse.sources.files import write_tables


def aggregate_sale_totals(lines: DataFrame) -> DataFrame:
    """Compute ``line_count`` and ``lines_total`` over each sale's distinct lines, of any sign."""
    amounts = lines.select(
        *SALE_JOIN_KEY, "id", line_total().alias("line_total")
    ).distinct()
    return amounts.groupBy(*SALE_JOIN_KEY).agg(
        count("*").alias("line_count"), F.sum("line_total").alias("lines_total")
    )


def recompute_totals(
    branches: BranchTables, target_dir: str, now: datetime
) -> DataFrame:
    """Recompute sale totals, write the sales to an empty directory, and return them.

    Sales without lines are left unchanged. A total that overflows its column raises
    ``ConstraintError`` before anything is written.
    """
    totals = aggregate_sale_totals(branches[SALE_ITEM])
    updates = totals.selectExpr(
        "branch_key", "sale_id AS id", "lines_total AS in_total"
    )
    sales = checkpoint(update_from(branches[SALE].distinct(), updates, ROW_KEY, now))
    require_no_violations(out_of_bounds(sales, SALE, ROW_KEY))
    name = get_extract_name(SALE)
    return write_tables(
        sales.sparkSession, target_dir, {name: conform_to_schema(sales, SALE)}
    )[name]


def find_total_mismatches(branches: BranchTables) -> DataFrame:
    """Return sales whose header and line totals differ, with ``difference`` and ``finding``."""
    finding_expr = """CASE
        WHEN line_count = 0 THEN 'no_lines' WHEN in_total = 0 THEN 'never_set' ELSE 'mismatch'
    END"""
    return (
        branches.as_parent(SALE, "in_total")
        .join(aggregate_sale_totals(branches[SALE_ITEM]), list(SALE_JOIN_KEY), "left")
        .withColumns(
            {
                "line_count": zeroifnull("line_count"),
                "lines_total": cast_revenue("lines_total"),
            }
        )
        .where("in_total != lines_total")
        .withColumns(
            {
                "difference": cast_revenue(expr("in_total - lines_total")),
                "finding": expr(finding_expr),
            }
        )
    )

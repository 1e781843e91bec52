"""Build sales facts from sale lines and record a reason for each skipped line.

A line is eligible if its branch is registered, its quantity is positive, its price is not negative
and its product, its sale and that sale's customer exist in its branch. Eligible lines are
deduplicated by uid, keeping the first in order of precedence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, isnotnull, lit, when

from tillhouse.functions.money import line_total
from tillhouse.functions.uids import pack_uids, unpack_uids
from tillhouse.model.branch import (
    CUSTOMER_JOIN_KEY,
    PRODUCT_JOIN_KEY,
    SALE_JOIN_KEY,
    CUSTOMER,
    LINE_CHECKS,
    PRODUCT,
    ROW_KEY,
    SALE,
    SALE_ITEM,
)
from tillhouse.model.star import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SALE,
    FACT_SALES,
    SKIPPED_LINE,
)
from tillhouse.model.table import Table
from tillhouse.operators.conform import conform_to_schema
from tillhouse.operators.joins import (
    broadcast_if_small,
    flag_possible_matches,
    flag_possible_duplicates,
    lookup_join,
    lookup_join_by_id,
    prefilter_by_keys,
)
from tillhouse.operators.ordered import NumberedRows, number_rows
from tillhouse.operators.pruning import prune_by_key_ranges
from tillhouse.operators.sets import drop_duplicate_rows, first_per_key, union_all
from tillhouse.runtime.concurrency import run_concurrently
from tillhouse.runtime.scratch import materialize_to_parquet, temporary_table
from tillhouse.sources.branches import BranchTables

RETRYABLE_REASONS = ("missing_sale", "missing_customer", "missing_product")
"""Lines skipped for these reasons may become eligible once the missing parent row arrives."""

_LINE_UID_KEY = ("sale_item_uid",)


class LineParents(NamedTuple):
    """Parent lookup tables for sale lines, with one row per local id.

    Customers are pre-joined to sales, and surrogate keys are added to these two tables, so the
    much larger sale line table needs two joins instead of six. ``has_customer`` is null for a
    sale whose customer is missing.
    """

    sales: DataFrame
    products: DataFrame

    @classmethod
    def of(
        cls,
        branches: BranchTables,
        add_dimension_key: Callable[[DataFrame, Table], DataFrame] | None = None,
    ) -> LineParents:
        """Build the lookup tables, optionally adding surrogate keys with ``add_dimension_key``."""
        sales = branches.as_parent(SALE, "customer_id", "sale_uid", "sale_date")
        customers = branches.as_parent(CUSTOMER, "customer_uid", "true AS has_customer")
        products = branches.as_parent(PRODUCT, "product_uid", "source_system")
        if add_dimension_key:
            # Carry source_system on sales so that the other lookups hold only numeric columns.
            raw_sales = branches[SALE].withColumnRenamed("id", "sale_id")
            sales_with_source = raw_sales.select(*sales.columns, "source_system")
            sales = add_dimension_key(
                drop_duplicate_rows(sales_with_source, SALE_JOIN_KEY), DIM_SALE
            )
            customers = add_dimension_key(customers, DIM_CUSTOMER).drop("customer_uid")
            products = add_dimension_key(products, DIM_PRODUCT).drop(
                "product_uid", "source_system"
            )
        return cls(lookup_join_by_id(sales, customers, CUSTOMER_JOIN_KEY), products)


@contextmanager
def parents_of(
    source: BranchTables,
    lines: DataFrame,
    *links: DataFrame,
    tie_breakers: Sequence[str] = (),
) -> Iterator[BranchTables]:
    """Yield ``source`` with its sales, customers and products prefiltered for a small batch.

    The filter is approximate, so unreferenced rows may remain. The latest version of each row is
    kept, by ``modified_date`` and then ``tie_breakers``. Local ids are mostly increasing, so range
    pruning on the batch's ids skips most of each table.
    """
    with ExitStack() as stack:

        def load_referenced_rows(parent: Table, *children: DataFrame) -> DataFrame:
            key_exprs = ("branch_key", f"{parent.name}_id AS id")
            ids = union_all(child.selectExpr(*key_exprs) for child in children)
            candidates = prefilter_by_keys(
                prune_by_key_ranges(source[parent], ids, "id"), ids, ROW_KEY
            )
            newest_first = [*map(desc, ("modified_date", *tie_breakers))]
            latest = unpack_uids(
                first_per_key(pack_uids(candidates), ROW_KEY, newest_first)
            )
            return stack.enter_context(temporary_table(latest))

        def load_sales_and_customers() -> tuple[DataFrame, DataFrame]:
            sales = load_referenced_rows(SALE, lines)
            return sales, load_referenced_rows(CUSTOMER, sales)

        (sales, customers), products = run_concurrently(
            lines.sparkSession,
            load_sales_and_customers,
            lambda: load_referenced_rows(PRODUCT, lines, *links),
        )
        yield source.replace(sale=sales, customer=customers, product=products)


def join_line_parents(lines: DataFrame, parents: LineParents) -> DataFrame:
    """Inner join already deduplicated lines to their product and sale."""
    with_product = lookup_join(
        lines.drop("source_system"), parents.products, PRODUCT_JOIN_KEY
    )
    return lookup_join(with_product, parents.sales, SALE_JOIN_KEY)


def select_facts(
    lines: DataFrame, parents: LineParents, precedence: Sequence[str] = ROW_KEY
) -> DataFrame:
    """Return one eligible line per uid, with its parents' columns and its ``line_total``.

    Only lines whose uid may be duplicated are shuffled for deduplication.
    """
    parents = parents._replace(
        sales=parents.sales.where("has_customer").drop("has_customer")
    )
    valid_lines = lines.where(" AND ".join(check.condition for check in LINE_CHECKS))
    flagged = flag_possible_duplicates(
        valid_lines.drop("source_system"), _LINE_UID_KEY, "has_rivals"
    )
    unique_lines = join_line_parents(flagged.where("NOT has_rivals"), parents)
    possible_duplicates = join_line_parents(
        flagged.where("has_rivals").distinct(), parents
    )
    facts = unique_lines.union(
        first_per_key(possible_duplicates, _LINE_UID_KEY, precedence)
    )
    return facts.drop("has_rivals").withColumn("line_total", line_total())


def build_facts_from_branches(branches: BranchTables) -> DataFrame:
    """Build full-load facts directly from registered branches, with uids but no surrogate keys."""
    return select_facts(
        branches[SALE_ITEM].drop("modified_date"), LineParents.of(branches)
    )


@contextmanager
def pending_lines(lines: DataFrame, stored_facts: DataFrame) -> Iterator[DataFrame]:
    """Yield the lines not yet stored; ``uid_taken`` flags uid conflicts with a stored fact.

    The stored facts are scanned once, and only lines whose uid may match one are shuffled.
    """
    lines = lines.select(*SALE_ITEM.as_delivered().columns)
    stored_uids = stored_facts.selectExpr(
        "sale_item_uid", "(branch_key, source_id AS id) AS _holder"
    )
    with temporary_table(stored_uids) as uid_lookup:
        flagged = flag_possible_matches(lines, uid_lookup, _LINE_UID_KEY, "uid_taken")
        possible_conflicts = (
            lookup_join(
                flagged.where("uid_taken").distinct(), uid_lookup, _LINE_UID_KEY, "left"
            )
            .where("NOT (_holder <=> (branch_key, id))")
            .withColumn("uid_taken", isnotnull("_holder"))
        )
        with temporary_table(possible_conflicts.drop("_holder")) as checked:
            yield flagged.where("NOT uid_taken").unionByName(checked)


def validate_lines(pending: DataFrame, parents: LineParents) -> DataFrame:
    """Return the distinct lines with their parents' columns and a skip ``reason`` (null if eligible).

    Together, ``assign_fact_keys`` and ``get_skipped_lines`` account for every line of the result.
    The lines' uids are returned packed.
    """
    flagged = pack_uids(
        flag_possible_duplicates(
            pending.drop("source_system"), _LINE_UID_KEY, "has_rivals"
        )
    )
    lines = flagged.where("NOT has_rivals").union(
        flagged.where("has_rivals").distinct()
    )
    products = parents.products.selectExpr("*", "true AS has_product")
    lines = lookup_join_by_id(lines, products, PRODUCT_JOIN_KEY)
    lines = lookup_join(
        lines, parents.sales.selectExpr("*", "true AS has_sale"), SALE_JOIN_KEY, "left"
    )
    reason_expr = """CASE
        WHEN (quantity > 0) IS NOT TRUE THEN 'bad_quantity'
        WHEN (unit_price >= 0) IS NOT TRUE THEN 'bad_price'
        WHEN has_sale IS NULL THEN 'missing_sale'
        WHEN has_customer IS NULL THEN 'missing_customer'
        WHEN has_product IS NULL THEN 'missing_product'
        WHEN uid_taken THEN 'duplicate_uid'
    END"""
    validated = lines.withColumn("reason", expr(reason_expr))
    return validated.drop("has_sale", "has_customer", "has_product", "uid_taken")


def assign_fact_keys(
    validated: DataFrame, key_offset: int, precedence: Sequence[str] = ROW_KEY
) -> tuple[NumberedRows, DataFrame]:
    """Assign a surrogate key to the first eligible line per uid; return facts and skip candidates.

    Numbering by date clusters the facts for date range filters. Skip candidates go through the
    same sort with a null date, which puts them ahead of all facts. This avoids materializing every
    validated line just to read those few again.
    """
    key = FACT_SALES.primary_key
    deduplicated = first_per_key(
        validated.where("reason IS NULL AND has_rivals"), _LINE_UID_KEY, precedence
    )
    lines = validated.selectExpr("*", "reason IS NULL AND NOT has_rivals AS is_fact")
    lines = lines.union(deduplicated.selectExpr("*", "true AS is_fact"))
    local_ids = {
        name: when(~col("is_fact"), col(name)) for name in ("sale_id", "product_id")
    }
    lines = lines.withColumns(
        {**local_ids, "sale_date": expr("if(is_fact, sale_date, NULL)")}
    )
    order_by = ("sale_date", "is_fact", *_LINE_UID_KEY, *ROW_KEY)
    rows, row_count = number_rows(
        lines.drop("customer_id", "line_total"), order_by, key, key_offset
    )
    skip_candidates = rows.where("NOT is_fact")
    candidate_count = skip_candidates.count()
    facts = rows.where("is_fact").withColumn(key, col(key) - candidate_count)
    return NumberedRows(facts, row_count - candidate_count), skip_candidates


def get_skipped_lines(
    validated: DataFrame, precedence: Sequence[str] = ROW_KEY
) -> DataFrame:
    """Return the lines that do not become facts, each with its ``reason``."""
    candidates = validated.where("reason IS NULL AND has_rivals")
    duplicates = candidates.join(
        first_per_key(candidates, _LINE_UID_KEY, precedence), list(ROW_KEY), "left_anti"
    )
    duplicates = duplicates.withColumn("reason", lit("duplicate_uid"))
    skipped = validated.where("reason IS NOT NULL").unionByName(duplicates)
    return conform_to_schema(unpack_uids(skipped), SKIPPED_LINE)


def get_retryable_lines(skipped: DataFrame) -> DataFrame:
    """Return the lines last skipped for a missing parent; some may have been loaded since."""
    latest = first_per_key(skipped, ROW_KEY, [desc("load_run"), desc("modified_date")])
    return latest.where(col("reason").isin(*RETRYABLE_REASONS))


def find_full_load_skipped_lines(
    branches: BranchTables, registry: DataFrame
) -> DataFrame:
    """Return every line that a full load would skip, including those of unregistered branches."""
    registered = branches.registered_in(registry)
    branch_keys = broadcast_if_small(registry.select("branch_key"))
    unregistered = lookup_join(
        branches[SALE_ITEM], branch_keys, ["branch_key"], "left_anti"
    ).distinct()
    unregistered = conform_to_schema(
        unregistered.withColumn("reason", lit("unregistered_branch")), SKIPPED_LINE
    )
    lines = registered[SALE_ITEM].withColumn("uid_taken", lit(False))
    validated = validate_lines(lines, LineParents.of(registered))
    skip_candidates = materialize_to_parquet(
        validated.where("reason IS NOT NULL OR has_rivals")
    )
    return unregistered.union(get_skipped_lines(skip_candidates))

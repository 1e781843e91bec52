"""Read access to the persisted warehouse."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, explode, lit

from tillhouse.functions.uids import pack_uids, unpack_uids
from tillhouse.model.branch import uid_column
from tillhouse.model.period import Period
from tillhouse.model.star import (
    DIM_BRANCH,
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_PRODUCT_CATEGORY,
    DIM_SALE,
    FACT_SALES,
    STAR_TABLES,
    WAREHOUSE_TABLES,
)
from tillhouse.model.table import Table
from tillhouse.operators.integrity import violations
from tillhouse.operators.joins import lookup_join, prefilter_by_keys
from tillhouse.operators.sets import union_all
from tillhouse.sources.stored import AppendOnlyTable, MonotonicCounter
from tillhouse.sources.uid_index import UidIndex

# Tables that grow with sales volume, mapped to the columns that a load looks up by uid.
INDEXED_COLUMNS = {
    DIM_CUSTOMER: ("customer_key",),
    DIM_PRODUCT: ("product_key",),
    DIM_SALE: ("sale_key",),
    FACT_SALES: ("branch_key", "source_id"),
}


class Warehouse:
    """An append-only star schema under one root directory. Unwritten tables read as empty."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.runs = MonotonicCounter(spark, f"{root}/_runs")
        self.tables = {
            table: AppendOnlyTable(spark, root, table) for table in WAREHOUSE_TABLES
        }
        self.indexes = {
            table: UidIndex(self.tables[table], columns)
            for table, columns in INDEXED_COLUMNS.items()
        }

    def read(self, table: Table) -> DataFrame:
        return self.tables[table].read()

    def holders(self, table: Table, df: DataFrame, few: bool) -> DataFrame:
        """Return a superset of the stored rows whose uid appears in ``df``.

        Set ``few`` when ``df`` is small to use the table's uid index, if it has one.
        """
        if few and table in INDEXED_COLUMNS:
            return self.indexes[table].find(df)
        return self.read(table)

    def with_key(self, df: DataFrame, dimension: Table, few: bool = False) -> DataFrame:
        """Add the dimension's surrogate key by uid, packed or not, dropping unmatched rows."""
        uid = uid_column(dimension)
        keys = self.holders(dimension, unpack_uids(df), few).select(
            uid, dimension.primary_key
        )
        is_packed = (uid, "binary") in df.dtypes
        return lookup_join(df, pack_uids(keys) if is_packed else keys, [uid])

    def with_attributes(
        self, df: DataFrame, dimension: Table, *columns: str, few: bool = False
    ) -> DataFrame:
        """Add the given dimension columns by joining on the surrogate key.

        Set ``few`` when ``df`` is relatively small to prefilter the dimension before the shuffle.
        """
        join_key = [dimension.primary_key]
        dim_df = self.read(dimension).select(*join_key, *columns)
        return lookup_join(
            df, prefilter_by_keys(dim_df, df, join_key) if few else dim_df, join_key
        )

    def branch_keys(self, database_name: str) -> list[int]:
        """Return a list containing the branch's key, or an empty list if it is not registered."""
        matches = self.read(DIM_BRANCH).where(col("database_name") == database_name)
        return [row.branch_key for row in matches.take(1)]

    def facts(
        self, period: Period | None = None, branch_keys: Sequence[int] | None = None
    ) -> DataFrame:
        """Return the stored facts, optionally filtered by period and branch."""
        facts = self.read(FACT_SALES)
        if period:
            facts = filter_facts_by_periods(facts, period)
        if branch_keys is not None:
            facts = facts.where(col("branch_key").isin(list(branch_keys)))
        return facts

    def with_uids(self, facts: DataFrame) -> DataFrame:
        """Add the customer and product uids that the reports expect to stored facts."""
        facts = pack_uids(facts)
        for dimension in (DIM_CUSTOMER, DIM_PRODUCT):
            uids = self.read(dimension).select(
                dimension.primary_key, uid_column(dimension)
            )
            facts = lookup_join(facts, pack_uids(uids), [dimension.primary_key])
        return unpack_uids(facts)

    def bridge(self) -> DataFrame:
        """Return the product-category bridge table with both uids."""
        links = self.with_attributes(
            self.read(DIM_PRODUCT_CATEGORY), DIM_PRODUCT, "product_uid"
        )
        return self.with_attributes(links, DIM_CATEGORY, "category_uid")

    def statistics(self) -> DataFrame:
        """Return ``row_count`` and ``added_by_last_run`` for each star schema table."""
        table_names = explode(lit([table.name for table in STAR_TABLES])).alias(
            "table_name"
        )
        table_dfs = [
            self.read(table).selectExpr(f"'{table.name}' AS table_name", "load_run")
            for table in STAR_TABLES
        ]
        return (
            union_all([*table_dfs, self.spark.range(1).select(table_names)])
            .groupBy("table_name")
            .agg(
                count("load_run").alias("row_count"),
                count_if(col("load_run") == self.runs.value()).alias(
                    "added_by_last_run"
                ),
            )
        )

    def violations(self) -> DataFrame:
        """Return all constraint violations in the stored star schema; there should be none."""
        return union_all(
            violations(self.read(table), table, self.read) for table in STAR_TABLES
        )


def filter_facts_by_periods(facts: DataFrame, *periods: Period) -> DataFrame:
    """Filter stored facts to any of the periods, pruning quarter partitions, then row groups."""

    def build_range_filter(column: str, to_key: Callable[[date], int]) -> str:
        ranges = (
            f"{column} BETWEEN {to_key(period.start)} AND {to_key(period.end)}"
            for period in periods
        )
        return " OR ".join(ranges) or "false"

    quarter_filter = build_range_filter(
        "sale_quarter", lambda day: day.year * 10 + (day.month + 2) // 3
    )
    date_filter = build_range_filter(
        "sale_date_key", lambda day: day.year * 10_000 + day.month * 100 + day.day
    )
    return facts.where(f"({quarter_filter}) AND ({date_filter})")

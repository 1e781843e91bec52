"""Builders for small test deliveries. All names and values are synthetic."""

import random
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.model import feeds
from tillhouse.model.branch import BRANCH_TABLES
from tillhouse.sources.branches import get_extract_name

Delivery = dict[str, list[tuple]]

TABLES = {
    **{get_extract_name(table): table.as_delivered() for table in BRANCH_TABLES},
    **{
        table.name: table
        for table in (
            feeds.BRANCH_REGISTRY,
            feeds.CATEGORY_KEYWORD,
            feeds.PRODUCT_FEED,
            feeds.TILL_RECEIPT,
            feeds.TILL_LINE,
            feeds.DELETE_REQUEST,
        )
    },
}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(20,4)": pa.decimal128(20, 4),
}

WEST, EAST = 1, 2


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def arrow_table(ddl: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema. Decimals may be given as strings."""
    rows, columns = list(rows), {}
    for index, (name, spark_type) in enumerate(
        column.split() for column in ddl.split(", ")
    ):
        values = [row[index] for row in rows]
        if spark_type.startswith("decimal"):
            values = [None if value is None else Decimal(value) for value in values]
        columns[name] = pa.array(values, ARROW_TYPES[spark_type])
    return pa.table(columns)


def write_delivery(directory: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all twelve tables as Parquet, leaving omitted ones empty. Rows follow schema order."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, table in TABLES.items():
        data = arrow_table(table.ddl, tables.get(name, []))
        pq.write_table(data, directory / f"{name}.parquet", row_group_size=10_000)
    return str(directory)


def two_shops() -> Delivery:
    """Build a two-branch delivery small enough to verify by hand.

    The branches share the customer "bo" and have overlapping ids.
    """
    opened_at = at("2023-01-01")
    sales = [
        (1, WEST, 1, at("2023-01-01 23:59:59"), "0", "w1"),
        (2, WEST, 1, at("2023-01-02 00:00:00"), "0", "w2"),
        (3, WEST, 2, at("2024-12-30 10:00:00"), "0", "w3"),
        (4, WEST, 2, at("2024-02-29 12:00:00"), "7", "w4"),
        (5, WEST, 2, at("2023-01-08 12:00:00"), "0", "w5"),
        (1, EAST, 2, at("2023-01-02 09:00:00"), "0", "e1"),
    ]
    sale_times = {(sale[0], sale[1]): sale[3] for sale in sales}
    sale_items = [
        (1, WEST, 1, 1, 2, "80.00", "w1a"),
        (2, WEST, 2, 1, 1, "75.50", "w2a"),
        (3, WEST, 2, 1, 3, "70.00", "w2b"),
        (4, WEST, 3, 2, 1, "19000.00", "w3a"),
        (5, WEST, 5, 1, 1, "0.00", "w5a"),
        (1, EAST, 1, 1, 4, "85.00", "e1a"),
    ]
    return {
        "branch_registry": [
            (WEST, "West", "shop_west", None, None),
            (EAST, "East", "shop_east", "Dunmere", "Coast"),
        ],
        "branch_customer": [
            (1, WEST, "Ada", "ada", opened_at),
            (2, WEST, "Bo", "bo", opened_at),
            (1, EAST, "Cy", "cy", opened_at),
            (2, EAST, "Bo East", "bo", opened_at),
        ],
        "branch_product": [
            (1, WEST, "A", "Milk", "80", "west milk", opened_at),
            (2, WEST, "B", "Phone", "20000", "phone", opened_at),
            (3, WEST, "C", "Lamp", "300", "lamp", opened_at),
            (1, EAST, "A", "Milk", "85", "east milk", opened_at),
        ],
        "branch_category": [
            (1, WEST, "Food", "west food", opened_at),
            (2, WEST, "Devices", "devices", opened_at),
            (3, WEST, "Offers", "offers", opened_at),
            (1, EAST, "Food", "east food", opened_at),
        ],
        "branch_product_category": [
            (1, WEST, 1, 1, "link 1", opened_at),
            (2, WEST, 1, 3, "link 2", opened_at),
            (3, WEST, 2, 2, "link 3", opened_at),
            (4, WEST, 3, 2, "link 4", opened_at),
            (1, EAST, 1, 1, "link 5", opened_at),
        ],
        "branch_sale": [(*sale, sale[3]) for sale in sales],
        "branch_sale_item": [
            (*item, sale_times[item[2], item[1]]) for item in sale_items
        ],
    }


def edge_case_delivery(seed: int) -> Delivery:
    """Generate a random delivery with a high rate of edge cases.

    It contains colliding uids, SKUs and names, orphaned foreign keys, duplicate rows, and
    timestamps and amounts on the boundaries that the jobs check.
    """
    rng = random.Random(seed)
    choice = rng.choice
    branches = [1, 2, 3, 4, 6]
    boundary_times = (
        """2022-12-25 2023-01-01 2024-01-01 2024-03-10T07:00 2024-07-01 2024-11-03T06:00
        2024-12-16 2025-01-01 2025-01-06 2025-01-20 2025-02-15 2025-07-01 2025-08-15 2025-10-01
        2025-11-24 2026-01-05""".split()
    )
    offsets = [
        timedelta(minutes=minutes) for minutes in (0, 10, 30, 60, 24 * 60, 168 * 60)
    ]
    skus = [
        "4006381333931",
        "4006381333932",
        "4006381333931 ",
        "4006381333931\n",
        "٤" * 13,
    ]
    skus += ["", "a"]
    skus += [f"sku {number}" for number in range(40)]
    names = ["Tea", "TEAPOT", "green  tea", "Квас", "Pâté", "", "x" * 50, "🎁" * 50]
    amounts = [
        "0",
        "0.01",
        "499.99",
        "500",
        "10000",
        "10000.01",
        "12.34",
        "77.70",
        "-0.01",
    ]
    # Deliberately mix malformed prices with valid ones.
    feed_prices = [
        None,
        "",
        " 7 ",
        "7\n",
        "\t7",
        "+1.005",
        "-0.004",
        "-0.005",
        "1e3",
        "1,5",
        ".5",
    ]
    feed_prices += [
        "5.",
        "9999999999.994",
        "9999999999.995",
        "9" * 45,
        "0" * 45 + "1",
        "٣",
    ]
    feed_prices += ["0." + "0" * 50 + "9", "1.00" + "4" * 50] + ["7", "7.00", "8.5"] * 8
    till_quantities = [
        0,
        -(2**31),
        -(2**31) - 1,
        2**31 - 1,
        2**31,
        2**62,
        *[1, 2, 101] * 12,
    ]
    till_prices = [
        "-0.004",
        "-0.005",
        "9999999999.994",
        "9999999999.995",
        *["1.005", "0"] * 9,
    ]

    def add_jitter(timestamp: datetime) -> datetime:
        return (
            timestamp
            + choice([-1, 1]) * choice(offsets)
            + timedelta(microseconds=choice([-1, 0, 0, 1]))
        )

    def random_time() -> datetime:
        return add_jitter(at(choice(boundary_times)))

    def random_uid(prefix: str, cardinality: int) -> str:
        return str(
            uuid.uuid5(uuid.NAMESPACE_OID, f"{prefix}{rng.randrange(cardinality)}")
        )

    def to_local_id(branch: int, number: int) -> int:
        return number + (2**40 if branch == 4 else 0)

    def random_fk(branch: int, max_id: int) -> int:
        return to_local_id(
            branch, choice([1, rng.randint(1, max_id), rng.randint(1, max_id + 1)])
        )

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.05 else value

    def generate_rows(count: int, make_values) -> list[tuple]:
        return [
            (to_local_id(branch, number), branch, *make_values(branch), random_time())
            for branch in branches
            for number in range(1, count + 1)
            if number == 1 or rng.random() > 0.05
        ]

    sales = generate_rows(
        70,
        lambda b: (
            random_fk(b, 20),
            random_time(),
            choice(amounts),
            random_uid("sale", 500),
        ),
    )
    sale_entry_times = {(sale[0], sale[1]): sale[-1] for sale in sales}
    sale_items = generate_rows(
        450,
        lambda b: (
            random_fk(b, 70),
            random_fk(b, 50),
            choice([-1, 0, *range(1, 9)]),
            choice(amounts),
            random_uid("l", 6000),
        ),
    )
    receipts = [(number, choice(branches), random_time()) for number in range(1, 120)]
    tables = {
        "branch_customer": generate_rows(
            20,
            lambda b: (
                "".join(rng.choices("aAб🎁 ", k=rng.randint(0, 4))),
                random_uid("buyer", 120),
            ),
        ),
        "branch_product": generate_rows(
            50,
            lambda b: (
                choice([*skus, *map(str, range(200))]),
                choice(names),
                choice(amounts),
                random_uid("p", 300),
            ),
        ),
        "branch_category": generate_rows(
            5,
            lambda b: (choice(["Tea", "tea", "Food", "Gift"]), random_uid("kind", 20)),
        ),
        "branch_product_category": generate_rows(
            60, lambda b: (random_fk(b, 50), random_fk(b, 5), random_uid("link", 400))
        ),
        "branch_sale": sales,
        "branch_sale_item": [
            (
                *item[:-1],
                add_jitter(
                    choice(
                        [item[-1], sale_entry_times.get((item[2], item[1]), item[-1])]
                    )
                ),
            )
            for item in sale_items
        ],
        "product_feed": [
            (
                number,
                choice([*branches, 77]),
                maybe_null(choice([skus[0], choice(skus)])),
                maybe_null(choice([*names, "x" * 51])),
                choice(feed_prices),
                random_time(),
                maybe_null('a "remark"\n'),
            )
            for number in range(600)
        ],
        "till_receipt": [
            (
                number,
                branch,
                maybe_null(random_fk(branch, 20)),
                maybe_null(timestamp),
                add_jitter(timestamp),
                None,
            )
            for number, branch, timestamp in receipts[5:]
        ],
        "till_line": [
            (
                number,
                line_no,
                maybe_null(random_fk(branch, 50)),
                maybe_null(choice(till_quantities)),
                maybe_null(choice(till_prices)),
            )
            for number, branch, _ in receipts
            for line_no in range(1, rng.randint(1, 4))
        ],
        "delete_request": [
            (
                rng.randrange(90),
                b,
                *(
                    choice([None, None, random_fk(b, max_id)])
                    for max_id in (70, 50, 20, 5)
                ),
                random_time(),
            )
            for b in branches * 24
        ],
    }
    for table in tables.values():
        table += rng.sample(table, len(table) // 8) + table[:1] * 20
        rng.shuffle(table)
    tables["branch_registry"] = [
        (1, "Market", "shop_hall", None, None),
        (2, "Market", "shop_quay", "Dunmere", "Coast"),
        (4, "O'Лавка", "shop_ridge", None, "Coast"),
        (6, "Depot", "shop_depot", None, "unknown"),
        (9, "Not open yet", "shop_gate", None, "Fens"),
    ]
    keywords = ["TEA", "pot", "n  t", "квас", "PÂ", "🎁", "teapots", ".*"]
    tables["category_keyword"] = [
        (
            number,
            choice([1, 2]),
            keyword,
            choice(["Tea", "Food", "Gift"]),
            number % 2 == 0,
        )
        for number, keyword in enumerate(keywords)
    ]
    return tables

from datetime import date

import pytest

from tests.comparison import sorted_rows
from tests.deliveries import WEST, at
from tillhouse.model.branch import SALE
from tillhouse.model.period import Period
from tillhouse.model.star import STAR_TABLES
from tillhouse.plans.export import export_facts
from tillhouse.plans.load import load_warehouse

YEAR_2024 = Period(date(2024, 1, 1), date(2024, 12, 31))


def test_export_filters_by_inclusive_date_range_and_branch(loaded_shops, tmp_path):
    period = Period(date(2023, 1, 2), date(2023, 1, 8))
    exported = export_facts(loaded_shops, str(tmp_path), period, [WEST])
    assert sorted_rows(exported, "sale_item_uid", "sale_number", "customer_name") == [
        ("w2a", "SALE-2", "Ada"),
        ("w2b", "SALE-2", "Ada"),
        ("w5a", "SALE-5", "Bo"),
    ]

import calendar
import uuid
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import array, col, explode, lit

from tests.comparison import sorted_rows
from tests.deliveries import at
from tillhouse.functions import dates, identifiers
from tillhouse.functions.dice import DeterministicRandom
from tillhouse.model.period import Period


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Kiritimati"])
def test_dates_and_formatted_timestamps_are_utc_in_any_session_timezone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    timestamps = [
        "1969-12-31 23:59:59.999999",
        "2024-03-10 02:30:00",
        "2024-12-31 23:59:59.5",
    ]
    timestamps_df = session.range(1).select(
        explode(array(*map(dates.instant, map(at, timestamps))))
    )
    result_df = timestamps_df.select(
        dates.to_utc_date("col"), dates.format_utc_timestamp("col")
    )
    assert sorted_rows(result_df) == [(at(ts).date(), ts[:19]) for ts in timestamps]


def test_calendar_columns_match_python_datetime(spark):
    dates_df = spark.range(2200).selectExpr("date_add(DATE '2020-12-20', int(id)) AS d")
    for row in dates_df.withColumns(dates.day_attributes("d")).collect():
        assert row.date_key == int(row.d.strftime("%Y%m%d"))
        assert (row.weekday, row.is_weekend) == (
            row.d.isoweekday(),
            row.d.weekday() > 4,
        )
        assert row.month_name == calendar.month_name[row.d.month].ljust(9)
        assert row.weekday_name == calendar.day_name[row.d.weekday()].ljust(9)
    for row in dates_df.withColumns(dates.week_attributes("d")).collect():
        year, week, _ = row.d.isocalendar()
        assert (row.week_key, row.year, row.iso_week) == (year * 100 + week, year, week)
        assert row.week_start_date == date.fromisocalendar(year, week, 1)
        assert row.week_end_date == row.week_start_date + timedelta(days=6)


def test_period_expands_to_full_weeks_and_rejects_end_before_start():
    sunday = date(2023, 1, 1)
    monday = date(2023, 1, 2)
    assert Period(sunday, monday).mondays() == [date(2022, 12, 26), monday]
    assert len(Period(sunday, date(2025, 12, 31)).mondays()) == 158
    with pytest.raises(ValueError):
        Period(monday, sunday)


def test_stable_uids_are_distinct_uuids_across_keys_and_namespaces(spark):
    keys_df = spark.sql("VALUES (1, 12), (11, 2) AS keys(a, b)")
    uids = sorted_rows(
        keys_df.select(
            *(identifiers.stable_uid(namespace, "a", "b") for namespace in "xy")
        )
    )
    parsed_uids = {uuid.UUID(value) for row in uids for value in row}
    assert len(parsed_uids) == 4 and {uid.version for uid in parsed_uids} == {8}


def test_sale_number_round_trips(spark):
    sale_number = identifiers.sale_number(lit(2**40))
    result_df = spark.range(1).select(
        sale_number, identifiers.parse_sale_number(sale_number)
    )
    assert sorted_rows(result_df) == [(f"SALE-{2**40}", 2**40)]


def test_barcodes_have_a_valid_check_digit(spark):
    for (code,) in sorted_rows(
        spark.range(500).select(identifiers.barcode(col("id") * 987_654_321))
    ):
        assert len(code) == 13
        assert (sum(map(int, code[::2])) + 3 * sum(map(int, code[1::2]))) % 10 == 0


def test_random_values_are_uniform_and_independent_across_salts_and_seeds(spark):
    rng = DeterministicRandom(1, ["id"])
    columns = [
        rng.uniform("a"),
        rng.uniform("b"),
        DeterministicRandom(2, ["id"]).uniform("a"),
    ]
    samples = np.array(
        spark.range(20_000).select(*columns, rng.between("c", 4, 7)).collect()
    )
    assert np.abs(np.corrcoef(samples.T) - np.eye(4)).max() < 0.03
    assert np.abs(np.histogram(samples[:, 0], 10, (0, 1))[0] - 2000).max() < 200
    assert set(samples[:, 3]) == {4, 5, 6, 7}

"""A hand-sized shop with namesakes, ties, NULLs, year boundaries, a one-cent
gap, an order without lines and an order without a user. All rows are made up
for the test; the expected answers were worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from shoplake.plans import products
from tests.helpers import shop_from_rows

T = dt.datetime


@pytest.fixture(scope="module")
def shop(spark):
    payload = '[{"slug": "tools", "name": "Tools"}, {"slug": "toys", "name": "Toys"}]'
    return shop_from_rows(
        spark,
        countries=[("AA", "Aland", "X", 1)],
        categories=[(1, "tools", None), (2, "toys", ""), (3, "misc", None)],
        payloads=[(1, T(2025, 1, 1), payload)],
        regions=[("AA", "X", "EMEA", 3)],
        users=[(1, "Ana", "a1@example.com", None, None), (2, "Ana", "a2@example.com", None, None),
               (3, "Bo", "b@example.com", None, None), (4, "Cy", "c@example.com", None, None)],
        products=[(1, "Hammer", D("10.00"), 1), (2, "Kite", D("10.00"), 2), (3, "Kite", D("2.50"), 2),
                  (4, "Crate", None, 3), (5, "Loose", D("1.00"), None)],
        details=[(1, 5, 4.5, 2.0)],
        orders=[(1, "2023-12-31 23:59:59", D("40.00"), 1, T(2024, 1, 1)),
                (2, "2024-01-01", D("7.51"), 2, T(2024, 1, 1)),
                (3, "2024-06-01T00:00:00", D("100.00"), 3, T(2024, 6, 1)),
                (4, "2024-12-31 23:59:59", None, 1, T(2025, 1, 1)),
                (5, "2025-01-01 00:00:00", D("9.00"), None, T(2025, 1, 1)),
                (5, "2025-01-01 00:00:00", D("9.00"), None, T(2025, 1, 1))],
        items=[(1, 2, D("10.00"), 1, 1), (2, 2, D("10.00"), 1, 2), (3, 1, D("2.50"), 2, 3),
               (4, 2, D("2.50"), 2, 3), (5, 1, D("5.00"), 4, 4), (6, 9, D("1.00"), 5, 5),
               (6, 9, D("1.00"), 5, 5)],
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def returning(spark):
    """Customers who come back, one unknown to the user table (9), and a stock count."""
    return shop_from_rows(
        spark, countries=[("AA", "Aland", "X", 1)], categories=[(1, "tools", "Tools")], payloads=[], regions=[],
        users=[(1, "Ana", "a@example.com", "2024-01-05", None), (2, "Bo", "b@example.com", "2024-01-20", None),
               (3, "Cy", "c@example.com", None, None), (4, "Di", "d@example.com", "2024-02-01", None)],
        products=[(1, "Hammer", D("1.00"), 1), (2, "Saw", D("1.00"), 1), (3, "Nail", D("1.00"), 1)],
        details=[(1, 7, 4.0, 1.0), (1, 6, 4.0, 1.0), (3, 4, 4.0, 1.0)],
        orders=[(1, "2024-01-31 23:59:59", D("10.00"), 1, T(2024, 2, 1)), (2, "2024-02-01 00:00:00", D("20.00"), 1, T(2024, 2, 1)),
                (3, "2024-04-15", D("5.00"), 1, T(2024, 4, 15)), (4, "2024-01-10", D("50.00"), 2, T(2024, 1, 10)),
                (5, "2024-04-01", None, 2, T(2024, 4, 1)), (6, "2024-02-10", D("35.00"), 9, T(2024, 2, 10)),
                (6, "2024-02-10", D("35.00"), 9, T(2024, 2, 10)), (7, None, D("1.00"), 3, T(2024, 3, 1))],
        items=[(1, 5, D("1.00"), 1, 1), (2, 3, D("1.00"), 2, 1), (3, None, D("1.00"), 3, 1),
               (4, 2, D("1.00"), 5, 2), (4, 2, D("1.00"), 5, 2)])


def test_stock_coverage(returning):
    """The 90 days begin with the first second of February."""
    assert sorted(rows(products.stock_coverage(returning, as_of=T(2024, 5, 1)))) == [
        (1, 6, 3, 180.0), (2, None, 2, None), (3, 4, 0, None)]

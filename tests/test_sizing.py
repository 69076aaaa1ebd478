"""Large tables are dealt into parts by their number of rows."""

import pytest

from shoplake.operators import sizing
from shoplake.plans.orders import order_shipping_weight
from tests.helpers import shop_from_rows


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)


def shop(spark):
    """Made-up orders of two lines each; one customer has no country, one order no customer."""
    orders = [(i, f"202{i % 3}-01-02 03:04:05", None, i % 7 or None, None) for i in range(1, 101)]
    lines = [(2 * i + k, 1 + i % 3, None, i, 1 + (i + k * (i % 2)) % 2) for i in range(1, 101) for k in (0, 1)]
    users = [(u, "n", None, None, "AA" if u % 3 == 0 else "BB" if u % 3 == 1 else None) for u in range(1, 7)]
    return shop_from_rows(spark, [("AA", "A", "r", 1), ("BB", "B", "r", 1)], [(1, "x", "X"), (2, "y", "Y")], [], [], users,
                          [(1, "p", None, 1), (2, "q", None, 2)], [], orders, lines + lines[:5])


def test_copies_of_product_weights_are_not_sent_whole_to_every_task(spark):
    made = shop_from_rows(spark, [], [], [], [], [], [(1, "p", None, None)], [(1, 5, 1.0, 3.0)],
                          [(1, "2024-01-02 03:04:05", None, None, None)], [(1, 2, None, 1, 1), (2, 1, None, 1, 9)])
    weights = order_shipping_weight(made)
    assert [tuple(r) for r in weights.collect()] == [(1, 6, 1)]
    joins = [line for line in weights._jdf.queryExecution().toString().splitlines() if "Join [" in line and "_part" in line]
    assert joins and not [line for line in joins if "Broadcast" in line]

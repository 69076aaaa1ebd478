"""Sums over neighbours agree with plain loops, whatever the size of groups, blocks and cells."""

import re

import numpy as np
import pytest

from shoplake.operators import group_links
from shoplake.operators.group_links import GroupLinks
from shoplake.plans.graphs import copurchase_product_rank
from tests.helpers import plan, shop_from_rows


@pytest.fixture
def small_cells(monkeypatch):
    monkeypatch.setattr(group_links, "LINKS_PER_CELL", 50)


def test_sums_with_small_and_large_groups(spark, small_cells):
    groups = [[0, 1], [1, 2, 3], [0, 1], list(range(40)), list(range(5, 60)), [61, 62]]
    links = GroupLinks.of(spark.createDataFrame([*enumerate(groups)], "group long, members array<long>"), 64)
    assert links.hubs == 2 and links.blocks > 2
    expected = np.zeros(64)
    for group in groups:
        for node in group:
            expected[node] += len(group) - 1
    got = np.zeros(64 + links.hubs)
    for sign, part in ((1, links.sums(links.constant(1.0, 0.0))), (-1, links.own())):
        for row in part.collect():
            got[row.block::links.blocks] += sign * np.array(row["values"])
    assert got[:64].tolist() == expected.tolist()


def test_passes_leave_the_links_where_they_are(spark, small_cells):
    links = GroupLinks.of(spark.createDataFrame([(i, [i, i + 1, i + 2]) for i in range(100)], "group long, members array<long>"), 102)
    passed = links.passed(links.constant(1.0, 0.0))
    passed.collect()
    shown = plan(passed).split("== Initial Plan ==")[0]
    assert re.search(r"FlatMapCoGroupsInArrow \(\d+\)\s+:- (\* )?TableCacheQueryStage", shown), shown


def test_rank_with_an_order_of_very_many_products(spark, small_cells):
    # Made-up orders: one of 50 products, and a few small ones.
    orders = [list(range(1, 51)), [1, 2], [2, 3, 60], [70], [50, 60]]
    lines = [(100 * o + k, 1, None, o, p) for o, products in enumerate(orders) for k, p in enumerate(products)]
    shop = shop_from_rows(spark, [], [], [], [], [], [], [], [], lines)
    products = sorted({p for order in orders for p in order})
    weights = np.array([[sum(a != b and a in o and b in o for o in orders) for b in products] for a in products], float)
    out = weights.sum(axis=1)
    ranks = np.full(len(products), 1 / len(products))
    for _ in range(100):
        ranks = 0.5 / len(products) + 0.5 * (weights @ np.divide(ranks, out, out=np.zeros(len(out)), where=out > 0) + ranks[out == 0].sum() / len(products))
    got = {r.product_id: r.rank for r in copurchase_product_rank(shop, damping=0.5).collect()}
    assert got == {p: pytest.approx(r, rel=1e-6) for p, r in zip(products, ranks)}

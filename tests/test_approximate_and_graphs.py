"""Approximate reports stay within their stated bounds of the exact answer;
graph jobs agree with plain in-memory algorithms on the small scale."""

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal as D
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.plans import approximate, graphs, orders
from shoplake.plans.model import Shop
from tests.helpers import shop_from_rows


@pytest.fixture(scope="module")
def shop(spark, data_dir):
    return Shop.from_exports(spark, f"{data_dir}/sf0.01")


def test_approx_percentiles_rank_error(shop):
    totals = sorted(r[0] for r in shop.orders.where("total_amount is not null").select("total_amount").collect())
    n = len(totals)
    for row in approximate.approx_order_value_percentiles(shop).collect():
        exact_pos = math.ceil(row.p * n)
        positions = [i + 1 for i, v in enumerate(totals) if v == row.value]
        assert positions, "value must be an actual total"
        assert min(abs(p - exact_pos) for p in positions) <= 0.01 * n


def test_exact_percentiles_are_nearest_rank(shop):
    totals = sorted(r[0] for r in shop.orders.where("total_amount is not null").select("total_amount").collect())
    got = {r.p: r.value for r in orders.order_value_percentiles(shop).collect()}
    assert got == {p: totals[math.ceil(p * len(totals)) - 1] for p in (0.5, 0.9, 0.99)}


def test_approx_distinct_buyers_error(shop):
    approx = {(r.categoria, r.month): r.buyers_approx
              for r in approximate.approx_distinct_buyers_by_category_month(shop).collect()}
    lines = shop.categorized_order_lines.select("categoria", F.trunc(F.to_date("created_at"), "month")
                                                .alias("month"), "user_id")
    exact = {(r.categoria, r.month): r.n for r in
             lines.groupBy("categoria", "month").agg(F.countDistinct("user_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        if n >= 100:
            assert abs(approx[key] - n) <= 0.05 * n
        else:
            assert abs(approx[key] - n) <= 5


def test_heavy_hitters_bounds(shop):
    ids = [r[0] for r in shop.raw.order_items.where("product_id is not null").select("product_id").collect()]
    n = len(ids)
    counts = defaultdict(int)
    for i in ids:
        counts[i] += 1
    got = {r.product_id: r.lines_approx for r in approximate.heavy_hitter_products(shop).collect()}
    for pid, c in counts.items():
        if c >= 0.01 * n:
            assert pid in got
    for pid, est in got.items():
        assert counts[pid] >= 0.005 * n
        assert abs(est - counts[pid]) <= 0.001 * n


def test_sampled_revenue_equals_the_same_sample_by_hand(shop):
    fraction = 0.01
    flags = shop.raw.order_items.withColumn("kept", approximate.bernoulli_by_key("id", fraction)).collect()
    by_id = defaultdict(set)
    for r in flags:
        by_id[r.id].add(r.kept)
    assert all(len(v) == 1 for v in by_id.values()), "copies of a line are kept or dropped together"
    n = len(by_id)
    kept = sum(1 for v in by_id.values() if True in v)
    assert abs(kept - fraction * n) <= 5 * math.sqrt(fraction * (1 - fraction) * n)

    lines = (shop.raw.order_items.where(approximate.bernoulli_by_key("id", fraction)).distinct()
             .join(shop.product_categories, "product_id").collect())
    expected = defaultdict(float)
    for r in lines:
        if r.quantity is not None and r.unit_price is not None:
            expected[r.categoria] += float(r.quantity * r.unit_price)
    got = {r.categoria: r.revenue_estimate for r in approximate.approx_revenue_by_category_sample(shop).collect()}
    assert set(got) == {r.categoria for r in lines}
    for cat, value in got.items():
        assert abs(value - expected[cat] / fraction) <= 1e-6 * max(1.0, value)


def test_sampled_revenue_lies_within_three_standard_errors(shop):
    lines = shop.items.join(shop.product_categories, "product_id")
    value = F.col("quantity").cast("double") * F.col("unit_price").cast("double")
    exact = {r.categoria: r for r in lines.groupBy("categoria").agg(F.sum(value).alias("total"), F.sum(value * value).alias("squares")).collect()}
    got = {r.categoria: r.revenue_estimate for r in approximate.approx_revenue_by_category_sample(shop).collect()}
    near = [abs((got.get(c) or 0) - (r.total or 0)) <= 3 * math.sqrt(99 * (r.squares or 0)) for c, r in exact.items()]
    assert sum(near) >= 0.8 * len(near)
    whole = {r.categoria: r.revenue_estimate for r in approximate.approx_revenue_by_category_sample(shop, fraction=1.0).collect()}
    assert whole == {c: pytest.approx(r.total, rel=1e-12) for c, r in exact.items()}


def test_a_long_chain_of_products_is_one_component(spark):
    # Made-up orders that each hold a product and the next one.
    n = 300
    shop = shop_from_rows(
        spark, countries=[], categories=[(1, "tools", "Tools")], payloads=[], regions=[], users=[], details=[],
        products=[(p, f"Part {p}", D("1.00"), 1) for p in range(1, n + 2)],
        orders=[(o, "2024-01-01", D("2.00"), None, dt.datetime(2024, 1, 1)) for o in range(1, n + 1)],
        items=[(2 * o + k, 1, D("1.00"), o, o + k) for o in range(1, n + 1) for k in (0, 1)])
    found = graphs.copurchase_components(shop).collect()
    assert {r.product_id: r.component_id for r in found} == {p: 1 for p in range(1, n + 2)}


def test_rank_of_a_product_that_is_only_sold_alone(spark):
    # Made-up orders: 1 and 2 sell together, 3 alone. 3 keeps its share of the jumps only.
    shop = shop_from_rows(
        spark, countries=[], categories=[], payloads=[], regions=[], users=[], details=[], products=[], orders=[],
        items=[(1, 1, D("1.00"), 1, 1), (2, 1, D("1.00"), 1, 2), (3, 1, D("1.00"), 2, 3)])
    alone = 0.15 / (3 - 0.85)
    got = {r.product_id: r.rank for r in graphs.copurchase_product_rank(shop).collect()}
    assert got == pytest.approx({1: alone / 0.15, 2: alone / 0.15, 3: alone})


def _incidence(shop):
    rows = graphs.incidence(shop).collect()
    by_order = defaultdict(set)
    for r in rows:
        by_order[r.order_id].add(r.product_id)
    return by_order


def test_components_match_union_find(spark, data_dir):
    shop = Shop.from_exports(spark, f"{data_dir}/sf0.001")
    by_order = _incidence(shop)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for prods in by_order.values():
        ps = sorted(prods)
        for p in ps:
            find(p)
        for p in ps[1:]:
            a, b = find(ps[0]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for p in parent:
        members[find(p)].append(p)
    expected = {p: min(ms) for ms in members.values() for p in ms}
    got = {r.product_id: r.component_id for r in graphs.copurchase_components(shop).collect()}
    assert got == expected


def test_pagerank_matches_power_iteration(spark, data_dir):
    shop = Shop.from_exports(spark, f"{data_dir}/sf0.001")
    by_order = _incidence(shop)
    verts = sorted({p for ps in by_order.values() for p in ps})
    idx = {p: i for i, p in enumerate(verts)}
    n = len(verts)
    w = np.zeros((n, n))
    for ps in by_order.values():
        for a in ps:
            for b in ps:
                if a != b:
                    w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = np.zeros(n)
        has = out > 0
        flow += (r[has] / out[has]) @ w[has]
        nxt = 0.15 / n + 0.85 * (flow + r[~has].sum() / n)
        if np.abs(nxt - r).max() < 1e-15:
            r = nxt
            break
        r = nxt
    got = {row.product_id: row.rank for row in graphs.copurchase_product_rank(shop).collect()}
    assert abs(sum(got.values()) - 1) < 1e-9
    for p, i in idx.items():
        assert abs(got[p] - r[i]) <= 1e-6 * r[i]


def test_frequent_pairs_match_brute_force(spark, data_dir):
    shop = Shop.from_exports(spark, f"{data_dir}/sf0.001")
    support = defaultdict(int)
    for ps in _incidence(shop).values():
        ps = sorted(ps)
        for i, a in enumerate(ps):
            for b in ps[i + 1:]:
                support[(a, b)] += 1
    expected = sorted(support.items(), key=lambda t: (-t[1], t[0]))[:100]
    got = [((r.product_a, r.product_b), r.orders_together) for r in graphs.frequently_bought_together(shop).collect()]
    assert got == expected


def test_lines_without_a_product_do_not_hide_a_heavy_hitter(spark):
    lines = [(None,)] * 1000 + [(1,)] * 2 + [(i,) for i in range(2, 150)]
    shop = SimpleNamespace(raw=SimpleNamespace(order_items=spark.createDataFrame(lines, "product_id bigint")))
    assert [tuple(r) for r in approximate.heavy_hitter_products(shop).collect()] == [(1, 2)]

"""Purchase sequences and buyers of any days against plain counts over the exports."""

import datetime as dt
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from shoplake.plans.model import Shop
from shoplake.plans.retention import buyers_gained_and_lost, compare_buyers, next_purchase_sequences, write_daily_buyers
from tests.conftest import duck


def orders_of(export_dir):
    return duck(export_dir).execute("""SELECT DISTINCT id, user_id, CAST(replace(order_date, 'T', ' ') AS TIMESTAMP) FROM shop_orders
                                       WHERE user_id IS NOT NULL AND order_date IS NOT NULL""").fetchall()


def follows(times, sequence):
    at = dt.datetime.min
    for bought in sequence:
        at = min((t for t in times.get(bought, ()) if t > at), default=None)
        if at is None:
            return False
    return True


def test_sequences_match_a_count_of_all(spark, data_dir):
    export_dir, share = f"{data_dir}/sf0.001", 0.2
    when = {i: (u, t) for i, u, t in orders_of(export_dir)}
    bought = defaultdict(lambda: defaultdict(set))
    for order, item in duck(export_dir).execute("SELECT order_id, product_id FROM shop_order_items WHERE product_id IS NOT NULL").fetchall():
        if order in when:
            bought[when[order][0]][item].add(when[order][1])
    least = share * len(bought)

    def customers(sequence):
        return sum(follows(times, sequence) for times in bought.values())

    single = [p for p in {p for times in bought.values() for p in times} if customers((p,)) >= least]
    expected, known = {}, [(p,) for p in single]
    while known:
        known = [(*s, p) for s, p in product(known, single) if customers((*s, p)) >= least]
        expected.update({s: (customers(s), customers(s) / customers(s[:-1])) for s in known})
    got = next_purchase_sequences(Shop.from_exports(spark, export_dir), share).collect()
    assert expected
    assert {tuple(r.products): (r.customers, pytest.approx(r.confidence)) for r in got} == expected
    assert len(got) == len(expected)


def test_buyers_of_months_and_of_any_two_ranges(spark, data_dir, tmp_dir):
    export_dir = f"{data_dir}/sf0.01"
    days = defaultdict(set)
    for _, user, time in orders_of(export_dir):
        days[time.date()].add(user)

    def check(row, now, before):
        allowed = max(5, 0.05 * len(now | before))
        for got, exact in ((row.buyers, now), (row.gained, now - before), (row.lost, before - now)):
            assert abs(got - len(exact)) <= allowed

    months = defaultdict(set)
    for day, users in days.items():
        months[day.replace(day=1)] |= users
    shop = Shop.from_exports(spark, export_dir)
    got = buyers_gained_and_lost(shop).collect()
    assert sorted(r.month for r in got) == sorted(months)
    for row in got:
        check(row, months[row.month], months.get((row.month - dt.timedelta(days=1)).replace(day=1), set()))
    daily = write_daily_buyers(shop, f"{tmp_dir}/daily")
    a, b = (dt.date(2024, 3, 5), dt.date(2024, 9, 17)), (dt.date(2022, 1, 1), dt.date(2022, 12, 31))
    row = compare_buyers(daily, *[F.when(F.col("day").between(*r), 1) for r in (a, b)]).first()
    check(row, *[set().union(*[u for d, u in days.items() if r[0] <= d <= r[1]]) for r in (a, b)])

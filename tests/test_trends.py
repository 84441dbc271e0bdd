"""Trends against plain calculations over the same rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np

from relata.plans import trends
from relata.sources.store import Store
from relata.sources.tables import read_table


def test_active_customers_are_near_the_exact_numbers(spark, data_dir, tmp_dir):
    orders = read_table(spark, data_dir, "order_header")
    store = Store(spark, tmp_dir)
    for part in (0, 1, 1):  # late orders, and orders added again
        trends.add_orders(store, orders.where(f"orderid % 2 = {part}"))
    got, days = {r.day: r.active_customers for r in trends.active_customers(store).collect()}, defaultdict(set)
    for r in orders.collect():
        days[r.orderdate].add(r.customerid)
    assert set(got) == {min(days) + dt.timedelta(n) for n in range((max(days) - min(days)).days + 1)}
    for day, n in got.items():
        exact = len(set().union(*(days.get(day - dt.timedelta(k), ()) for k in range(30))))
        assert abs(n - exact) <= 0.05 * exact


def test_no_orders_have_no_days(spark, tmp_dir):
    store = Store(spark, tmp_dir)
    trends.add_orders(store, spark.createDataFrame([(None, 1)], "orderdate date, customerid long"))
    assert trends.active_customers(store).count() == 0


def test_forecasts_beat_last_years_months_and_do_not_see_the_test_year(spark, data_root, tmp_dir):
    lines, orders, product = (read_table(spark, f"{data_root}/sf0.01", t) for t in ("orderdetail", "order_header", "product"))
    got = {(r.productid, r.month): r for r in trends.demand_forecast(lines, orders, product, tmp_dir).collect()}
    last = max(m for (_, m), r in got.items() if r.units is not None)
    date, sold = {r.orderid: r.orderdate for r in orders.collect()}, defaultdict(int)
    for r in lines.collect():
        if r.orderid in date:
            sold[r.productid, date[r.orderid].replace(day=1)] += r.quantity
    assert len(got) == 24 * product.count() and all(r.forecast >= 0 for r in got.values())
    own = naive = 0
    for (p, m), r in got.items():
        if m <= last:
            assert r.units == sold[p, m]
            own += (r.forecast - r.units) ** 2
            naive += (sold[p, m.replace(year=m.year - 1)] - r.units) ** 2
    assert own < naive
    first = last.replace(year=last.year - 1)
    before = trends.demand_forecast(lines, orders.where(f"orderdate < add_months(date'{first}', 1)"), product, tmp_dir).collect()
    for r in before:
        if r.month > first:
            assert math.isclose(r.forecast, got[r.productid, r.month].forecast, abs_tol=1e-9)
    assert trends.demand_forecast(lines.limit(0), orders, product, tmp_dir).count() == 0


def test_price_index_minimizes_the_squares():
    ratios = [(2013, 2014, 3, 0.3), (2014, 2016, 2, 0.5), (2013, 2016, 1, 0.2), (2018, 2019, 1, 0.1)]
    matrix = np.array([[1, 0]] * 3 + [[-1, 1]] * 2 + [[0, 1]])
    levels = np.linalg.lstsq(matrix, np.array([0.1] * 3 + [0.25] * 2 + [0.2]), rcond=None)[0]
    got = trends.price_index(ratios)
    assert [r[:2] for r in got] == [(2013, 0), (2014, 3), (2016, 3), (2018, 0), (2019, 1)]
    assert np.allclose([r[2] for r in got[:3]], [100, *100 * np.exp(levels)]) and got[3][2] is got[4][2] is None
    assert trends.price_index([]) == []


def test_resales_pair_successive_days_in_different_years(spark):
    sales = [("p", "May 1, 2013", "100"), ("p", "MAY  01, 2013", "$1,000"), ("p", "June 2, 2013", "2000"), ("p", "June 2, 2015", "4000"),
             ("p", "2014-01-01", "9"), ("q", "May 1, 2013", "5"), ("q", "May 1, 2014", "0")]
    got = trends.resale_ratios(spark.createDataFrame(sales, "parcelid string, saledate string, saleprice string")).collect()
    assert [tuple(r)[:3] for r in got] == [(2013, 2015, 1)] and math.isclose(got[0].growth, math.log(2))


def test_daily_panel_has_every_day_and_adds_up(spark, data_dir):
    cases, vaccinations = (read_table(spark, data_dir, t) for t in ("case_series", "vaccination_series"))
    got, days = defaultdict(list), defaultdict(lambda: defaultdict(list))
    for r in trends.daily_panel(cases, vaccinations).orderBy("location", "date").collect():
        got[r.location].append(r)
    people = defaultdict(list)
    for table, columns in ((cases, ("total_cases", "total_deaths")), (vaccinations, ("people_vaccinated",))):
        for r in table.where("continent is not null").collect():
            days[r.location][r.date.date()].append({c: r[c] for c in columns})
            people[r.location].append(r["population"] if table is cases else None)
    assert set(got) == set(days)
    for place, rows in got.items():
        first, last = min(days[place]), max(days[place])
        assert [r.date for r in rows] == [first + dt.timedelta(n) for n in range((last - first).days + 1)]
        now = dict.fromkeys(("total_cases", "total_deaths", "people_vaccinated"))
        for r in rows:
            before = dict(now)
            for c in now:
                values = [x[c] for x in days[place].get(r.date, ()) if x.get(c) is not None]
                now[c] = max(values, default=now[c])
                assert r[c] == now[c]
            for new, total in (("new_cases", "total_cases"), ("new_deaths", "total_deaths")):
                assert r[new] == (None if now[total] is None else now[total] - (before[total] or 0))
            assert r.population == max((p for p in people[place] if p is not None), default=None)

"""Customer counts, bundles, sequences, level shifts and mistyped ids against
brute force, on small rows made up for the tests."""

import datetime as dt
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from retailstar.operators.similar_ids import repair_product_ids
from retailstar.plans import patterns, period_counts

DAY = dt.date(2018, 1, 1)


@pytest.fixture(scope="module")
def bought():
    """Customer, product, date: some products follow each other often."""
    r = random.Random(1)
    rows = []
    for customer in range(60):
        day = DAY + dt.timedelta(r.randrange(300))
        for product in r.sample("ABCDEFGH", r.randint(1, 5)) + ["A", "B", "A"] * (customer % 3 == 0):
            day += dt.timedelta(r.choice([0, 1, 40]))
            rows += [(customer, product, day)] * r.choice([1, 1, 2])
    return rows


@pytest.fixture(scope="module")
def sales(spark, bought):
    return spark.createDataFrame(bought, "customer_id long, product_id string, sale_date date").cache()


def test_bundles(sales, bought):
    baskets = defaultdict(set)
    for customer, product, _ in bought:
        baskets[customer].add(product)
    count = Counter(x for b in baskets.values() for n in range(2, 9) for x in itertools.combinations(sorted(b), n))
    want = {x: n for x, n in count.items() if n * 100 >= 60 * 15}
    found = patterns.product_bundles(sales, percent=15).collect()
    assert {tuple(r.products): r.customers for r in found} == want and len(found) == len(want)
    assert any(len(x) > 2 for x in want)
    assert patterns.product_bundles(sales.limit(0)).count() == 0


def test_sequences(sales, bought):
    days = defaultdict(lambda: defaultdict(set))
    for customer, product, day in bought:
        days[customer][day].add(product)

    def follows(history, sequence):
        left = list(sequence)
        for _, items in sorted(history.items()):
            if left and left[0] in items:
                left.pop(0)
        return not left

    want, level = {}, [()]
    while level:
        tried = [(*s, p) for s in level for p in "ABCDEFGH"]
        counts = {s: sum(follows(h, s) for h in days.values()) for s in tried}
        level = [s for s, n in counts.items() if n * 100 >= 60 * 15]
        want |= {s: counts[s] for s in level if len(s) > 1}
    found = patterns.purchase_sequences(sales, percent=15).collect()
    assert {tuple(r.products): r.customers for r in found} == want and len(found) == len(want)
    assert ("A", "B", "A") in want
    assert patterns.purchase_sequences(sales.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(6))
def test_level_cuts_are_the_best(seed):
    r = np.random.default_rng(seed)
    values = np.concatenate([r.normal(level, 1, r.integers(3, 9)) for level in (0, 4, 4.5, 1)])
    n, penalty = len(values), values.var(ddof=1) * np.log(len(values))

    def cost(cuts):
        runs = [values[a:b] for a, b in zip([0, *cuts], [*cuts, n])]
        return penalty * len(cuts) + sum(((x - x.mean()) ** 2).sum() for x in runs) if min(map(len, runs)) >= 3 else np.inf

    tried = [c for k in range(4) for c in itertools.combinations(range(3, n - 2), k)]
    assert cost(patterns.level_cuts(values, 3)) == pytest.approx(min(map(cost, tried)))


def test_level_shifts(spark):
    rows = [("P", DAY + dt.timedelta(i), 10.0 + i % 2 + 90 * (i >= 40)) for i in range(80)]
    rows += [("Q", DAY + dt.timedelta(i), 5.0) for i in range(80)] + [("R", DAY, 1.0)]
    found = patterns.revenue_level_shifts(spark.createDataFrame(rows, "product_id string, sale_date date, total_revenue double")).collect()
    assert [tuple(r) for r in found] == [("P", DAY + dt.timedelta(40), 10.5, 100.5)]


def test_level_cuts_among_equal_solutions():
    # Steps of whole numbers give many equal costs; each day's best cut is looked for on its own here.
    def one_by_one(values, shortest):
        n, penalty = len(values), values.var(ddof=1) * np.log(len(values))
        best = {0: (-penalty, -1, [])}
        for end in range(shortest, n + 1):
            tried = [(best[s][0] + penalty + ((values[s:end] - values[s:end].mean()) ** 2).sum(), best[s][1] + 1, s)
                     for s in range(end - shortest + 1) if s in best]
            least = min(tried)[0] + 1e-9 * n * values.var()
            cost, count, at = min((t for t in tried if t[0] <= least), key=lambda t: t[1:])
            best[end] = cost, count, best[at][2] + [at] * (at > 0)
        return best[n][2]

    r = np.random.default_rng(1)
    for length in (7, 8, 13, 14, 15, 60):
        values = np.repeat(r.integers(0, 3, length), 3)[:length * 2].astype(float) + np.arange(length * 2) % 2
        assert patterns.level_cuts(values, 7) == one_by_one(values, 7)
    assert patterns.level_cuts(np.arange(13.0), 7) == []


def test_level_shifts_of_odd_series(spark):
    moved = [10.0 + i % 2 + 90 * (i >= 28) for i in range(56)]
    series = {None: moved, "enough": moved, "a day short": moved[1:], "no revenue known": [None] * 60}
    rows = [(p, DAY + dt.timedelta(2 * i), x) for p, values in series.items() for i, x in enumerate(values)]
    rows += [("enough", DAY, 0.0)] * 3  # more sales of one day
    sales = spark.createDataFrame(rows[::-1], "product_id string, sale_date date, total_revenue double")
    found = patterns.revenue_level_shifts(sales)
    assert {tuple(r) for r in found.collect()} == {(p, DAY + dt.timedelta(56), 10.5, 100.5) for p in (None, "enough")}
    assert patterns.revenue_level_shifts(sales.limit(0)).count() == 0


def test_short_series_stay_out_of_python(spark):
    sales = spark.createDataFrame([("P", DAY, 1.0)], "product_id string, sale_date date, total_revenue double")
    plan = patterns.revenue_level_shifts(sales)._jdf.queryExecution().executedPlan().toString()
    below = plan.split("FlatMapGroupsInArrow", 1)[1]
    assert re.search(r"Filter .*>= 56", below)
    assert below.count("Exchange hashpartitioning(product_id") == 2  # one for the days, one for the products


def test_customers_of_any_period(spark, scratch):
    r = random.Random(2)
    rows = [(DAY + dt.timedelta(r.randrange(200)), r.randrange(3), r.randrange(4000)) for _ in range(20_000)]
    period_counts.store_summaries(spark.createDataFrame(rows, "sale_date date, store_id long, customer_id long"), f"{scratch}/days")
    asked = [(DAY, DAY), (DAY, DAY + dt.timedelta(99)), (DAY + dt.timedelta(7), DAY + dt.timedelta(150)), (dt.date(2030, 1, 1), dt.date(2030, 1, 2))]
    periods = spark.createDataFrame(asked, "first_day date, last_day date")
    found = period_counts.customers_in_periods(spark, f"{scratch}/days", periods).collect()
    assert len(found) == 3 * 4
    for x in found:
        exact = len({c for day, store, c in rows if x.first_day <= day <= x.last_day and x.store_id in (None, store)})
        assert abs(x.customers - exact) <= 0.05 * exact + 1
    assert period_counts.quarter_runs(spark, 2015, 2019).count() == 210


def test_ids_one_edit_apart(spark):
    r = random.Random(3)
    made = sorted({"".join(r.choices("aé1𝒳 ", k=r.randint(0, 5))) for _ in range(300)})
    known, lines = made[::2], made[1::2] + made[:1] + made[1:2]

    def one_edit(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    want = []
    for text in set(lines) - set(known):
        near = [k for k in known if one_edit(text, k)]
        want += [(text, k, len(near), lines.count(text)) for k in near or [None]]
    products = spark.createDataFrame([(k,) for k in known * 2], "product_id string")
    found = repair_product_ids(spark.createDataFrame([(t,) for t in [*lines, None]], "product_id string"), products)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)

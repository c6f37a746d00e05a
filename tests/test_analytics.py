"""Sketch accuracy, sampling bounds, clusters against a union-find, model
quality on held-out orders, and exact reports against DuckDB."""

import math

import pytest
from pyspark.sql import functions as F

from retail_spark.operators import analytics
from retail_spark.plans import analytics as plans
from conftest import assert_matches_sql, duck, folder


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
def test_distinct_buyers_within_bounds(spark, sample):
    root = folder(sample)
    got = {r.product_id: r.buyers_estimate for r in plans.approx_distinct_buyers(spark, root).collect()}
    exact = dict(duck(root).execute(analytics.APPROX_DISTINCT_BUYERS_EXACT_SQL).fetchall())
    assert set(got) == set(exact)
    within = 0
    for p, n in exact.items():
        err = abs(got[p] - n)
        if n <= 100:
            assert err <= 2
        if n >= 1000:
            assert err <= 0.05 * n
        within += err <= 0.05 * n
    assert within >= 0.95 * len(exact)


def test_quantile_ranks(spark):
    root = folder("sf0.01")
    vals = sorted(v for (v,) in duck(root).execute("""
        SELECT COALESCE(SUM(l.quantity * l.price), 0) FROM shop_orders o
        LEFT JOIN order_lines l ON l.order_id = o.order_id GROUP BY o.order_id""").fetchall())
    n = len(vals)
    for r in plans.approx_order_value_quantiles(spark, root).collect():
        lo = sum(1 for v in vals if v < r.value)
        hi = sum(1 for v in vals if v <= r.value)
        assert r.value in vals
        assert lo - 0.001 * n <= r.q * n <= hi + 0.001 * n


def test_heavy_hitters(spark):
    root = folder("odd")
    units = dict(duck(root).execute(
        "SELECT product_id, SUM(quantity) FROM order_lines WHERE quantity > 0 GROUP BY 1").fetchall())
    total = sum(units.values())
    got = {r.product_id: r.units_estimate for r in plans.approx_top_products(spark, root).collect()}
    for p, u in units.items():
        if u >= 0.01 * total:
            assert p in got
        if u < 0.009 * total:
            assert p not in got
    for p, est in got.items():
        assert abs(est - units[p]) <= 0.001 * total


def test_sample_is_repeatable_and_within_bounds(spark):
    root = folder("sf0.1")
    a = plans.sample_orders_for_audit(spark, root, 0.05, seed=3)
    b = plans.sample_orders_for_audit(spark, root, 0.05, seed=3)
    assert sorted(r.order_id for r in a.collect()) == sorted(r.order_id for r in b.collect())
    groups = dict(duck(root).execute(
        "SELECT lower(trim(status)), COUNT(*) FROM shop_orders GROUP BY 1").fetchall())
    got = {}
    for r in a.collect():
        k = r.status.strip().lower() if r.status is not None else None
        got[k] = got.get(k, 0) + 1
    for k, n in groups.items():
        mean = n * 0.05
        assert abs(got.get(k, 0) - mean) <= 4 * math.sqrt(mean * 0.95) + 1


def _union_find(root):
    rows = duck(root).execute("""SELECT customer_id, regexp_replace(phone_number, '[^0-9]', '', 'g'),
                                 lower(trim(email)) FROM shop_customers WHERE customer_id <> 1""").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    owner = {}
    for cid, phone, email in rows:
        find(cid)
        keys = []
        if phone and len(phone) >= 9:
            keys.append("p" + phone)
        if email:
            keys.append("e" + email)
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(cid)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = cid
    groups = {}
    for cid, _, _ in rows:
        groups.setdefault(find(cid), []).append(cid)
    return {c: (min(g), len(g)) for g in groups.values() if len(g) > 1 for c in g}


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
def test_identity_clusters_equal_union_find(spark, sample):
    root = folder(sample)
    got = {r.customer_id: (r.cluster_id, r.size)
           for r in plans.customer_identity_clusters(spark, root).collect()}
    assert got == _union_find(root)
    assert 1 not in got


@pytest.mark.parametrize("job,sql", [
    (plans.product_co_purchase, analytics.PRODUCT_CO_PURCHASE_SQL),
    (plans.customer_rfm, analytics.CUSTOMER_RFM_SQL)], ids=["co_purchase", "rfm"])
@pytest.mark.parametrize("sample", ["odd", "sf0.001"])
def test_matches_sql(spark, sample, job, sql):
    root = folder(sample)
    assert_matches_sql(job(spark, root), root, sql)


def test_cancellation_model_auc(spark):
    from retail_spark.operators import models
    from retail_spark.sources.tables import read_tables
    root = folder("sf0.01")
    t = read_tables(spark, root, "shop_orders", "order_lines")
    scored = models.order_cancellation_model(t["shop_orders"], t["order_lines"])
    rows = [(r.p_cancel, r.label) for r in scored.collect()]
    assert all(0.0 <= p <= 1.0 for p, _ in rows)
    labelled = sorted((p, y) for p, y in rows if y is not None)
    pos = sum(y for _, y in labelled)
    neg = len(labelled) - pos
    rank_sum, i = 0.0, 0
    while i < len(labelled):
        j = i
        while j < len(labelled) and labelled[j][0] == labelled[i][0]:
            j += 1
        avg_rank = (i + j + 1) / 2
        rank_sum += avg_rank * sum(y for _, y in labelled[i:j])
        i = j
    auc = (rank_sum - pos * (pos + 1) / 2) / (pos * neg)
    assert auc >= 0.60, auc


def test_segments_and_forecast_cover_every_row(spark):
    root = folder("odd")
    n_c = duck(root).execute("SELECT COUNT(*) FROM shop_customers").fetchone()[0]
    seg = plans.customer_segments(spark, root)
    assert seg.count() == n_c
    assert seg.where(F.col("segment").isNull()).count() == 0
    n_p = duck(root).execute("SELECT COUNT(*) FROM products").fetchone()[0]
    fc = plans.product_demand_forecast(spark, root)
    assert fc.count() == n_p and fc.where(F.col("forecast_units") < 0).count() == 0


def test_forecast_uses_the_whole_history(spark):
    # Made-up sales for the test: 10 units twenty weeks ago, 4 units last week.
    products = spark.createDataFrame([(1,), (2,)], "product_id long")
    orders = spark.sql("SELECT 1L AS order_id, DATE'2025-03-24' - INTERVAL 140 DAY AS order_date "
                       "UNION ALL SELECT 2L, DATE'2025-03-17'")
    lines = spark.createDataFrame([(1, 1, 10), (1, 2, 4)], "product_id long, order_id long, quantity long")
    got = {r.product_id: r for r in analytics.product_demand_forecast(products, lines, orders, "2025-03-27").collect()}
    want = 0.4 * (4 + 10 * 0.6 ** 19) / (1 - 0.6 ** 20)
    assert (got[1].forecast_units, got[1].mean_weekly_units, got[1].last_week_units) == (round(want, 2), 0.7, 4)
    assert (got[2].forecast_units, got[2].last_week_units) == (0.0, 0)


def test_reorder_suggestions(spark):
    root = folder("odd")
    rows = plans.reorder_suggestions(spark, root).collect()
    n_p = duck(root).execute("SELECT COUNT(*) FROM products").fetchone()[0]
    assert len(rows) == n_p
    for r in rows:
        need = math.ceil(r.daily_sales * 14 - r.stock_left - 1e-9) if r.daily_sales else 0
        assert r.suggested_quantity == max(0, need) or abs(r.suggested_quantity - need) <= 1


def test_identity_clusters_follow_long_chains(spark):
    # Made-up accounts for the test: a chain of 40 customers, each sharing a
    # phone with the next and an email with the one after that.
    rows = []
    for i in range(2, 42):
        rows.append((i, "a", "b", None, f"09{(i // 2) * 2:09d}", f"m{((i + 1) // 2)}@x.vn",
                     "addr", "city", None))
    customers = spark.createDataFrame(rows, "customer_id long, first_name string, "
                                      "last_name string, gender string, phone_number string, "
                                      "email string, address string, city string, "
                                      "registration_date date")
    got = {r.customer_id: (r.cluster_id, r.size)
           for r in analytics.customer_identity_clusters(customers).collect()}
    assert got == {i: (2, 40) for i in range(2, 42)}


def test_reorder_suggestions_ignore_session_time_zone(spark):
    root = folder("odd")
    before = sorted(plans.reorder_suggestions(spark, root).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert sorted(plans.reorder_suggestions(spark, root).collect()) == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

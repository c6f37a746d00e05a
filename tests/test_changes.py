"""Change-log rules: SQL cross-checks, a plain loop for the update rules,
and hand-built edge cases."""

import datetime as dt

import pytest

from retail_spark.operators import changes as ch
from retail_spark.plans import changes as plans
from retail_spark.sources.schema import FEEDS, TABLES
from conftest import assert_matches_sql, duck, folder

AS_OF = dt.date(2025, 3, 27)

CASES = [
    (plans.clamp_future_dates, ch.CLAMP_FUTURE_DATES_SQL),
    (plans.conform_schema, ch.CONFORM_SCHEMA_SQL),
    (plans.pair_row_images, ch.PAIR_ROW_IMAGES_SQL),
    (plans.check_delete_blocked, ch.CHECK_DELETE_BLOCKED_SQL),
    (plans.update_customer_dates, ch.UPDATE_CUSTOMER_DATES_SQL),
    (plans.update_employee_dates, ch.UPDATE_EMPLOYEE_DATES_SQL),
    (plans.update_order_dates, ch.UPDATE_ORDER_DATES_SQL),
]


@pytest.mark.parametrize("sample", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sample, job, sql):
    root = folder(sample)
    assert_matches_sql(job(spark, root), root, sql)


def clamp(d):
    return None if d is None else min(d, AS_OF)


def _entries(root, target):
    rows = duck(root).execute(f"""
        SELECT DISTINCT ON (change_id) change_id, key_1, key_2, set_columns, after
        FROM row_changes WHERE op = 'update' AND target_table = '{target}'
        ORDER BY change_id""").fetchall()
    return sorted(rows)


def test_inventory_dates_equal_a_loop(spark):
    root = folder("odd")
    rows = duck(root).execute("""SELECT DISTINCT ON (receipt_id) receipt_id, supplier_id,
        product_id, received_date FROM stock_receipts""").fetchall()
    state = {r[0]: r[3] for r in rows}
    for cid, k1, k2, cols, after in _entries(root, "inventory"):
        if "received_date" not in cols:
            continue
        v = after["received_date"]
        for rid, sup, prod, _ in rows:
            cur = state[rid]
            if k1 is not None and k2 is not None and sup == k1 and prod == k2 \
                    and v is not None and cur is not None and v != cur:
                state[rid] = clamp(v)
    want = {rid: (state[rid], state[rid] != d) for rid, _, _, d in rows}
    got = {r.receipt_id: (r.received_date, r.changed)
           for r in plans.update_inventory_dates(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
def test_promotion_dates_equal_a_loop(spark, sample):
    root = folder(sample)
    promos = duck(root).execute(
        "SELECT promotion_id, start_date, end_date FROM promotions").fetchall()
    state = {p: (s, e) for p, s, e in promos}
    rejected = set()
    for cid, k1, _, cols, after in _entries(root, "promotion"):
        if k1 not in state:
            continue
        cs, ce = state[k1]
        ns = after["start_date"] if "start_date" in cols else cs
        ne = after["end_date"] if "end_date" in cols else ce
        fire = (ns is not None and cs is not None and ns != cs) or \
               (ne is not None and ce is not None and ne != ce)
        if fire:
            s2, e2 = clamp(ns), clamp(ne)
            if s2 is not None and e2 is not None and e2 < s2:
                rejected.add(cid)
            else:
                state[k1] = (s2, e2)
    promotions = spark.read.parquet(root + "/promotions.parquet")
    steps = ch.promotion_steps(
        ch.log_entries(spark.read.parquet(root + "/row_changes.parquet"), "update", "promotion"),
        promotions, AS_OF)
    got = {r.promotion_id: (r.start_date, r.end_date)
           for r in ch.promotions_after(promotions, steps).collect()}
    assert got == state
    got_rej = {r.change_id for r in ch.rejected_promotion_updates(steps).collect()}
    assert got_rej == rejected


def _log(spark, rows):
    # Made-up log entries for the test.
    after_fields = [f.name for f in FEEDS["row_changes"]["after"].dataType.fields]
    out = []
    for cid, target, op, k1, k2, values in rows:
        after = tuple(values.get(f) for f in after_fields)
        out.append((cid, dt.datetime(2025, 3, 1), target, op, k1, k2, list(values), after))
    return spark.createDataFrame(out, FEEDS["row_changes"])


def test_customer_date_rule_edges(spark):
    t = AS_OF
    cust = spark.createDataFrame(
        [(1, "a", "b", None, "0900000001", None, "x", "y", t - dt.timedelta(5)),
         (2, "a", "b", None, "0900000002", None, "x", "y", None),
         (3, "a", "b", None, "0900000003", None, "x", "y", t),
         (4, "a", "b", None, "0900000004", None, "x", "y", t + dt.timedelta(9))],
        TABLES["shop_customers"].schema)
    log = _log(spark, [
        (1, "customer", "update", 1, None,
         {"registration_date": t + dt.timedelta(5), "phone_number": "0999"}),
        (2, "customer", "update", 2, None, {"registration_date": t}),
        (3, "customer", "update", 3, None, {"registration_date": None}),
        (4, "customer", "update", 4, None, {"registration_date": t + dt.timedelta(9)}),
        (5, "customer", "update", 99, None, {"registration_date": t})])
    got = {r.customer_id: (r.registration_date, r.changed)
           for r in ch.update_customer_dates(log, cust, t).collect()}
    assert got == {1: (t, True), 2: (None, False), 3: (t, False),
                   4: (t + dt.timedelta(9), False)}


def test_update_by_key_rejects_repeated_keys(spark):
    products = spark.createDataFrame(
        [(1, "rice", "d", None, 100, 5, "kg", "u", 1), (2, "salt", "d", None, 50, 5, "kg", "u", 1)],
        TABLES["products"].schema)
    log = _log(spark, [
        (1, "product", "update", 1, None, {"price": 120}),
        (2, "product", "update", 1, None, {"price": 130}),
        (3, "product", "update", 2, None, {"description": None}),
        (4, "product", "update", 3, None, {"price": 1}),
        (5, "product", "update", 2, None, {"brand": "x" * 251})])
    got = {r.change_id: (r.matched, r.applied, r.reason)
           for r in ch.update_by_key(log, products).collect()}
    assert got[1] == (True, False, "DUPLICATE_KEY") and got[2] == (True, False, "DUPLICATE_KEY")
    assert got[3] == (True, False, "DUPLICATE_KEY")
    assert got[4] == (False, False, None)


@pytest.mark.parametrize("sample", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", [
    (plans.changed_rows, ch.CHANGED_ROWS_SQL),
    (plans.classify_changes, ch.CLASSIFY_CHANGES_SQL),
    (plans.delete_by_key, ch.DELETE_BY_KEY_SQL),
    (plans.update_by_key, ch.UPDATE_BY_KEY_SQL)],
    ids=["changed_rows", "classify_changes", "delete_by_key", "update_by_key"])
def test_log_queries_match_sql(spark, sample, job, sql):
    root = folder(sample)
    assert_matches_sql(job(spark, root), root, sql)


@pytest.mark.parametrize("sample", ["odd", "sf0.001"])
def test_inventory_dates_match_sql(spark, sample):
    root = folder(sample)
    assert_matches_sql(plans.update_inventory_dates(spark, root), root,
                       ch.UPDATE_INVENTORY_DATES_SQL)


@pytest.mark.parametrize("sample", ["odd", "sf0.001"])
def test_promotion_dates_match_sql(spark, sample):
    root = folder(sample)
    assert_matches_sql(plans.update_promotion_dates(spark, root), root,
                       ch.UPDATE_PROMOTION_DATES_SQL)


def test_all_columns_applies_other_columns_and_still_clamps(spark):
    t = AS_OF
    cust = spark.createDataFrame(
        [(1, "a", "b", None, "0900000001", "x@y.vn", "x", "y", t - dt.timedelta(5)),
         (2, "a", "b", None, "0900000002", None, "x", "y", t - dt.timedelta(5))],
        TABLES["shop_customers"].schema)
    log = _log(spark, [
        (1, "customer", "update", 1, None,
         {"registration_date": t + dt.timedelta(5), "phone_number": "0911111111"}),
        (2, "customer", "update", 1, None, {"phone_number": "0922222222", "email": None}),
        (3, "customer", "update", 2, None, {"email": "new@y.vn"})])
    got = {r.customer_id: (r.registration_date, r.phone_number, r.email, r.changed)
           for r in ch.apply_all_columns(log, cust, "customer", t).collect()}
    assert got == {1: (t, "0922222222", None, True), 2: (t - dt.timedelta(5), "0900000002",
                                                          "new@y.vn", True)}
    rule_only = {r.customer_id: r.changed for r in ch.update_customer_dates(log, cust, t).collect()}
    assert rule_only == {1: True, 2: False}


def test_all_columns_on_every_rule_table(spark):
    root = folder("odd")
    log = spark.read.parquet(root + "/row_changes.parquet")
    for target, name in (("customer", "shop_customers"), ("employee", "staff"),
                         ("orders", "shop_orders"), ("promotion", "promotions"),
                         ("inventory", "stock_receipts")):
        table = spark.read.parquet(f"{root}/{name}.parquet")
        out = ch.apply_all_columns(log, table, target, AS_OF)
        want = table.dropDuplicates(["receipt_id"]) if target == "inventory" else table
        assert out.count() == want.count()
        assert out.columns == TABLES[name].columns + ["changed"]

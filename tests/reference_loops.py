"""Plain request-by-request versions of the stock rules, used as the
brute-force reference in tests. They read small samples into Python."""

from __future__ import annotations

import datetime as dt

import duckdb

AS_OF = dt.date(2025, 3, 27)


def _promo_price(price, promos, day):
    live = [p for p in promos if p[1] is not None and p[1] <= day
            and (p[2] is None or p[2] >= day)]
    if not live:
        return price
    _, _, _, _, pct, amt = max(live, key=lambda p: (p[1], p[0]))
    if pct > 0:
        sign = -1 if price * pct < 0 else 1
        f = price - sign * (abs(price * pct) // 100)
    elif amt > 0:
        f = price - amt
    else:
        f = price
    return max(f, 0)


def load(con: duckdb.DuckDBPyConnection):
    products = {r[0]: (r[1], r[2]) for r in con.execute(
        "SELECT product_id, price, stock_quantity FROM products").fetchall()}
    orders = {r[0] for r in con.execute("SELECT order_id FROM shop_orders").fetchall()}
    promos = {}
    for r in con.execute("""SELECT promotion_id, start_date, end_date, product_id,
            discount_percentage, discount_amount FROM promotions
            WHERE product_id IS NOT NULL""").fetchall():
        promos.setdefault(r[3], []).append(r)
    pairs = {(r[0], r[1]) for r in con.execute(
        "SELECT product_id, order_id FROM order_lines").fetchall()}
    reqs = con.execute("""SELECT DISTINCT ON (request_id) request_id, requested_at,
        received_at, product_id, order_id, quantity FROM sale_requests""").fetchall()
    return products, orders, promos, pairs, reqs


def serve_loop(con, arrival: bool = False, receipts: list | None = None):
    """{request_id: (granted, price, reason)} and {product_id: stock}."""
    products, orders, promos, pairs, reqs = load(con)
    stock = {p: v[1] for p, v in products.items()}
    claimed = set(pairs)
    events = []
    for r in reqs:
        rid, req_at, rec_at, pid, oid, q = r
        t = (rec_at if arrival else req_at)
        events.append(((0, t.replace(tzinfo=None), 1, rid), "req", r))
    for rec in receipts or []:
        rid, day, pid, qty = rec
        key = (-1, None, 0, rid) if day is None else (
            0, dt.datetime.combine(day, dt.time()), 0, rid)
        events.append((key, "rec", rec))
    events.sort(key=lambda e: (e[0][0], e[0][1] or dt.datetime.min, e[0][2], e[0][3]))
    out = {}
    for _, kind, r in events:
        if kind == "rec":
            stock[r[2]] = stock.get(r[2], 0) + r[3]
            continue
        rid, req_at, _, pid, oid, q = r
        if pid is None or pid not in products:
            out[rid] = (None, None, "PRODUCT_NOT_FOUND")
            continue
        if oid is None or oid not in orders:
            out[rid] = (None, None, "ORDER_NOT_FOUND")
            continue
        if q is None:
            out[rid] = (None, None, "NULL_QUANTITY")
            continue
        s = stock[pid]
        g = s if q > s else q
        dup = (pid, oid) in claimed
        claimed.add((pid, oid))
        if q > s and g == 0:
            out[rid] = (None, None, "OUT_OF_STOCK")
        elif dup:
            out[rid] = (None, None, "DUPLICATE_KEY")
        else:
            stock[pid] = s - g
            day = req_at.astimezone(dt.timezone.utc).date()
            out[rid] = (g, _promo_price(products[pid][0], promos.get(pid, []), day), None)
    return out, stock

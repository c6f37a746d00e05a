"""Tracing sold units to deliveries, against serving one sale after the other."""

import datetime as dt
import random
import re

import pytest
from conftest import folder, rows_of
from retail_spark.operators.common import frequent
from retail_spark.operators.tracing import match_units, trace_deliveries, unit_ranges
from retail_spark.sources.schema import TABLES
from retail_spark.sources.tables import read_tables
from test_plans import plan_text

TABLES_READ = ("stock_receipts", "order_lines", "shop_orders", "products")


def _traced(receipts, lines, orders, products):
    """The trace by keeping a queue of units in stock for every product."""
    dates = {o.order_id: o.order_date for o in orders if o.order_date}
    sold = {}
    for line in lines:
        if line.order_id in dates and (line.quantity or 0) > 0:
            key = line.order_id, line.product_id
            sold[key] = sold.get(key, 0) + line.quantity
    moves = [(dates[order], 1, order, product, units) for (order, product), units in sold.items()]
    moves += [(r.received_date or dt.date.min, 0, r.receipt_id, r.product_id, r.quantity_received)
              for r in {r.receipt_id: r for r in receipts}.values()
              if r.product_id is not None and (r.quantity_received or 0) > 0]
    queues = {p.product_id: [[None, max(p.stock_quantity, 0)]] for p in products}
    trace = {}
    for _, is_sale, number, product, units in sorted(moves):
        queue = queues.setdefault(product, [])
        if not is_sale:
            queue.append([number, units])
            continue
        while units:
            source, left = queue[0] if queue else (None, units)
            taken = min(units, left)
            if taken:
                trace[number, product, source] = trace.get((number, product, source), 0) + taken
            units -= taken
            if queue:
                queue[0][1] -= taken
                if not queue[0][1]:
                    queue.pop(0)
    return sorted(((*key, units) for key, units in trace.items()), key=repr)


@pytest.mark.parametrize("block", [1, 7, 1 << 20])
def test_blocks_of_any_size_give_the_same_trace(spark, block):
    """Made-up store in which two products run out and are refilled many times."""
    rng = random.Random(3)
    day = lambda: rng.choice([None, *[dt.date(2025, 1, d) for d in range(1, 9)]])
    values = {
        "stock_receipts": [{"receipt_id": i, "product_id": rng.choice([1, 2, 3, None]), "received_date": day(),
                            "quantity_received": rng.choice([None, -2, 0, 3, 9, 20])} for i in range(60)] * 2,
        "order_lines": [{"order_id": rng.randrange(70), "product_id": rng.randrange(1, 5),
                         "quantity": rng.choice([None, -1, 0, 1, 2, 8])} for _ in range(200)],
        "shop_orders": [{"order_id": i, "order_date": day()} for i in range(60)],
        "products": [{"product_id": 1, "stock_quantity": 12}, {"product_id": 2, "stock_quantity": -5}]}
    tables = {name: spark.createDataFrame([tuple(row.get(c) for c in TABLES[name].columns) for row in rows],
                                          TABLES[name].schema) for name, rows in values.items()}
    want = _traced(*[tables[name].collect() for name in TABLES_READ])
    assert len(want) > 60
    assert rows_of(trace_deliveries(*[tables[name] for name in TABLES_READ], block=block)) == want


def test_large_and_small_products_are_traced_alike(spark):
    """Made-up store: product 1 has most sales, the other 299 have few. Some ids are null."""
    rng = random.Random(5)
    day = lambda: rng.choice([None, *[dt.date(2025, 1, d) for d in range(1, 29)]])
    product = lambda: rng.choice([1, rng.randrange(1, 300)])
    values = {
        "stock_receipts": [{"receipt_id": i, "product_id": rng.choice([product(), product(), None]),
                            "received_date": day(), "quantity_received": rng.choice([None, 0, 3, 9])}
                           for i in range(400)],
        "order_lines": [{"order_id": rng.randrange(900), "product_id": product(), "quantity": rng.choice([None, 0, 1, 4])}
                        for _ in range(2000)],
        "shop_orders": [{"order_id": i, "order_date": day()} for i in range(850)],
        "products": [{"product_id": i, "stock_quantity": rng.choice([-3, 0, 5])} for i in range(1, 250)]}
    unknown = [{"order_id": i, "product_id": None, "quantity": 2} for i in range(50)]
    make = lambda name, rows: spark.createDataFrame([tuple(row.get(c) for c in TABLES[name].columns) for row in rows],
                                                    TABLES[name].schema)
    tables = {name: make(name, rows) for name, rows in values.items()}
    want = _traced(*[tables[name].collect() for name in TABLES_READ])
    tables["order_lines"] = make("order_lines", values["order_lines"] + unknown)
    large = [r.product_id for r in frequent("product_id", tables["stock_receipts"], tables["order_lines"]).collect()]
    assert 1 in large and len([p for p in large if p]) < 9
    assert rows_of(trace_deliveries(*[tables[name] for name in TABLES_READ])) == want


def test_small_products_are_dealt_out_once(spark):
    tables = read_tables(spark, folder("sf0.001"), *TABLES_READ)
    text = plan_text(match_units(unit_ranges(*[tables[name] for name in TABLES_READ], block=None), None))
    assert len(re.findall(r"Exchange hashpartitioning\(product_id", text)) == 1

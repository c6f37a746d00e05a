"""The store's seed data and demo steps replayed through the jobs at a fixed
date, against values worked out by hand. Names, phones and addresses are
made up for the test; only prices, stock, keys and dates matter."""

import datetime as dt

import pytest

from retail_spark.operators import ingest as ing
from retail_spark.sources.schema import TABLES

AS_OF = dt.date(2025, 3, 27)


def march(day):
    return dt.date(2025, 3, day)


@pytest.fixture(scope="module")
def seed(spark):
    def df(name, rows):
        return spark.createDataFrame(rows, TABLES[name].schema)
    raw = {
        "categories": df("categories", [(i, f"Category {i}", None) for i in range(1, 5)]),
        "carriers": df("carriers", [(1, "Carrier A", "0901000001", None),
                                    (2, "Carrier B", "0901000002", None)]),
        "staff": df("staff", [
            (1, "Minh", "Tran", "Male", "0902000001", None, "1 Street", "Hanoi",
             dt.date(2024, 12, 1), "Manager", "Sales", 15000000),
            (2, "Lan", "Pham", "Female", "0902000002", None, "2 Street", "Hanoi",
             dt.date(2025, 1, 15), "Clerk", "Sales", 8000000)]),
        "shop_suppliers": df("shop_suppliers", [
            (i, f"Supplier {i}", f"090300000{i}", None, f"{i} Road", "Hue") for i in (1, 2, 3)]),
        "shop_customers": df("shop_customers", [
            (1, "An", "Le", "Male", "0904000001", None, "1 Lane", "Hanoi", march(15)),
            (2, "Binh", "Vo", "Female", "0904000002", None, "2 Lane", "Hanoi", march(20)),
            (3, "Chi", "Do", "Female", "0904000003", None, "3 Lane", "Hanoi", march(22))]),
        "products": df("products", [
            (i + 1, f"Product {i + 1}", "desc", None, price, stock_q, "kg", "http://img", cat)
            for i, (price, stock_q, cat) in enumerate(
                [(35000, 100, 1), (15000, 150, 1), (30000, 200, 2), (15000, 300, 2),
                 (25000, 500, 3), (18000, 400, 3), (20000, 250, 4), (10000, 600, 4)])]),
        "promotions": df("promotions", [
            (1, 10, 0, march(20), march(31), None, 1),
            (2, 0, 5000, march(25), None, None, 3)]),
        "shop_orders": df("shop_orders", [
            (1, march(25), "1 Lane", "Hanoi", "Pending", "Cash", march(27), 15000, "T1", 1, 1, 1),
            (2, march(26), "2 Lane", "Hanoi", "Pending", "Card", march(28), 10000, "T2", 2, 2, 2)]),
        "stock_receipts": df("stock_receipts", [
            (i + 1, q, march(d), s, p) for i, (s, p, q, d) in enumerate(
                [(1, 1, 120, 20), (2, 2, 180, 22), (3, 3, 250, 23), (3, 4, 350, 24),
                 (3, 5, 550, 25), (3, 6, 450, 25), (3, 7, 300, 25), (3, 8, 650, 25)])]),
        "order_lines": df("order_lines", [(1, 1, 2, 35000), (2, 2, 2, 15000)]),
    }
    counts, loaded = ing.bulk_load_counts(raw, AS_OF)
    assert all(r.rejected_rows == 0 for r in counts.collect())
    return {name: df.cache() for name, df in loaded.items()}


def test_load_clamps_promotion_end(seed):
    ends = {r.promotion_id: r.end_date for r in seed["promotions"].collect()}
    assert ends == {1: AS_OF, 2: None}

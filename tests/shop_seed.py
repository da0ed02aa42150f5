"""The small shop used by the shop tests: five products, four customers,
five orders and six lines, plus odd rows (a customer without orders, a
blank email, a null discount, an order in another year, an orphan line)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from bizframe.plans.retail import Shop

PRODUCTS = [(1, 'Laptop 14"', "Electronics", D("1200")), (2, "Headphones", "Electronics", D("200")),
            (3, "T-Shirt", "Clothing", D("25")), (4, "Shoes", "Clothing", D("60")),
            (5, "Coffee Maker", "Home", D("90"))]
CUSTOMERS = [(1, "Alice Johnson", "alice@example.com", "USA"), (2, "Bob Smith", "bob@example.com", "UK"),
             (3, "Chen Wei", None, "China"), (4, "Diana Prince", "diana@wonder.com", None)]
ORDERS = [(1, 1, dt.date(2025, 1, 15), "Completed"), (2, 2, dt.date(2025, 2, 2), "Completed"),
          (3, 3, dt.date(2025, 2, 15), "Pending"), (4, 4, dt.date(2025, 2, 18), "Cancelled"),
          (5, 1, dt.date(2025, 3, 1), "Completed")]
ITEMS = [(1, 1, 1, 2, D("0")), (2, 1, 2, 1, D("5")), (3, 2, 2, 5, D("0")), (4, 3, 3, 3, D("0")),
         (5, 4, 5, 1, D("10")), (6, 5, 4, 2, D("0"))]

ODD_CUSTOMERS = [(5, "No Orders", "   ", "Peru")]
ODD_ORDERS = [(6, 5, dt.date(2024, 12, 31), " completed "), (7, None, None, None)]
ODD_ITEMS = [(7, 6, 1, 1, None), (8, 99, 1, 1, D("0")), (9, 6, 42, 1, D("0"))]

SCHEMAS = {
    "products": "product_id bigint, product_name string, category string, unit_price decimal(10,2)",
    "customers": "customer_id bigint, customer_name string, email string, country string",
    "orders": "order_id bigint, customer_id bigint, order_date date, status string",
    "items": "order_item_id bigint, order_id bigint, product_id bigint, quantity int, discount decimal(5,2)",
}


def seed_shop(spark, odd: bool = False) -> Shop:
    extra = {"customers": ODD_CUSTOMERS, "orders": ODD_ORDERS, "items": ODD_ITEMS} if odd else {}
    base = {"products": PRODUCTS, "customers": CUSTOMERS, "orders": ORDERS, "items": ITEMS}
    frames = {k: spark.createDataFrame(v + extra.get(k, []), SCHEMAS[k]) for k, v in base.items()}
    return Shop(**frames)

"""Eight synthetic user rows and three products, small enough to compute expected results by hand."""

import json

from shoplens.domain import UNKNOWN
from shoplens.operators.combining import create_literal_table
from tests.support import purchase, user, user_table

U = UNKNOWN

PRODUCTS = [("1", "E", 6000.0), ("2", "C", 200.0), ("3", "F", 5000.0)]

HISTORIES = [
    (1, purchase("2024-01-01", [1, 2])),
    (1, purchase("2024-01-01", [3], "cash", "已退款")),
    (1, purchase("2024-01-31", [1, "1"], "card", "部分退款")),
    (1, purchase("2024-02-01", [2], "cash")),
    (2, '{"purchase_date": "2024-10-06", "items": [{}, {"id": 1}, 5, {"id": 99}]}'),
    (3, '{"items":['),
    (3, '{"items": [{"id": 1}]}'),
    (3, purchase("2024-01-05", [])),
]

ROWS = [
    user(n, id=user_id, purchase_history=history)
    for n, (user_id, history) in enumerate(HISTORIES)
]

CATALOG_DOCUMENT = json.dumps(
    {
        "products": [
            dict(zip(("id", "category", "price"), product)) for product in PRODUCTS
        ]
    }
)


def users(spark):
    return user_table(spark, ROWS)


def catalog(spark):
    return create_literal_table(
        spark, PRODUCTS, "item_id string, category string, price double"
    )

"""Generate a small random dataset with far more data quality issues than real input."""

import json
import random
from datetime import datetime

from shoplens.domain import FEED_SCHEMA, USER_SCHEMA
from shoplens.operators.combining import create_literal_table
from tests.support import user, user_table

# The last two sort differently by code point than by UTF-16 code unit.
CATEGORIES = ["电子产品", "电子产品 ", "", "a_b", "ｚ", "😀"]

# With so few baskets every itemset is frequent, yielding about 3**N_PRODUCTS association rules.
N_PRODUCTS = 8

DATES = [
    "2023-12-31T23:59:59.999999Z",
    "2024-01-01",
    "2024-01-31 23:59:59.999999",
    "2024-02-01T00:00:00+08:00",
    "2024-02-08 02:30:00",
    "2024-03-10 02:30:00",
    "2024-11-03 01:30:00",
]
BAD_DATES = ["2024-02-30", "2024-01-01 ", "", None, 20240101]
BROKEN_JSON = [None, "", "null", "[]", "{", '{"a": 1,}', "{}{}", "{}"]


def _history(rng: random.Random, fields: dict) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(BROKEN_JSON)
    sampled_fields = [pair for pair in fields.items() if rng.random() < 0.95]
    rng.shuffle(sampled_fields)
    return json.dumps(
        dict(sampled_fields),
        ensure_ascii=rng.random() < 0.5,
        indent=rng.choice([None, 1]),
    )


def _row(rng: random.Random, row_order: int) -> dict:
    def maybe_corrupt(valid_value, *edge_cases):
        return valid_value if rng.random() < 0.85 else rng.choice(edge_cases)

    def generate_number():
        return maybe_corrupt(
            rng.choice([0, 30, 60, 60, 180, 1e3, 1e3]), -5, 59.5, None, "42", True
        )

    def generate_item():
        product_id = rng.randrange(N_PRODUCTS)
        return maybe_corrupt(
            {"id": product_id},
            {"id": str(product_id)},
            {"id": None},
            {},
            5,
            None,
            [{"id": 1}],
        )

    purchase = {
        "categories": maybe_corrupt(rng.choice(CATEGORIES), None),
        "avg_price": generate_number(),
        "items": maybe_corrupt(
            [generate_item() for _ in range(rng.randrange(6))], None, "x", {"id": 1}
        ),
        "payment_method": maybe_corrupt(rng.choice(["card", "cash"]), None, ""),
        "payment_status": rng.choice(["已付款", "已退款", "部分退款", "已退款 ", None]),
        "purchase_date": maybe_corrupt(rng.choice(DATES), *BAD_DATES),
    }
    user_id = rng.choice([0, rng.randrange(700), rng.randrange(700)])
    base_row = user(user_id)
    return base_row | {
        "row_order": row_order,
        "source_file": rng.choice(["a.parquet", "A.parquet", ""]),
        "id": maybe_corrupt(user_id, None, -user_id, 2**62 + user_id),
        "email": maybe_corrupt(
            base_row["email"], "", "@", base_row["email"].upper(), None
        ),
        "age": maybe_corrupt(base_row["age"], None, -1, 0, 120, 121, 2**31 - 1),
        "income": maybe_corrupt(
            rng.lognormvariate(8, 1), None, float("nan"), 0.0, -0.0, -1e3, 1e5
        ),
        "gender": maybe_corrupt("女", None, "", "table", "low"),
        "country": maybe_corrupt(rng.choice("AB"), None, "", "all"),
        "phone_number": maybe_corrupt(
            base_row["phone_number"], None, "", f"+999 {user_id + 1}"
        ),
        "last_login": maybe_corrupt(rng.choice(DATES), *BAD_DATES[:4]),
        "login_history": _history(
            rng,
            {
                "avg_session_duration": generate_number(),
                "login_count": generate_number(),
            },
        ),
        "purchase_history": _history(rng, purchase),
    }


def write(spark, output_dir, seed: int = 0) -> str:
    """Write the user records, feed and catalog tables, with about a third of user rows on one key."""
    rng = random.Random(seed)
    records = [_row(rng, row_order) for row_order in rng.sample(range(-999, 9999), 900)]
    feed = [
        _row(rng, n) | {"exported_at": datetime(2025, 1, 1 + n % 20)}
        for n in range(200)
    ]
    entries = [
        {
            "id": n,
            "category": CATEGORIES[n % 6],
            "price": rng.choice([1.5, 5000, 5001, "9"]),
        }
        for n in [2, 1, *range(N_PRODUCTS - 1)]
    ]
    catalog_rows = enumerate(
        map(json.dumps, [*entries, {"id": "6"}, {"price": 1}, None, 7])
    )
    tables = {
        "user_records": user_table(spark, records, USER_SCHEMA),
        "user_feed": user_table(spark, feed + feed[::3], FEED_SCHEMA),
        "catalog_entries": create_literal_table(
            spark, catalog_rows, "entry_no bigint, entry string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)

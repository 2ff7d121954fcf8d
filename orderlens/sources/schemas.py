"""Declared schemas of the raw tables.

Every field is nullable and no key is enforced: a purchase or order-line row is
one unit sold, so identical rows are real data and are never deduplicated.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_BIGINT, _INT, _TEXT, _DATE, _TS = LongType(), IntegerType(), StringType(), DateType(), TimestampNTZType()

# Declared column types of each raw table, in column order.
DECLARED: dict[str, list[tuple[str, DataType]]] = {
    "menu_products": [("product_id", _BIGINT), ("product_name", _TEXT), ("price", _INT)],
    "restaurant_purchases": [("customer_id", _TEXT), ("order_date", _DATE), ("product_id", _BIGINT), ("loaded_at", _TS)],
    "loyalty_members": [("customer_id", _TEXT), ("join_date", _DATE)],
    "couriers": [("courier_id", _BIGINT), ("registration_date", _DATE)],
    "order_lines": [
        ("order_id", _BIGINT), ("customer_id", _BIGINT), ("item_id", _BIGINT), ("exclusions", _TEXT),
        ("extras", _TEXT), ("order_time", _TS), ("ingested_at", _TS),
    ],
    "delivery_reports": [
        ("order_id", _BIGINT), ("courier_id", _BIGINT), ("pickup_time", _TEXT), ("distance", _TEXT),
        ("duration", _TEXT), ("cancellation", _TEXT), ("reported_at", _TS),
    ],
    "menu_items": [("item_id", _BIGINT), ("item_name", _TEXT)],
    "item_recipes": [("item_id", _BIGINT), ("ingredients", _TEXT)],
    "ingredients": [("ingredient_id", _BIGINT), ("ingredient_name", _TEXT)],
}

RESTAURANT_TABLES = ("restaurant_purchases", "menu_products", "loyalty_members")
DELIVERY_TABLES = ("order_lines", "delivery_reports", "couriers", "menu_items", "item_recipes", "ingredients")


def schema_of(name: str) -> StructType:
    """The declared :class:`StructType` of table ``name``."""
    return StructType([StructField(n, t, True) for n, t in DECLARED[name]])

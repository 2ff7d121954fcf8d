"""Small tables, made up for the tests, with answers worked out by hand in the tests that use them."""

import datetime as dt

from orderlens.sources.schemas import schema_of


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def restaurant(spark):
    """Two members and a guest; soba has been re-priced, and Noor likes three dishes equally."""
    products = spark.createDataFrame(
        [(1, "nigiri", 9), (2, "soba", 14), (3, "tempura", 11), (4, "soba", 16)], schema_of("menu_products")
    )
    sales = {
        "Mia": [("03-01", 2), ("03-01", 2), ("03-03", 1), ("03-05", 3), ("03-08", 1), ("03-20", 4)],
        "Noor": [("03-02", 3), ("03-09", 1), ("03-09", 1), ("03-12", 3), ("03-12", 2), ("04-02", 4)],
        "Ola": [("03-04", 4), ("03-04", 4), ("03-04", 4)],
    }
    rows = [(who, d(f"2021-{day}"), dish, ts("2021-05-01 00:00:00")) for who, own in sales.items() for day, dish in own]
    purchases = spark.createDataFrame(rows, schema_of("restaurant_purchases"))
    members = spark.createDataFrame([("Mia", d("2021-03-05")), ("Noor", d("2021-03-10"))], schema_of("loyalty_members"))
    return purchases, products, members


def delivery_tables(spark):
    """Six orders by three customers; the fourth is cancelled, and modifiers are spelled in all ways."""
    orders = {
        1: (201, "2021-05-03 12:10:00", [(1, "", "")]),
        2: (202, "2021-05-03 18:30:30", [(1, "3", ""), (2, "null", "5")]),
        3: (201, "2021-05-04 12:45:00", [(3, None, None), (3, None, None)]),
        4: (203, "2021-05-07 20:05:00", [(2, "2, 4", "1")]),
        5: (202, "2021-05-07 20:50:00", [(2, "", "null")]),
        6: (203, "2021-05-10 18:00:00", [(1, "null", "6"), (1, "3", "2"), (2, "1", None)]),
    }
    lines = [(o, who, item, less, more, ts(t), ts(t)) for o, (who, t, own) in orders.items() for item, less, more in own]
    reports = [
        (1, 11, "2021-05-03 12:25:00", "6km", "18 minutes", ""),
        (2, 11, "2021-05-03 18:50:30", "8.5 km", "20mins", None),
        (3, 12, "2021-05-04 12:57:00", "4", "12", "null"),
        (4, 12, "null", "null", "null", "Customer Cancellation"),
        (5, 12, "2021-05-07 21:00:00", "10km", "25 mins", None),
        (6, 13, "2021-05-10 18:40:00", "7.5km", "15minutes", ""),
    ]
    couriers = [(11, "2021-02-01"), (12, "2021-02-03"), (13, "2021-02-10"), (14, "2021-02-12")]
    return (
        spark.createDataFrame(lines, schema_of("order_lines")),
        spark.createDataFrame([(*r, ts("2021-05-11 00:00:00")) for r in reports], schema_of("delivery_reports")),
        spark.createDataFrame([(c, d(day)) for c, day in couriers], schema_of("couriers")),
        spark.createDataFrame([(1, "Calzone"), (2, "Lasagne"), (3, "Focaccia")], schema_of("menu_items")),
    )

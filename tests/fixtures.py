"""A small hand-built event log with odd rows, and its focus rules.

The events are made up for the tests. They exercise: a padded and a lower-case category, an
empty category, a null sub-category, a null and an empty brand, a blank item name, a view
without user, a view without session parameter, an empty items array, a purchase sent twice,
a purchase without order id, null quantity and null revenue, an empty channel and a row
outside the reporting window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from shopfunnel.sources.schema import EVENT_SCHEMA, FOCUS_RULES_SCHEMA

AS_OF = dt.date(2024, 1, 17)
HIST_START = dt.date(2023, 1, 2)

ITEMS = {
    "A": ("A1", "Alto Tent", "Acme", "CAMPING", "Tents"),
    "B": ("A1", " Alto Tent ", None, "CAMPING", "Tents"),
    "G": ("G1", "Reed Rope", "", " climbing ", "Tents"),
    "M": ("M1", "Nod Kayak", "Dozy", "", "Kayaks"),
    "L": ("L1", "Lumo Raft", None, "BOATS", None),
    "X": ("X1", " ", None, "BOATS", None),
}


def _item(ref: str, quantity=None, revenue=None):
    item_id, name, brand, cat, cat2 = ITEMS[ref]
    return (item_id, name, brand, None, cat, cat2, None, None, quantity, revenue)


def _event(day, name, user, session, channel, tid, order_rev, items):
    params = [("page_location", ("/p", None, None, None))]
    if session is not None:
        params.append(("ga_session_id", (None, session, None, None)))
    ecommerce = (tid, order_rev, None, None) if name == "purchase" else None
    traffic = ((channel, None, None, None),) if channel is not None else None
    ts = dt.datetime.strptime(day, "%Y%m%d") + dt.timedelta(hours=12)
    return (day, ts, name, params, user, None, items, ecommerce, traffic, None, None, day)


def events(spark: SparkSession):
    rows = [
        _event("20230110", "view_item", "u1", 1, None, None, None, [_item("A")]),
        _event("20240107", "view_item", "u1", 7, None, None, None, [_item("A")]),
        _event("20240108", "view_item", "u1", 7, None, None, None, [_item("B"), _item("G")]),
        _event("20240108", "view_item", "u2", 7, None, None, None, [_item("B")]),
        _event("20240109", "view_item", None, 9, None, None, None, [_item("L")]),
        _event("20240109", "view_item", "u3", None, None, None, None, [_item("X")]),
        _event("20240109", "view_item", "u3", 3, None, None, None, []),
        _event("20240108", "session_start", "u1", 7, "Email", None, None, []),
        _event("20240108", "session_start", "u2", 7, None, None, None, []),
        _event("20240103", "purchase", "u4", 4, "Email", "T1", 55.0, [_item("M", 1, 50.0)]),
        _event("20240108", "purchase", "u1", 7, "Email", "T2", 330.0, [_item("B", 2, 200.0), _item("G", None, 100.0)]),
        _event("20240108", "purchase", "u1", 7, "Email", "T2", 330.0, [_item("B", 2, 200.0), _item("G", None, 100.0)]),
        _event("20240110", "purchase", "u2", 8, "", None, None, [_item("M", 1, None)]),
        _event("20240115", "view_item", "u1", 9, None, None, None, [_item("A")]),
    ]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def rules(spark: SparkSession):
    return spark.createDataFrame(
        [
            ("kayaks", "Kayaks", "item_category2", "kayaks", 3),
            ("climbing", "Climbing", "item_category", "CLIMBING", 1),
            ("tents", "Tents", "item_category2", " Tents", 2),
        ],
        FOCUS_RULES_SCHEMA,
    )

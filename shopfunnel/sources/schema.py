"""Declared schemas of the input tables.

The event export is never schema-inferred. Readers ask for a *narrow* copy of the declared
schema holding only the fields a report uses: Spark then reads only those leaves of the nested
``items`` and ``event_params`` arrays, which inference-free column pruning alone does not do
once an array of structs is exploded.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()

PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", _S),
        T.StructField("int_value", _L),
        T.StructField("float_value", _D),
        T.StructField("double_value", _D),
    ]
)
EVENT_PARAM = T.StructType([T.StructField("key", _S), T.StructField("value", PARAM_VALUE)])
ITEM = T.StructType(
    [
        T.StructField("item_id", _S),
        T.StructField("item_name", _S),
        T.StructField("item_brand", _S),
        T.StructField("item_variant", _S),
        T.StructField("item_category", _S),
        T.StructField("item_category2", _S),
        T.StructField("item_category3", _S),
        T.StructField("price", _D),
        T.StructField("quantity", _L),
        T.StructField("item_revenue", _D),
    ]
)
ECOMMERCE = T.StructType(
    [
        T.StructField("transaction_id", _S),
        T.StructField("purchase_revenue", _D),
        T.StructField("total_item_quantity", _L),
        T.StructField("unique_items", _L),
    ]
)
TRAFFIC = T.StructType(
    [
        T.StructField(
            "cross_channel_campaign",
            T.StructType(
                [
                    T.StructField("default_channel_group", _S),
                    T.StructField("source", _S),
                    T.StructField("medium", _S),
                    T.StructField("campaign_name", _S),
                ]
            ),
        )
    ]
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_date", _S),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("event_name", _S),
        T.StructField("event_params", T.ArrayType(EVENT_PARAM)),
        T.StructField("user_pseudo_id", _S),
        T.StructField("user_id", _S),
        T.StructField("items", T.ArrayType(ITEM)),
        T.StructField("ecommerce", ECOMMERCE),
        T.StructField("session_traffic_source_last_click", TRAFFIC),
        T.StructField(
            "device", T.StructType([T.StructField("category", _S), T.StructField("operating_system", _S)])
        ),
        T.StructField("geo", T.StructType([T.StructField("country", _S)])),
        T.StructField("table_suffix", _S),
    ]
)

FOCUS_RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_key", _S),
        T.StructField("label", _S),
        T.StructField("field", _S),
        T.StructField("match_value", _S),
        T.StructField("position", T.IntegerType()),
    ]
)

PERIOD_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", _L),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("tab", _S),
        T.StructField("preset", _S),
        T.StructField("range_from", T.DateType()),
        T.StructField("range_to", T.DateType()),
    ]
)


def _narrow_type(dtype: T.DataType, paths: list[list[str]]) -> T.DataType:
    if any(not p for p in paths):
        return dtype
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_narrow_type(dtype.elementType, paths), dtype.containsNull)
    if isinstance(dtype, T.StructType):
        fields = []
        for f in dtype.fields:
            sub = [p[1:] for p in paths if p[0] == f.name]
            if sub:
                fields.append(T.StructField(f.name, _narrow_type(f.dataType, sub), f.nullable))
        missing = {p[0] for p in paths} - {f.name for f in dtype.fields}
        if missing:
            raise ValueError(f"unknown fields {sorted(missing)} in {dtype.simpleString()}")
        return T.StructType(fields)
    raise ValueError(f"cannot select sub-fields of {dtype.simpleString()}")


def narrow_schema(fields: Iterable[str], schema: T.StructType = EVENT_SCHEMA) -> T.StructType:
    """The declared schema cut down to dotted field paths, e.g. ``items.item_name``.

    Array elements are addressed through the array's name, so ``items.quantity`` keeps only
    the quantity of each item. Field order follows the declared schema.
    """
    paths = [f.split(".") for f in fields]
    narrowed = _narrow_type(schema, paths)
    assert isinstance(narrowed, T.StructType)
    return narrowed

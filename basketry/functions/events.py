"""Order-event messages: decoding, exploding into pairs and encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.schemas import ORDER_EVENT

EVENT_FIELDS = tuple(f.name for f in ORDER_EVENT.fields)
MESSAGE_KEYS = ("event_partition", "event_offset", "received_at")


def decode_messages(raw: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``is_event`` and the six event fields parsed from ``value``.

    Fields absent from a body are NULL and unknown fields (such as the short
    shape's ``timestamp``) are ignored.  Non-object bodies get
    ``is_event = false`` and NULL fields.  Works on batch and stream frames.
    """
    is_event = f"json_object_keys({value}) IS NOT NULL"
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ORDER_EVENT.fields)
    fields = [f"IF({is_event}, from_json({value}, '{schema}').{name}, NULL) AS {name}" for name in EVENT_FIELDS]
    return raw.selectExpr("*", f"{is_event} AS is_event", *fields)


def explode_pairs(events: DataFrame) -> DataFrame:
    """One row per element of ``products`` with its 1-based position.

    Array order and repeated products are kept; NULL or empty arrays give no
    row.  NULL elements give a row with a NULL product.
    """
    others = [c for c in events.columns if c != "products"]
    return events.selectExpr(*others, "posexplode(products) AS (_pos, product_id)").selectExpr(*others, "_pos + 1 AS position", "product_id")


def encode_event(*fields: str) -> Column:
    """JSON text of an order event with the given fields (default: all six)."""
    names = fields or EVENT_FIELDS
    return F.to_json(F.struct(*[F.col(n) for n in names]))


def cache_key(user_id: str | Column = "user_id") -> Column:
    """Key of a user's entry in the prediction cache: 'prediction:<user_id>'."""
    u = F.col(user_id) if isinstance(user_id, str) else user_id
    return F.concat(F.lit("prediction:"), u.cast("string"))

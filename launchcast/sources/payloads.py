"""Landed chart-service responses: one JSON document per (area, day) fetch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from launchcast.spec import ITEM_FIELDS

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("targetDt", T.StringType()),
    T.StructField("areaCd", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# The envelope: only the list and the nine item fields the raw table keeps.
BODY_SCHEMA = T.StructType([
    T.StructField("boxOfficeResult", T.StructType([
        T.StructField("dailyBoxOfficeList", T.ArrayType(T.StructType(
            [T.StructField(f, T.StringType()) for f in ITEM_FIELDS]
        ))),
    ])),
])


def chart_list(body: Column) -> Column:
    """The response's item list; null for malformed JSON or a body without the envelope.

    The parser stops after one value. The body is therefore read as the only element of a
    list and as the only field of an object, one of which any further text breaks.
    """
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), T.ArrayType(BODY_SCHEMA), {"mode": "PERMISSIVE"})
    named = F.from_json(F.concat(F.lit('{"body":'), body, F.lit("}")), "body string", {"mode": "PERMISSIVE"})
    only = F.when((F.size(listed) == 1) & named["body"].isNotNull(), listed[0])
    return only.getField("boxOfficeResult").getField("dailyBoxOfficeList")


def has_envelope(body: Column) -> Column:
    """The body is valid JSON holding a result envelope with a list (possibly empty)."""
    return chart_list(body).isNotNull()


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """One raw row per listed film of every response, stamped with the requested day.

    Absent item fields become ""; values are kept exactly as sent.
    """
    items = payloads.select(
        "fetch_id", "areaCd", "targetDt",
        F.posexplode(chart_list(F.col("body"))).alias("pos", "item"),
    )
    return items.select(
        "fetch_id",
        (F.col("pos") + 1).cast("int").alias("item_no"),
        "areaCd",
        F.col("targetDt").alias("date"),
        *[F.coalesce(F.col("item").getField(f), F.lit("")).alias(f) for f in ITEM_FIELDS],
    )

"""JSON scoring requests and responses, handled as table columns.

A request is a JSON object with two parallel lists,
``{"customer_id": [long...], "product_id": [string...]}``; key order, white
space and other keys do not matter. Spark's JSON reader parses it; its raw
re-serialised lists are checked against strict patterns so that quoted
customer ids, non-string product ids and null elements make the request
malformed instead of being silently converted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAYLOAD_SCHEMA = "customer_id array<bigint>, product_id array<string>"
# A list is checked by deleting every well-formed element and requiring only
# commas to remain: each pattern then matches one short element at a time, so
# long lists never drive the regex engine into deep recursion.
_INT_ELEMENT = r"-?[0-9]+"
# Possessive, so that a long id needs no backtracking stack.
_STRING_ELEMENT = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_ONLY_COMMAS = r"^\[,*\]$"


def _only(raw_list: Column, element: str) -> Column:
    """True when the raw JSON list holds nothing but elements matching ``element``."""
    return F.regexp_replace(raw_list, element, "").rlike(_ONLY_COMMAS)


def parse_payload(payload: Column) -> Column:
    """struct(customer_id, product_id) with equalised lengths, or null when malformed.

    A list of length 1 is repeated to the other list's length; other unequal
    lengths make the request malformed.
    """
    # As the only element of a list, the object can't be followed by anything else.
    listed, strict = F.concat(F.lit("["), payload, F.lit("]")), {"allowSingleQuotes": "false"}
    objects = F.from_json(listed, f"array<struct<{PAYLOAD_SCHEMA.replace(' array', ':array')}>>", strict)
    typed = F.when(F.size(objects) == 1, F.get(objects, 0))
    raw = F.get(F.from_json(listed, "array<map<string,string>>", strict), 0)
    customers, products = typed["customer_id"], typed["product_id"]
    well_formed = (_only(raw["customer_id"], _INT_ELEMENT) & _only(raw["product_id"], _STRING_ELEMENT)
                   & customers.isNotNull() & products.isNotNull())
    nc, np_ = F.size(customers), F.size(products)
    c = F.when((nc == 1) & (np_ != 1), F.array_repeat(F.get(customers, 0), np_)).otherwise(customers)
    p = F.when((np_ == 1) & (nc != 1), F.array_repeat(F.get(products, 0), nc)).otherwise(products)
    ok = well_formed & F.coalesce((nc == np_) | (nc == 1) | (np_ == 1), F.lit(False))
    return F.when(ok, F.struct(c.alias("customer_id"), p.alias("product_id")))


def unpack_requests(requests: DataFrame) -> DataFrame:
    """(request_id, pos, customer_id, product_id): one row per requested pair, in list order."""
    parsed = requests.select("request_id", parse_payload(F.col("payload")).alias("r"))
    return (parsed.where(F.col("r").isNotNull())
            .select("request_id", F.posexplode(F.arrays_zip(F.col("r.customer_id").alias("c"),
                                                            F.col("r.product_id").alias("p")))
                    .alias("pos", "z"))
            .select("request_id", F.col("pos").cast("int").alias("pos"),
                    F.col("z.c").alias("customer_id"), F.col("z.p").alias("product_id")))


def ordered_predictions(scored_pairs: DataFrame) -> DataFrame:
    """(request_id, pairs, predictions array<double>) in list order, per request with pairs.

    A request's pairs are bounded by its payload, so each group is small.
    """
    return (scored_pairs.groupBy("request_id")
            .agg(F.count(F.lit(1)).cast("int").alias("pairs"),
                 F.array_sort(F.collect_list(F.struct("pos", "prediction"))).alias("_s"))
            .select("request_id", "pairs",
                    F.transform("_s", lambda s: s["prediction"]).alias("predictions")))


def pack_responses(scored_pairs: DataFrame) -> DataFrame:
    """(request_id, pairs, response): the JSON list of predictions, null for unscored pairs."""
    return ordered_predictions(scored_pairs).select(
        "request_id", "pairs", F.to_json("predictions").alias("response"))


def pack_requests(rows: DataFrame) -> DataFrame:
    """(chunk, rows, payload) from rows carrying chunk, pos, customer_id and product_id.

    The payload is compact JSON, customer ids first, each list in ``pos`` order.
    """
    grouped = rows.groupBy("chunk").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_list(F.struct("pos", "customer_id", "product_id"))).alias("_s"))
    body = F.struct(F.transform("_s", lambda s: s["customer_id"]).alias("customer_id"),
                    F.transform("_s", lambda s: s["product_id"]).alias("product_id"))
    return grouped.select("chunk", "rows", F.to_json(body).alias("payload"))

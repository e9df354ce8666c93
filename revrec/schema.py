"""Column names and types of the review data."""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 column names of a landed review file, in file order; a file's header
# line is these names joined by tabs.
REVIEW_FIELDS = [
    "marketplace", "customer_id", "review_id", "product_id", "product_parent",
    "product_title", "product_category", "star_rating", "helpful_votes",
    "total_votes", "vine", "verified_purchase", "review_headline", "review_body",
    "review_date",
]
HEADER_LINE = "\t".join(REVIEW_FIELDS)

# Spark type of each review field; numbers are parsed strictly, the rest is text.
REVIEW_TYPES = {
    "marketplace": T.StringType(),
    "customer_id": T.LongType(),
    "review_id": T.StringType(),
    "product_id": T.StringType(),
    "product_parent": T.LongType(),
    "product_title": T.StringType(),
    "product_category": T.StringType(),
    "star_rating": T.IntegerType(),
    "helpful_votes": T.IntegerType(),
    "total_votes": T.IntegerType(),
    "vine": T.StringType(),
    "verified_purchase": T.StringType(),
    "review_headline": T.StringType(),
    "review_body": T.StringType(),
    "review_date": T.DateType(),
}

REVIEW_SCHEMA = T.StructType(
    [T.StructField(name, REVIEW_TYPES[name], True) for name in REVIEW_FIELDS])

# Columns the rating work keeps from a review (seq orders and identifies rows).
RATING_COLUMNS = ["seq", "customer_id", "product_id", "star_rating", "product_title"]

CUSTOMER_INDEX_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("user", T.IntegerType(), False),
])
PRODUCT_INDEX_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType(), False),
    T.StructField("item", T.IntegerType(), False),
])

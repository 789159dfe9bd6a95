"""Schemas of the catalog.

The *canonical* schema is the typed nested layout every operator works on.
The *wire* schema is the all-string JSON layout of catalog exports, where every
leaf value is a string or null.
"""

from pyspark.sql import types as T

REVIEW_TYPE = T.StructType(
    [
        T.StructField("review_date", T.DateType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("votes", T.IntegerType()),
        T.StructField("helpful", T.IntegerType()),
    ]
)

CATEGORY_TYPE = T.StructType(
    [
        T.StructField("category_id", T.LongType()),
        T.StructField("category_name", T.StringType()),
    ]
)

SUMMARY_TYPE = T.StructType(
    [
        T.StructField("total", T.IntegerType()),
        T.StructField("downloaded", T.IntegerType()),
        T.StructField("avg_rating", T.DoubleType()),
    ]
)

CANONICAL_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("asin", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("product_group", T.StringType()),
        T.StructField("salesrank", T.LongType()),
        T.StructField("similar_asins", T.ArrayType(T.StringType())),
        T.StructField("categories", T.ArrayType(CATEGORY_TYPE)),
        T.StructField("reviews_summary", SUMMARY_TYPE),
        T.StructField("reviews", T.ArrayType(REVIEW_TYPE)),
    ]
)

CANONICAL_COLUMNS = [f.name for f in CANONICAL_SCHEMA.fields]

WIRE_SCHEMA = T.StructType(
    [
        T.StructField("Id", T.StringType()),
        T.StructField("ASIN", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("group", T.StringType()),
        T.StructField("salesrank", T.StringType()),
        T.StructField("similar", T.ArrayType(T.StringType())),
        T.StructField(
            "categories",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("name", T.StringType()),
                        T.StructField("id", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField(
            "reviews_summary",
            T.StructType(
                [
                    T.StructField("total", T.StringType()),
                    T.StructField("downloaded", T.StringType()),
                    T.StructField("avg_rating", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "reviews",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("date", T.StringType()),
                        T.StructField("cutomer", T.StringType()),
                        T.StructField("rating", T.StringType()),
                        T.StructField("votes", T.StringType()),
                        T.StructField("helpful", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)

WIRE_COLUMNS = [f.name for f in WIRE_SCHEMA.fields]

REVIEW_FEED_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("asin", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("votes", T.IntegerType()),
        T.StructField("helpful", T.IntegerType()),
        T.StructField("posted_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

CATALOG_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("asin", T.StringType()),
        T.StructField("change_type", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("title", T.StringType()),
        T.StructField("product_group", T.StringType()),
        T.StructField("salesrank", T.LongType()),
        T.StructField("similar_asins", T.ArrayType(T.StringType())),
        T.StructField("categories", T.ArrayType(CATEGORY_TYPE)),
    ]
)

DUMP_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

CATALOG_JSONL_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

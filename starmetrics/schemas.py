"""Fixed schemas: nothing in the library infers a schema from data."""

from __future__ import annotations

from pyspark.sql import types as T

# One star event: which account starred which source, and when.
STAR_COLUMNS = ["user_login", "user_id", "repo", "starred_at", "avatar_url", "html_url", "extracted_at"]

STAR_SCHEMA = T.StructType(
    [
        T.StructField("user_login", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("repo", T.StringType()),
        T.StructField("starred_at", T.TimestampType()),
        T.StructField("avatar_url", T.StringType()),
        T.StructField("html_url", T.StringType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

# Configured sources: one row per repository whose stars are tracked.
SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("repo", T.StringType()),
        T.StructField("raw_table", T.StringType()),
        T.StructField("token_var", T.StringType()),
    ]
)

# One landed response of the paged star listing.
PAGE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("repo", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("link_header", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# The fields of one listing item that the library reads.  starred_at stays a
# string here and is cast to an instant afterwards, so that a malformed time is
# an error rather than a silent NULL.
ITEM_USER_SCHEMA = T.StructType(
    [
        T.StructField("login", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("avatar_url", T.StringType()),
        T.StructField("html_url", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)
ITEM_SCHEMA = T.StructType(
    [
        T.StructField("starred_at", T.StringType()),
        T.StructField("user", ITEM_USER_SCHEMA),
    ]
)
BODY_SCHEMA = T.ArrayType(ITEM_SCHEMA)

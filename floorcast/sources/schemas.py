"""Declared schemas of the auction report tables.

Reading with a declared schema skips inference passes and pins the types the
jobs rely on (``loaded_at`` and ``scored_at`` carry no time zone).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 report columns in file order, as delivered by the report feed.
REPORT_COLUMNS = [
    "date", "site_id", "ad_type_id", "geo_id", "device_category_id", "advertiser_id",
    "order_id", "line_item_type_id", "os_id", "integration_type_id",
    "monetization_channel_id", "ad_unit_id", "total_impressions", "total_revenue",
    "viewable_impressions", "measurable_impressions", "revenue_share_percent",
]

DOUBLE_REPORT_COLUMNS = ("total_revenue", "revenue_share_percent")

REPORT_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType())]
    + [T.StructField(c, T.DoubleType() if c in DOUBLE_REPORT_COLUMNS else T.IntegerType())
       for c in REPORT_COLUMNS[1:]]
)

AUCTION_SCHEMA = T.StructType(
    [T.StructField("row_key", T.LongType())]
    + list(REPORT_SCHEMA.fields)
    + [T.StructField("loaded_at", T.TimestampNTZType())]
)

REPORT_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SLOT_SCORES_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("row_key", T.LongType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("scored_at", T.TimestampNTZType()),
])

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("text", T.StringType()),
])

SCHEMAS = {
    "auction_results": AUCTION_SCHEMA,
    "report_lines": REPORT_LINES_SCHEMA,
    "slot_scores": SLOT_SCORES_SCHEMA,
    "run_log": RUN_LOG_SCHEMA,
}

# Columns of the scored-row output: identity, report columns without the
# constant ones, and the derived price columns.
SCORED_OUTPUT_COLUMNS = (
    ["run_id", "row_key", "date", "site_id", "ad_type_id", "geo_id", "device_category_id",
     "advertiser_id", "order_id", "line_item_type_id", "os_id", "monetization_channel_id",
     "ad_unit_id", "total_impressions", "total_revenue", "viewable_impressions",
     "measurable_impressions", "cpm", "vm_ratio", "predicted_cpm"]
)

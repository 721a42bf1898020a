"""Shared fragments of the SQL that states what the jobs return.

The SQL is written for DuckDB over views named after the tables.  The jobs
themselves are Spark DataFrame plans; the SQL is used by the tests.
"""

# CPM per auction row, with the zero/null impression guard.
PRICED_ROWS_SQL = """
priced AS (
  SELECT *, CASE WHEN measurable_impressions IS NULL OR measurable_impressions = 0 THEN 0.0
                 ELSE total_revenue * 100 / measurable_impressions * 1000 END AS cpm
  FROM auction_results)"""

# Exact trim threshold (smallest CPM with at least 95% of non-null CPM at or
# below it) and the rows kept by it.
TRIMMED_ROWS_SQL = PRICED_ROWS_SQL + """,
cpm_le AS (
  SELECT cpm, count(*) OVER (ORDER BY cpm RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
         count(*) OVER () AS n
  FROM priced WHERE cpm IS NOT NULL),
threshold AS (SELECT min(cpm) AS t FROM cpm_le WHERE le * 100 >= 95 * n),
trimmed AS (SELECT priced.* FROM priced, threshold WHERE priced.cpm <= threshold.t)"""

# Order choosing a key's first arrival: earliest load, then fewest nulls, then smallest values.
FIRST_ARRIVAL_ORDER_SQL = """loaded_at, ((date IS NULL)::INT + (site_id IS NULL)::INT + (ad_type_id IS NULL)::INT + (geo_id IS NULL)::INT + (device_category_id IS NULL)::INT + (advertiser_id IS NULL)::INT + (order_id IS NULL)::INT + (line_item_type_id IS NULL)::INT + (os_id IS NULL)::INT + (integration_type_id IS NULL)::INT + (monetization_channel_id IS NULL)::INT + (ad_unit_id IS NULL)::INT + (total_impressions IS NULL)::INT + (total_revenue IS NULL)::INT + (viewable_impressions IS NULL)::INT + (measurable_impressions IS NULL)::INT + (revenue_share_percent IS NULL)::INT), date NULLS FIRST, site_id NULLS FIRST, ad_type_id NULLS FIRST, geo_id NULLS FIRST, device_category_id NULLS FIRST, advertiser_id NULLS FIRST, order_id NULLS FIRST, line_item_type_id NULLS FIRST, os_id NULLS FIRST, integration_type_id NULLS FIRST, monetization_channel_id NULLS FIRST, ad_unit_id NULLS FIRST, total_impressions NULLS FIRST, total_revenue NULLS FIRST, viewable_impressions NULLS FIRST, measurable_impressions NULLS FIRST, revenue_share_percent NULLS FIRST"""

# Latest usable score per (run, row) and its earliest-loaded auction row.
SCORED_PAIRS_SQL = """
usable AS (
  SELECT * FROM slot_scores WHERE prediction IS NOT NULL AND NOT isnan(prediction)),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, row_key ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM usable) WHERE rn = 1),
first_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY """ + FIRST_ARRIVAL_ORDER_SQL + """) AS rn0
    FROM priced) WHERE rn0 = 1),
pairs AS (
  SELECT latest.run_id, latest.score_id, latest.prediction, latest.scored_at, first_rows.*
  FROM latest JOIN first_rows USING (row_key))"""

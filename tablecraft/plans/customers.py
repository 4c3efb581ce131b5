"""Customer jobs bound to the ``purchases`` table: RFM features, segments, revenue."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from tablecraft.operators import active_users, repurchase, rfm, stats
from tablecraft.session import read_table, scratch_dir

log = logging.getLogger(__name__)

AS_OF = dt.date(2026, 1, 1)
EARLIER = dt.date(2025, 1, 1)
REVENUE_YEAR = 2025


def _purchases(spark, base):
    return read_table(spark, base, "purchases")


def days_since(spark: SparkSession, base: str) -> DataFrame:
    return rfm.days_since(_purchases(spark, base), AS_OF)


DAYS_SINCE_SQL = """
SELECT customer_id, purchase_amount, date_of_purchase,
       CAST(year(date_of_purchase) AS INTEGER) AS year_of_purchase,
       CAST(DATE '2026-01-01' - date_of_purchase AS INTEGER) AS days_since
FROM purchases WHERE date_of_purchase < DATE '2026-01-01'
"""


def yearly_purchase_stats(spark: SparkSession, base: str) -> DataFrame:
    return rfm.yearly_purchase_stats(_purchases(spark, base))


YEARLY_PURCHASE_STATS_SQL = """
SELECT CAST(year(date_of_purchase) AS INTEGER) AS year, count(*) AS purchases,
       sum(purchase_amount) AS total_amount, sum(purchase_amount) / count(*) AS avg_amount
FROM purchases GROUP BY 1
"""


def _features_sql(as_of: str) -> str:
    return f"""
SELECT customer_id,
       CAST(min(DATE '{as_of}' - date_of_purchase) AS INTEGER) AS recency,
       CAST(max(DATE '{as_of}' - date_of_purchase) AS INTEGER) AS first_purchase,
       count(*) AS frequency, avg(purchase_amount) AS amount
FROM purchases WHERE date_of_purchase < DATE '{as_of}' GROUP BY customer_id
"""


_TIER_SQL = """CASE WHEN recency > 1095 THEN 'inactive' WHEN recency > 730 THEN 'cold'
     WHEN recency > 365 THEN 'warm' ELSE 'active' END"""


def _segments_sql(as_of: str, split_new: bool = False) -> str:
    active_new = (
        "CASE WHEN amount >= 100 THEN 'active new high value' ELSE 'active new low value' END"
        if split_new else "'active new'"
    )
    return f"""
SELECT customer_id, recency, first_purchase, frequency, amount,
  CASE WHEN {_TIER_SQL} = 'warm' THEN
         CASE WHEN first_purchase <= 730 THEN 'warm new'
              WHEN amount >= 100 THEN 'warm high value' ELSE 'warm low value' END
       WHEN {_TIER_SQL} = 'active' THEN
         CASE WHEN first_purchase <= 365 THEN {active_new}
              WHEN amount >= 100 THEN 'active high value' ELSE 'active low value' END
       ELSE {_TIER_SQL} END AS segment
FROM ({_features_sql(as_of)}) f
"""


def rfm_features(spark: SparkSession, base: str) -> DataFrame:
    return rfm.rfm_features(_purchases(spark, base), AS_OF)


RFM_FEATURES_SQL = _features_sql("2026-01-01")


def rfm_recency_tier(spark: SparkSession, base: str) -> DataFrame:
    return rfm.rfm_recency_tier(rfm.rfm_features(_purchases(spark, base), AS_OF))


RFM_RECENCY_TIER_SQL = f"SELECT customer_id, recency, {_TIER_SQL} AS segment FROM ({RFM_FEATURES_SQL}) f"


def rfm_segments(spark: SparkSession, base: str) -> DataFrame:
    return rfm.segment_purchases(_purchases(spark, base), AS_OF)


RFM_SEGMENTS_SQL = _segments_sql("2026-01-01")


def rfm_segments_split_new(spark: SparkSession, base: str) -> DataFrame:
    return rfm.segment_purchases(_purchases(spark, base), AS_OF, split_new=True)


RFM_SEGMENTS_SPLIT_NEW_SQL = _segments_sql("2026-01-01", split_new=True)


def rfm_segment_counts(spark: SparkSession, base: str) -> DataFrame:
    return rfm.rfm_segment_counts(rfm.rfm_features(_purchases(spark, base), AS_OF))


RFM_SEGMENT_COUNTS_SQL = f"""
SELECT 'tier' AS level, {_TIER_SQL} AS segment, count(*) AS customers FROM ({RFM_FEATURES_SQL}) f GROUP BY 2
UNION ALL
SELECT 'segment' AS level, segment, count(*) AS customers FROM ({RFM_SEGMENTS_SQL}) s GROUP BY 2
"""


def rfm_segment_profile(spark: SparkSession, base: str) -> DataFrame:
    return rfm.rfm_segment_profile(rfm.segment_purchases(_purchases(spark, base), AS_OF))


RFM_SEGMENT_PROFILE_SQL = f"""
SELECT segment, round(avg(recency), 2) AS avg_r, round(avg(frequency), 2) AS avg_f,
       round(avg(amount), 2) AS avg_a
FROM ({RFM_SEGMENTS_SQL}) s GROUP BY segment
"""


def rfm_retrospective(spark: SparkSession, base: str) -> DataFrame:
    return rfm.segment_purchases(_purchases(spark, base), EARLIER)


RFM_RETROSPECTIVE_SQL = _segments_sql("2025-01-01")


def rfm_segment_growth(spark: SparkSession, base: str) -> DataFrame:
    p = _purchases(spark, base)
    return rfm.rfm_segment_growth(rfm.segment_purchases(p, EARLIER), rfm.segment_purchases(p, AS_OF))


RFM_SEGMENT_GROWTH_SQL = f"""
WITH b AS (SELECT segment, count(*) AS n FROM ({_segments_sql('2025-01-01')}) x GROUP BY 1),
     a AS (SELECT segment, count(*) AS n FROM ({_segments_sql('2026-01-01')}) y GROUP BY 1)
SELECT coalesce(b.segment, a.segment) AS segment, coalesce(b.n, 0) AS before, coalesce(a.n, 0) AS after,
       CASE WHEN coalesce(b.n, 0) = 0 THEN NULL
            ELSE 100.0 * (coalesce(a.n, 0) - b.n) / b.n END AS growth_pct
FROM b FULL JOIN a ON b.segment = a.segment
"""


def customer_period_revenue(spark: SparkSession, base: str) -> DataFrame:
    return rfm.customer_period_revenue(_purchases(spark, base), REVENUE_YEAR)


CUSTOMER_PERIOD_REVENUE_SQL = """
SELECT customer_id, sum(purchase_amount) AS revenue FROM purchases
WHERE year(date_of_purchase) = 2025 GROUP BY customer_id
"""


def rfm_segment_revenue(spark: SparkSession, base: str) -> DataFrame:
    p = _purchases(spark, base)
    return rfm.segment_revenue(
        rfm.segment_purchases(p, AS_OF), rfm.customer_period_revenue(p, REVENUE_YEAR)
    )


RFM_SEGMENT_REVENUE_SQL = f"""
SELECT s.segment, count(*) AS customers, sum(coalesce(r.revenue, 0)) AS total_revenue,
       avg(coalesce(r.revenue, 0)) AS avg_revenue
FROM ({RFM_SEGMENTS_SQL}) s LEFT JOIN ({CUSTOMER_PERIOD_REVENUE_SQL}) r USING (customer_id)
GROUP BY s.segment
"""


def rfm_forward_revenue(spark: SparkSession, base: str) -> DataFrame:
    p = _purchases(spark, base)
    return rfm.rfm_forward_revenue(
        rfm.segment_purchases(p, EARLIER), rfm.customer_period_revenue(p, REVENUE_YEAR)
    )


RFM_FORWARD_REVENUE_SQL = f"""
WITH x AS (
  SELECT s.segment, count(*) AS customers, avg(coalesce(r.revenue, 0)) AS avg_revenue
  FROM ({_segments_sql('2025-01-01')}) s LEFT JOIN ({CUSTOMER_PERIOD_REVENUE_SQL}) r USING (customer_id)
  GROUP BY s.segment)
SELECT segment, customers, avg_revenue,
       CAST(row_number() OVER (ORDER BY avg_revenue DESC, segment ASC) AS INTEGER) AS rank
FROM x
"""


def histogram(spark: SparkSession, base: str) -> DataFrame:
    return stats.histogram(rfm.rfm_features(_purchases(spark, base), AS_OF), "amount", 15)


def sample_fixed_size(spark: SparkSession, base: str) -> DataFrame:
    return stats.sample_fixed_size(_purchases(spark, base), 1000, 42)


def construct_datetimes(spark: SparkSession, base: str) -> DataFrame:
    from tablecraft.operators import datetimes

    return datetimes.construct_datetimes(_purchases(spark, base))


CONSTRUCT_DATETIMES_SQL = """
SELECT customer_id, CAST(year(date_of_purchase) AS INTEGER) AS y, CAST(month(date_of_purchase) AS INTEGER) AS m,
       CAST(day(date_of_purchase) AS INTEGER) AS d,
       TRY_CAST(printf('%04d-%02d-%02d', year(date_of_purchase), month(date_of_purchase), day(date_of_purchase) + 1) AS DATE) AS made_date,
       CAST(epoch(CAST(date_of_purchase AS TIMESTAMP)) * 1000 AS BIGINT) AS ms,
       CAST(date_of_purchase AS TIMESTAMP) AS from_ms
FROM purchases
"""


def least_profitable_segment(spark: SparkSession, base: str) -> DataFrame:
    p = _purchases(spark, base)
    return rfm.least_profitable_segment(
        rfm.segment_purchases(p, EARLIER, split_new=True), rfm.customer_period_revenue(p, REVENUE_YEAR)
    )


LEAST_PROFITABLE_SEGMENT_SQL = f"""
SELECT segment, avg(coalesce(revenue, 0)) AS avg_revenue
FROM ({_segments_sql('2025-01-01', split_new=True)}) s LEFT JOIN ({CUSTOMER_PERIOD_REVENUE_SQL}) r USING (customer_id)
WHERE segment IN {rfm.CONTESTED_SEGMENTS}
GROUP BY segment ORDER BY avg_revenue, segment LIMIT 1
"""


def customer_lifetime_value(spark: SparkSession, base: str, years: int = 10, discount: float = 0.10) -> DataFrame:
    p = _purchases(spark, base)
    return rfm.customer_lifetime_value(
        rfm.segment_purchases(p, EARLIER), rfm.segment_purchases(p, AS_OF), rfm.customer_period_revenue(p, REVENUE_YEAR),
        years, discount,
    )


CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH RECURSIVE moves AS (
  SELECT b.segment AS was, a.segment, count(*) / sum(count(*)) OVER (PARTITION BY b.segment) AS share
  FROM ({_segments_sql('2025-01-01')}) b JOIN ({_segments_sql('2026-01-01')}) a ON a.customer_id IS NOT DISTINCT FROM b.customer_id
  GROUP BY 1, 2),
today AS ({RFM_SEGMENT_REVENUE_SQL}),
steps AS (SELECT * FROM moves UNION ALL SELECT segment, segment, 1 FROM today WHERE segment NOT IN (SELECT was FROM moves)),
held AS (
  SELECT 0 AS year, segment, CAST(customers AS DOUBLE) AS customers FROM today
  UNION ALL
  SELECT h.year + 1, s.segment, sum(h.customers * s.share) FROM held h JOIN steps s ON h.segment = s.was
  WHERE h.year < 10 GROUP BY 1, 2),
years AS (SELECT CAST(unnest(range(0, 11)) AS INTEGER) AS year)
SELECT y.year, t.segment, coalesce(h.customers, 0) AS customers, coalesce(h.customers, 0) * t.avg_revenue AS revenue,
       coalesce(h.customers, 0) * t.avg_revenue / pow(1.1, y.year) AS discounted_revenue
FROM years y CROSS JOIN today t LEFT JOIN held h ON h.year = y.year AND h.segment = t.segment
"""


def next_year_buyers(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Learn from the customers of two years ago, score last year's; how well the scores rank these is logged.

    The model is saved to ``model_path``, by default in a new folder below the checkpoint folder.
    """
    path = model_path or scratch_dir(spark, "buyer-model")
    scored, quality = repurchase.next_year_buyers(_purchases(spark, base), dt.date(2024, 1, 1), EARLIER, path)
    log.info("area under the ROC curve of next year's buyers: %.3f", quality)
    return scored


def active_customers_by_month(spark: SparkSession, base: str) -> DataFrame:
    """About how many customers bought in the twelve months up to each month, from daily summaries below the checkpoint folder."""
    summaries = scratch_dir(spark, "daily-customers")
    active_users.summarize_days(_purchases(spark, base), "date_of_purchase", "customer_id", summaries)
    return active_users.active_by_month(spark, summaries)


#: Exact numbers, of which the estimates may differ by 5 % or 2 customers.
ACTIVE_CUSTOMERS_BY_MONTH_SQL = """
WITH m AS (SELECT unnest(generate_series(date_trunc('month', min(date_of_purchase)), date_trunc('month', max(date_of_purchase)), INTERVAL 1 MONTH)) AS month FROM purchases)
SELECT CAST(m.month AS DATE) AS month, count(DISTINCT customer_id) AS customers
FROM m LEFT JOIN purchases ON date_trunc('month', date_of_purchase) BETWEEN m.month - INTERVAL 11 MONTH AND m.month GROUP BY 1
"""

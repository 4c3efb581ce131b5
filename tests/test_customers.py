"""RFM segmentation: boundary days, thresholds, conservation laws, SQL comparisons."""

import datetime as dt

import pytest

from oracle import compare
from tablecraft.operators import clustering, rfm, stats
from tablecraft.plans import customers, segments

AS_OF = dt.date(2026, 1, 1)


def _p(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, purchase_amount double, date_of_purchase date")


def test_tier_boundaries(spark):
    def d(days):
        return AS_OF - dt.timedelta(days=days)

    rows = [("a", 10.0, d(365)), ("b", 10.0, d(366)), ("c", 10.0, d(730)), ("d", 10.0, d(731)),
            ("e", 10.0, d(1095)), ("f", 10.0, d(1096)), ("g", 10.0, AS_OF)]
    tiers = {r[0]: r[2] for r in rfm.rfm_recency_tier(rfm.rfm_features(_p(spark, rows), AS_OF)).collect()}
    assert tiers == {"a": "active", "b": "warm", "c": "warm", "d": "cold", "e": "cold", "f": "inactive"}


def test_segments_threshold_and_new(spark):
    def d(days):
        return AS_OF - dt.timedelta(days=days)

    rows = [
        ("new", 5.0, d(10)),  # first purchase within a year -> active new
        ("hv", 100.0, d(10)), ("hv", 100.0, d(400)),  # amount exactly 100 is high value
        ("lv", 99.0, d(10)), ("lv", 99.0, d(400)),
        ("wn", 1.0, d(400)),
    ]
    seg = {r["customer_id"]: r["segment"] for r in rfm.segment_purchases(_p(spark, rows), AS_OF).collect()}
    assert seg == {"new": "active new", "hv": "active high value", "lv": "active low value", "wn": "warm new"}
    split = {r["customer_id"]: r["segment"] for r in rfm.segment_purchases(_p(spark, rows), AS_OF, split_new=True).collect()}
    assert split["new"] == "active new low value"


def test_segment_counts_sum_to_customers(spark, data_dir):
    counts = customers.rfm_segment_counts(spark, data_dir).collect()
    n = customers.rfm_features(spark, data_dir).count()
    for level in ("tier", "segment"):
        assert sum(r["customers"] for r in counts if r["level"] == level) == n


def test_revenue_is_conserved(spark, data_dir):
    total = sum(r["total_revenue"] for r in customers.rfm_segment_revenue(spark, data_dir).collect())
    direct = sum(r["revenue"] for r in customers.customer_period_revenue(spark, data_dir).collect())
    assert total == pytest.approx(direct)


NAMES = ["days_since", "yearly_purchase_stats", "rfm_features", "rfm_recency_tier", "rfm_segments",
         "rfm_segments_split_new", "rfm_segment_counts", "rfm_segment_profile", "rfm_retrospective",
         "rfm_segment_growth", "customer_period_revenue", "rfm_segment_revenue", "rfm_forward_revenue",
         "construct_datetimes"]


@pytest.mark.parametrize("name", NAMES)
def test_customers_match_sql(spark, data_dir, name):
    ok, msg = compare(getattr(customers, name)(spark, data_dir), getattr(customers, name.upper() + "_SQL"), data_dir)
    assert ok, msg


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 3, 15]], "v double")
    h = stats.histogram(df, "v", 15).orderBy("bucket").collect()
    assert len(h) == 15 and sum(r["count"] for r in h) == 5
    assert h[-1]["count"] == 1 and h[0]["lower"] == 0.0 and h[-1]["upper"] == 15.0
    const = stats.histogram(spark.createDataFrame([(2.0,), (2.0,)], "v double"), "v", 15).collect()
    assert len(const) == 1 and const[0]["count"] == 2


def test_sample_fixed_size_is_exact_and_stable(spark, data_dir):
    a = customers.sample_fixed_size(spark, data_dir)
    b = customers.sample_fixed_size(spark, data_dir)
    assert a.count() == 1000
    assert a.exceptAll(b).count() == 0


def test_standardized_features(spark, data_dir):
    pts = segments.standardize_features(spark, data_dir)
    row = pts.selectExpr("avg(recency_z) m", "stddev_samp(recency_z) s").first()
    assert abs(row["m"]) < 1e-9 and row["s"] == pytest.approx(1.0)


def test_divisive_kmeans_laws(spark):
    # Made-up points: three well separated blobs.
    rows = [(f"c{i}", float(cx + (i % 5) * 0.01), float(cy), 0.0)
            for i, (cx, cy) in enumerate([(0, 0)] * 20 + [(10, 0)] * 20 + [(0, 10)] * 20)]
    pts = spark.createDataFrame(rows, "customer_id string, recency_z double, frequency_z double, log_amount_z double")
    fit = clustering.bisecting_kmeans(pts, 3, 1)
    assert fit.clusters == 3
    sizes = sorted(r["count"] for r in fit.assignments.groupBy("cluster").count().collect())
    assert sizes == [20, 20, 20]
    one = clustering.bisecting_kmeans(pts, 1, 1)
    assert fit.training_cost <= one.training_cost
    again = clustering.bisecting_kmeans(pts, 3, 1)
    assert fit.assignments.exceptAll(again.assignments).count() == 0
    assert clustering.silhouette(fit.labelled, "cluster") > 0.9


def test_whole_segmentation_agrees_with_the_chosen_count(spark, data_dir):
    scores = segments.choose_cluster_count(spark, data_dir).collect()
    assert [r["k"] for r in scores] == [3, 4] and all(-1 <= r["mean_silhouette"] <= 1 for r in scores)
    best = [r["k"] for r in scores if r["best"]]
    assert len(best) == 1
    profile = segments.rfm_statistical_segmentation(spark, data_dir).collect()
    assert sorted(r["cluster"] for r in profile) == list(range(len(profile))) and len(profile) <= best[0]
    assert sum(r["customers"] for r in profile) == segments.standardize_features(spark, data_dir).count()


def test_cluster_profile_matches_sql(spark, data_dir):
    ok, msg = compare(segments.cluster_profile(spark, data_dir), segments.CLUSTER_PROFILE_SQL, data_dir)
    assert ok, msg

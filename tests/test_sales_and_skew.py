"""Sales and skew jobs: small built rows with odd cases, plus DuckDB comparisons."""


import pytest

from oracle import compare
from tablecraft.operators import sales, skew
from tablecraft.plans import sales as sales_plans

ORDER_COLS = "order_id string, product_id string, seller_id string, date string, num_pieces_sold string, bill_raw_text string"


@pytest.fixture
def products(spark):
    return spark.createDataFrame(
        [("0", "p0", "7.5"), ("1", "p1", " 12"), ("2", "p2", "640"), ("3", "p3", "N/A"), ("a-b", "hy", "5")],
        "product_id string, product_name string, price string",
    )


def _orders(spark, ids):
    pieces = ["4", " 9", "71"]
    rows = [(str(i), pid, "0", "2025-06-01", pieces[i % 3], "AbA") for i, pid in enumerate(ids)]
    return spark.createDataFrame(rows, ORDER_COLS)


@pytest.mark.parametrize(
    "ids,expected",
    [(["77", "78"], 0), (["2", "77", "2", "2", None], 1), (["1", "a-b", "1", "3", "0", "5000"], 4)],
)
def test_products_sold_count_examples(spark, products, ids, expected):
    got = sales.products_sold_count(products, _orders(spark, ids)).first()[0]
    assert got == expected


def test_avg_revenue_matches_rowwise_mean_and_salted_join(spark, products):
    orders = spark.createDataFrame(
        [
            ("1", "0", "0", "2025-06-01", "6", "x"),
            ("1", "0", "0", "2025-06-01", "6", "x"),  # repeated row counts twice
            ("2", "1", "1", "2025-06-01", " 11", "y"),
            ("3", "3", "1", "2025-06-01", "5", "y"),  # price N/A: left out
            ("4", None, "1", None, "7", "z"),  # null product: drops out
            ("5", "a-b", "1", "2025-06-01", "2", "z"),  # hyphenated key must match exactly
            ("6", "0", "2", "2025-06-01", "n/a", "z"),  # pieces not a number: left out
        ],
        ORDER_COLS,
    )
    expected = (7.5 * 6 * 2 + 12 * 11 + 5 * 2) / 4
    assert sales.avg_order_revenue(orders, products).first()[0] == pytest.approx(expected)
    for spread in (1, 7, 150):
        got = skew.salted_join_revenue(orders, products, spread=spread, n_hot=2).first()[0]
        assert got == pytest.approx(expected)


def test_the_engine_splits_a_hot_key(spark, products):
    hot = spark.range(200_000).repartition(16).selectExpr("string(id) order_id", "if(id % 10 < 9, '0', '1') product_id", "'2' num_pieces_sold")
    out, report = skew.skew_join_adaptive(hot, products, "4KB", 1.5, "4KB")
    assert report["skew_split"] and out.first()[0] == pytest.approx(0.9 * 15 + 0.1 * 24)


def test_salted_join_leaves_the_bill_text_unread(spark, small_dir):
    plan = skew.executed_plan_text(sales_plans.salted_join_revenue(spark, small_dir))
    assert "order_id" in plan and "bill_raw_text" not in plan


def test_rows_without_a_key_join_nothing(spark):
    fact = spark.createDataFrame([(1, "a"), (2, None), (3, None), (4, "zz")], "n int, k string")
    dim = spark.createDataFrame([("a", "A"), (None, "none")], "k string, name string")
    assert sorted(map(tuple, skew.skew_join_null_keys(fact, dim, "k", ["name"]).collect())) == [(1, "a", "A"), (2, None, None), (3, None, None), (4, "zz", None)]


def test_salt_is_deterministic_and_spread(spark):
    rows = [(str(i), "0", "0", "d", "1", f"b{i}") for i in range(3000)] + [("x", "9", "0", "d", "1", "b")]
    orders = spark.createDataFrame(rows, ORDER_COLS)
    hot = skew.hot_keys(orders, 1)
    salted = skew.salt_fact_keys(orders, hot, spread=150)
    counts = salted.where("product_id = '0'").groupBy("salt").count().collect()
    assert max(r["count"] for r in counts) <= 3 * 3000 / 150
    assert salted.where("product_id = '9'").first()["salt"] == 0
    again = skew.salt_fact_keys(orders, hot, spread=150)
    assert salted.exceptAll(again).count() == 0


def test_replicate_dimension(spark, products):
    hot = spark.createDataFrame([("0", 10), ("missing", 5)], "product_id string, cnt bigint")
    rep = skew.salt_replicate_dimension(products, hot, spread=5)
    assert rep.where("product_id = '0'").count() == 5
    assert rep.where("product_id = '1'").select("salt").collect()[0][0] == 0
    assert rep.where("product_id = 'missing'").count() == 0


def test_seller_categories_one_label_per_seller(spark):
    rows = []
    # product p: three distinct totals 10 < 20 < 30 -> least, second, (top unlabeled)
    for seller, n in (("a", 10), ("b", 20), ("c", 30)):
        rows.append(("1", "p", seller, "d", str(n), "t"))
    # product q: single seller -> only/tied; product r: two sellers tied
    rows += [("2", "q", "a", "d", "5", "t"), ("3", "r", "a", "d", "4", "t"), ("4", "r", "b", "d", "4", "t")]
    # product s: two totals -> the lower one is second top
    rows += [("5", "s", "a", "d", "1", "t"), ("6", "s", "b", "d", "9", "t")]
    got = {(r[0], r[1]): r[2] for r in sales.seller_categories(spark.createDataFrame(rows, ORDER_COLS)).collect()}
    assert got[("p", "a")] == sales.LEAST
    assert got[("p", "b")] == sales.SECOND_TOP
    assert ("p", "c") not in got
    assert got[("q", "a")] == sales.ONLY_OR_TIED
    assert got[("r", "a")] == got[("r", "b")] == sales.ONLY_OR_TIED
    assert got[("s", "a")] == sales.SECOND_TOP


def test_bill_hash_leading_zero_and_iteration(spark):
    # md5('a') starts with a zero; full width must be kept.
    df = spark.createDataFrame([("2", "a"), ("4", "AAb"), ("3", "a"), ("x", None)], "order_id string, bill_raw_text string")
    rows = {r["order_id"]: r for r in sales.bill_hash(df.select("order_id", "bill_raw_text")).collect()}
    assert rows["2"]["hash"] == "0cc175b9c0f1b6a831c399e269772661"
    assert rows["3"]["hash_type"] == "sha256" and len(rows["3"]["hash"]) == 64
    assert rows["x"]["hash"] is None
    it = {r["order_id"]: r["hash"] for r in sales.bill_hash_iterated(df).collect()}
    import hashlib

    once = hashlib.md5(b"AAb").hexdigest()
    assert it["4"] == hashlib.md5(once.encode()).hexdigest()
    assert it["2"] == rows["2"]["hash"]


NAMES = [
    "avg_order_revenue", "products_sold_count", "distinct_products_per_day", "top_product_by_orders",
    "orders_per_product", "seller_quota_contribution", "seller_dense_ranks", "seller_categories",
    "bill_hash", "duplicate_hashes", "bill_hash_iterated", "join_anti", "hot_keys",
    "salt_replicate_dimension", "skew_join_null_keys", "full_salting_revenue", "sales_cube_limited", "order_quality_report",
]


@pytest.mark.parametrize("name", NAMES)
def test_sales_match_sql(spark, data_dir, name):
    df = getattr(sales_plans, name)(spark, data_dir)
    ok, msg = compare(df, getattr(sales_plans, name.upper() + "_SQL"), data_dir)
    assert ok, msg


def test_salted_equals_plain_on_tables(spark, data_dir):
    ok, msg = compare(sales_plans.salted_join_revenue(spark, data_dir), sales_plans.AVG_ORDER_REVENUE_SQL, data_dir)
    assert ok, msg
    ok, msg = compare(sales_plans.salted_count_per_key(spark, data_dir), sales_plans.ORDERS_PER_PRODUCT_SQL, data_dir)
    assert ok, msg


def test_approx_distinct_within_bound(spark, data_dir):
    approx = {r[0]: r[1] for r in sales_plans.approx_distinct_products_per_day(spark, data_dir).collect()}
    exact = {r[0]: r[1] for r in sales_plans.distinct_products_per_day(spark, data_dir).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= max(2, 0.05 * v)


def test_revenue_plan_is_pre_aggregated(spark, data_dir):
    df = sales_plans.avg_order_revenue(spark, data_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    # Column pruning: the order scan never reads the bill text.
    assert "bill_raw_text" not in plan

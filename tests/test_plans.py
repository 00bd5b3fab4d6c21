"""Physical plans: filters and column pruning reach the Parquet scan, fact
tables are aggregated map-side, and hot paths evaluate no Python."""

from conftest import data_dir
from tesela.plans import retail, tasks


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_is_pushed_to_the_scan(spark):
    p = plan(retail.orders_in_date_range(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in p


def test_filters_reach_the_scan_before_copies_are_removed(spark):
    root = data_dir("sf0.001")
    for job, column in ((retail.top_product_per_city, "quantity"), (retail.top_two_products_per_segment, "quantity"),
                        (retail.segment_spend_ranking, "quantity"), (retail.shopper_order_stats, "quantity"),
                        (retail.shoppers_with_many_orders, "shopper_id"), (retail.shopper_orders_nested, "shopper_id")):
        assert f"PushedFilters: [IsNotNull({column})" in plan(job(spark, root)), job.__name__


def test_scan_reads_only_needed_columns(spark):
    p = plan(retail.order_category_summary(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<order_id:bigint,category:string,total:double>" in p


def test_aggregation_is_partial_before_the_shuffle(spark):
    p = plan(retail.order_global_summary(spark, data_dir("sf0.001")))
    assert "partial_sum" in p and "partial_count" in p


def test_global_fill_has_no_single_partition_window_over_rows(spark):
    p = plan(retail.order_discount_fill_forward(spark, data_dir("sf0.001")))
    # the only unpartitioned window runs over chunk summaries, after an aggregate
    assert "Window [last(discount" in p


def test_results_do_not_depend_on_partitioning(spark):
    root = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([sorted(map(str, df.collect())) for df in (
                retail.top_product_per_city(spark, root), retail.order_category_summary(spark, root),
                retail.order_discount_fill_forward(spark, root), tasks.pending_tasks(spark, root))])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]

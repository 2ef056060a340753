"""Physical plans: broadcast lookups, pushed filters, pruned scans, no Python evaluation."""

from conftest import data_dir

from triplake import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_zone_join_is_broadcast_and_jvm_only(spark):
    p = plan(jobs.zone_hourly_metrics(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
    assert "PythonUDF" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_month_filter_reaches_the_scan(spark):
    p = plan(jobs.scan_dataset_months(spark, data_dir("sf0.01")))
    assert "PushedFilters: [In(source_month" in p or "PushedFilters: [IsNotNull(source_month), In(source_month" in p


def test_counts_read_one_column(spark):
    p = plan(jobs.source_row_counts(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<source_month:string>" in p


def test_quality_rules_scan_once_without_python(spark):
    df = jobs.bronze_quality_report(spark, data_dir("sf0.01"))
    assert df.count() == 7
    from triplake.operators import quality
    from triplake.sources import tables
    lines = tables.read_bronze_lines(spark, data_dir("sf0.01"))
    p = plan(quality.bronze_quality_report(lines, "yellow/2025-08/", "2025-08"))
    assert p.count("FileScan") == 1
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p
    assert "StringStartsWith(file_path,yellow/2025-08/)" in p


def test_page_ranks_only_after_pruning_ranges(spark):
    p = plan(jobs.page_rows(spark, data_dir("sf0.01")))
    window = p.index("Window [row_number()")
    exchange = p.index("Exchange hashpartitioning(source_month", window)
    join = p.index("BroadcastHashJoin", exchange)
    assert window < exchange < join
    assert "Window [sum(_n" in p[join:]


def test_only_changed_months_are_summed_again(spark, tmp_path):
    from triplake.operators import merge
    from triplake.sources import tables
    trips = tables.read_trip_records(spark, data_dir("sf0.001"))
    out_of_date = lambda: merge.months_out_of_date(spark, f"{tmp_path}/silver", f"{tmp_path}/sums")
    merge.write_silver(trips, f"{tmp_path}/silver")
    assert len(out_of_date()) == 8
    merge.update_sums(spark, f"{tmp_path}/silver", f"{tmp_path}/sums", merge.payment_day_sums)
    assert out_of_date() == []
    merge.write_silver(trips, f"{tmp_path}/silver", ["2025-08"])
    assert out_of_date() == ["2025-08"]


def test_intermediates_are_deleted(spark, tmp_path):
    """A checkpoint goes once nothing refers to it any more."""
    import gc
    import os
    import time
    from triplake.session import cut_lineage, shared_dir

    def held():
        return {os.path.join(d, n) for d, names, _ in os.walk(shared_dir(spark).removeprefix("file:"))
                for n in names if n.startswith("rdd-")}

    before = held()
    df = cut_lineage(spark.range(1000))
    assert df.count() == 1000 and held() - before
    made = held() - before
    del df
    for _ in range(50):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.2)
        if not made & held():
            return
    raise AssertionError("the checkpoint is still there")

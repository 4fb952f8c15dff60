"""Physical plans: no Python in the model plans, no cartesian products,
filters reach the Parquet scan, top-1 windows are limited before the shuffle."""

from civiclake.plans import analytics, audits, build, landing
from civiclake.sources import pages
from civiclake.sources.tables import read_load_runs, read_permit_pages, read_permit_records
from civiclake.sources.warehouse import Warehouse


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_models_run_without_python_or_cartesian_products(spark, sf001):
    bronze = read_permit_records(spark, sf001)
    tables = build.silver.full_build(bronze)
    for name, df in tables.items():
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name


def test_issue_day_filter_is_pushed_to_the_scan(spark, sf001):
    df = audits.issue_day_filter_job(spark, sf001, day="2024-09-10")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(issuedate), EqualTo(issuedate,2024-09-10)]" in text


def test_scans_read_only_needed_columns(spark, sf001):
    df = build.silver.label_dimension(read_permit_records(spark, sf001), "typeofwork", "id_work_type")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<typeofwork:string>" in text


def test_top_one_per_permit_is_limited_before_the_shuffle(spark, sf001):
    df = analytics.current_permits(read_permit_records(spark, sf001))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text


def test_models_have_no_unpartitioned_window(spark, sf001):
    from civiclake.plans import silver

    tables = silver.full_build(read_permit_records(spark, sf001))
    for name, df in tables.items():
        assert "SinglePartition" not in plan_text(df), name


def test_incremental_versions_shuffle_raw_rows_once(spark, sf001):
    from civiclake.plans import silver
    from civiclake.sources.tables import read_stored_permits

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = silver.current_versions(read_permit_records(spark, sf001), read_stored_permits(spark, sf001).select("id_permit"))
        text = plan_text(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert text.count("WindowGroupLimit") == 2
    # one exchange for the raw rows (after the partial limit), one for the narrow stored ids
    assert text.count("Exchange hashpartitioning") == 2


def test_choosing_pages_does_not_move_their_records(spark, sf001):
    landed, runs = read_permit_pages(spark, sf001), read_load_runs(spark, sf001)
    scan = pages.scanned_pages(landed)
    for df in (pages.page_scan_report(landed), pages.loadable_runs(scan, runs), landing.empty_runs_job(spark, sf001)):
        below = df._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")[1]
        moved = below.splitlines()[1]
        assert "n_records" in moved and ", results#" not in moved and "[results#" not in moved, moved


def test_batches_are_read_by_partition(spark, sf001, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.load_batches(read_permit_records(spark, sf001).limit(500))
    batch = wh.own_batch_ids()[0]
    text = plan_text(wh.batches([batch]))
    filters = text.split("PartitionFilters: [")[1].split("]")[0]
    assert str(batch) in filters and "Exchange" not in text

"""Keyed tables, slow-batch alerts, the column check, publishing, and plan shapes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from telemetra.functions.codec import decode_messages
from telemetra.operators.cleaning import clean_readings
from telemetra.plans import archive_jobs, report_jobs, topic_jobs
from telemetra.sources import archive, keyed_table, tables
from telemetra.streaming import alerts_stream
from tests.conftest import sf_dir
from tests.sql_check import assert_same_rows, rows_of_spark

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 11, tzinfo=UTC)


def progress_rows(spark, rates):
    """Progress events made up for the test: one query, one run, a batch a minute.

    ``rates`` holds (input rate, processed rate) per batch.
    """
    rows = []
    for i, (inp, proc) in enumerate(rates):
        rows.append(("minute_stats_writer", "q1", "r1", i, T0 + dt.timedelta(minutes=i), 10,
                     inp, proc, 1000, 500, None, None, '{"t":{"0":1}}'))
    return spark.createDataFrame(rows, alerts_stream.PROGRESS_SCHEMA)


RATES = [(1.0, 2.0), (5.0, 1.0), (5.0, 1.0), (5.0, 1.0), (1.0, 2.0),
         (5.0, 1.0), (5.0, 1.0), (None, 1.0), (5.0, 1.0), (5.0, float("nan")),
         (5.0, 1.0), (5.0, 1.0), (5.0, 1.0), (5.0, 1.0)]


def test_keyed_table_keeps_latest_batch_per_key(spark, scratch):
    path = f"{scratch}/kt"
    first = spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int")
    keyed_table.append_changes(first, path, 0)
    keyed_table.append_changes(spark.createDataFrame([("a", 2)], "k string, v int"), path, 1)
    keyed_table.append_changes(spark.createDataFrame([("a", 3)], "k string, v int"), path, 1)
    got = sorted(keyed_table.read_latest(spark, path, ["k"]).collect())
    assert [tuple(r) for r in got] == [("a", 3), ("b", 1)]


def test_column_check_names_every_missing_column(spark, scratch):
    stats = tables.minute_stats(spark, sf_dir("sf0.001")).drop("num_events", "avg_temperature")
    stats.write.parquet(f"{scratch}/stats")
    with pytest.raises(report_jobs.MissingColumnsError) as err:
        report_jobs.required_column_check(spark, sf_dir("sf0.001"), table_path=f"{scratch}/stats")
    assert "avg_temperature" in str(err.value) and "num_events" in str(err.value)


def test_column_check_previews_actual_rows(spark):
    folder = sf_dir("sf0.001")
    preview = report_jobs.required_column_check(spark, folder)
    rows = preview.collect()
    assert len(rows) == 10
    assert preview.columns == tables.minute_stats(spark, folder).columns
    assert preview.subtract(tables.minute_stats(spark, folder)).count() == 0


def test_published_records_decode_to_the_archive(spark):
    folder = sf_dir("odd")
    published = report_jobs.publish_readings(spark, folder)
    back = decode_messages(published)
    original = tables.reading_archive(spark, folder)
    norm = [F.col("device_id"), F.col("event_time"), F.col("status"),
            F.coalesce(F.col("event_duration").cast("string"), F.lit("null")).alias("d"),
            F.coalesce(F.col("temperature").cast("string"), F.lit("null")).alias("t")]
    assert back.count() == original.count()
    assert back.select(*norm).exceptAll(original.select(*norm)).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [archive_jobs.busy_device_days, archive_jobs.sigma_trimmed_readings,
                                 topic_jobs.device_activity_sessions, topic_jobs.fleet_daily_summary,
                                 topic_jobs.top_devices_daily])
def test_core_plans_stay_in_the_jvm(spark, job):
    plan = _plan(job(spark, sf_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark):
    df = topic_jobs.oversized_payloads(spark, sf_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<key:binary,value:binary>" in plan


def test_top_devices_limit_runs_before_the_shuffle(spark):
    plan = _plan(topic_jobs.top_devices_daily(spark, sf_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_active_device_estimate_is_within_its_error(spark):
    folder = sf_dir("sf0.01")
    # dates as day numbers: some decoded clocks lie beyond the years Python dates hold
    est = {r.day: (r.devices, r.readings) for r in topic_jobs.approx_daily_active_devices(spark, folder)
           .select(F.unix_date("date").alias("day"), "devices", "readings").collect()}
    clean = topic_jobs._clean(spark, folder).where("device_id IS NOT NULL AND event_time IS NOT NULL")
    exact = {r.day: (r.d, r.n) for r in clean.groupBy(F.unix_date(F.to_date("event_time")).alias("day"))
             .agg(F.count_distinct("device_id").alias("d"), F.count(F.lit(1)).alias("n")).collect()}
    assert set(est) == set(exact)
    for day, (devices, readings) in est.items():
        assert readings == exact[day][1]
        assert abs(devices - exact[day][0]) <= 0.1 * exact[day][0]


def test_incremental_report_reads_only_affected_days(spark, scratch):
    from telemetra.sources import archive
    folder = sf_dir("sf0.01")
    archive.write_archive_by_day(tables.reading_archive(spark, folder), f"{scratch}/by_day")
    by_day = archive.read_archive_by_day(spark, f"{scratch}/by_day")
    report = f"{scratch}/report"
    from telemetra.operators.daily import trimmed_p95
    archive.write_report_csv(trimmed_p95(by_day.drop("date")), report, ["date"])
    new = by_day.where("date = DATE'2024-03-05'").drop("date").limit(50)
    report_jobs.update_report(spark, report, by_day, new)
    got = archive.read_report_csv(spark, report)
    day = F.col("date") == F.lit("2024-03-05").cast("date")
    before = trimmed_p95(by_day.drop("date"))
    after = trimmed_p95(by_day.drop("date").unionByName(new))
    want = before.where(~day).unionByName(after.where(day))
    assert sorted(got.collect()) == sorted(want.collect())
    affected = new.select(F.to_date("event_time").alias("date")).distinct()
    plan = _plan(by_day.join(affected, "date", "left_semi"))
    assert "dynamicpruning" in plan.lower()


def test_keyed_table_compaction_keeps_current_rows(spark, scratch):
    path = f"{scratch}/kt"
    keyed_table.append_changes(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int"), path, 0)
    keyed_table.append_changes(spark.createDataFrame([("a", 2)], "k string, v int"), path, 4)
    keyed_table.compact(spark, path, ["k"], f"{scratch}/compacted")
    got = keyed_table.read_changes(spark, f"{scratch}/compacted")
    assert sorted((r.k, r.v, r.batch_id) for r in got.collect()) == [("a", 2, 4), ("b", 1, 4)]


@pytest.mark.parametrize("job", [archive_jobs.busy_device_days, topic_jobs.device_activity_sessions,
                                 topic_jobs.late_reading_audit])
def test_results_do_not_depend_on_partitioning(spark, job):
    folder = sf_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rows_of_spark(job(spark, folder))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of_spark(job(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    # equal up to the order in which partial sums were added
    assert_same_rows(few, many)


def test_device_filter_prunes_archive_folders(spark, scratch):
    from telemetra.sources import archive
    archive.write_partitioned(tables.reading_archive(spark, sf_dir("sf0.001")), f"{scratch}/a", ["device_id"])
    df = archive.read_archive(spark, f"{scratch}/a").where(F.col("device_id") == "device_id_1")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(device_id" in plan and "device_id_1" in plan


def test_archive_of_many_devices_is_listed_by_a_few_hundred_tasks(spark, scratch):
    readings = spark.range(250).select(F.concat(F.lit("d"), "id").alias("device_id"), F.lit(1.0).alias("event_duration"))
    archive.write_partitioned(readings, f"{scratch}/archive", ["device_id"])
    spark.sparkContext.setJobGroup(scratch, "listing")
    try:
        found = archive.read_archive(spark, f"{scratch}/archive")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = [stage for job in status.getJobIdsForGroup(scratch) for stage in status.getJobInfo(job).stageIds]
    assert stages and all(status.getStageInfo(stage).numTasks <= 200 for stage in stages)
    assert found.count() == 250


def test_clean_readings_convert_each_tested_field_once(spark):
    messages = spark.createDataFrame([(b"a", b'{"temperature": 1, "event_duration": 2, "status": "ok"}')], "key binary, value binary")
    clean = clean_readings(decode_messages(messages))
    plan = clean._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter " in line]
    assert filters and not any("variant" in line for line in filters)
    assert [tuple(row) for row in clean.collect()] == [("a", None, 2.0, 1.0, "ok")]

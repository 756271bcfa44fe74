"""Options for the Kafka source and sink and for S3A; the command line on stored tables.

No broker or object store is reachable here, so these check the options a
job hands to Spark, and run the file-based commands end to end.
"""

import json

from telemetra.__main__ import main
from telemetra.sources.object_store import s3a_settings
from tests.conftest import sf_dir


def test_s3a_path_style_only_for_local_endpoints():
    local = s3a_settings("k", "s", "http://localhost:4566")
    remote = s3a_settings("k", "s", "https://s3.eu-west-1.amazonaws.com")
    assert local["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert remote["spark.hadoop.fs.s3a.path.style.access"] == "false"
    assert "spark.hadoop.fs.s3a.access.key" not in s3a_settings()


def test_command_line_report_and_check(spark, scratch):
    from telemetra.sources import archive, tables
    folder = sf_dir("sf0.01")
    archive.write_partitioned(tables.reading_archive(spark, folder), f"{scratch}/archive", ["device_id"])
    main(["percentile-report", "--archive", f"{scratch}/archive", "--report", f"{scratch}/report"])
    assert archive.read_report_csv(spark, f"{scratch}/report").count() > 0
    main(["check-columns", "--table", f"{folder}/minute_stats.parquet",
          "--rules", f"{folder}/schema_rules.parquet"])

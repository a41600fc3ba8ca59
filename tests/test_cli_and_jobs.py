"""The command line runs a job and writes its output; a named streaming run
continues from its checkpoint with the same result."""

import tempfile

from conftest import rows_of_spark, sf_dir
from fleetcast import jobs
from fleetcast.__main__ import job_names, main


def test_cli_writes_job_output(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/hist"
    main(["age_histogram_by_model", sf_dir("sf0.001"), "--out", out])
    written = spark.read.parquet(out)
    assert rows_of_spark(written) == rows_of_spark(jobs.age_histogram_by_model(spark, sf_dir("sf0.001")))
    assert "wide_labeled_feature_table" in job_names() and "ensure_model" not in job_names()


def test_named_stream_run_continues(spark):
    base = sf_dir("sf0.001")
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp").rsplit("/", 1)[1]
    first = rows_of_spark(jobs.stream_anomaly_hours(spark, base, run=run))
    again = rows_of_spark(jobs.stream_anomaly_hours(spark, base, run=run))
    assert first == again and len(first) > 0

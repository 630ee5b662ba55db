"""Loading, export, payload and stream jobs against their result SQL."""

from __future__ import annotations

import pytest

from tagwise.plans import io_jobs

from conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


def test_rejects_complement_parsed_rows(spark):
    """Every line is either a status or a reject, never both."""
    path = data_dir("sf0.01")
    good = io_jobs.parse_statuses(spark, path).select("line_id")
    bad = io_jobs.status_rejects(spark, path).select("line_id")
    lines = spark.read.parquet(f"{path}/status_stream.parquet").select("line_id")
    assert good.join(bad, "line_id").count() == 0
    assert good.count() + bad.count() == lines.count()

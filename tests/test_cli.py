"""The command line runs a job and writes its result."""

from __future__ import annotations

import os

from mercato.__main__ import main
from mercato.plans import graph as graph_jobs


def test_job_writes_its_result(spark, small_dir, scratch):
    out = os.path.join(scratch, "graph")
    assert main(["job", "interaction_graph", small_dir, out]) == 0
    written = spark.read.parquet(out)
    assert written.count() == graph_jobs.interaction_graph(spark, small_dir).count()


def test_jobs_are_listed(capsys):
    assert main(["jobs"]) == 0
    assert "window_metrics_batch" in capsys.readouterr().out

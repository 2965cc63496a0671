"""Physical plans: one scan per derivation, pruned columns, no Python in batch jobs."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from mercato.plans import graph as graph_jobs
from mercato.plans import windows as window_jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize(
    "job", [graph_jobs.graph_vertices, graph_jobs.graph_edges, graph_jobs.interaction_graph, graph_jobs.graph_counts],
    ids=lambda j: j.__name__,
)
def test_graph_jobs_scan_the_events_once(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert len(re.findall(r"FileScan parquet", plan)) == 1


def test_scans_read_only_the_columns_used(spark, small_dir):
    plan = _plan(window_jobs.window_action_counts(spark, small_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<ts:timestamp,action_type:string>"]
    plan = _plan(graph_jobs.graph_edges(spark, small_dir))
    assert re.findall(r"ReadSchema: (struct<[^>]*>)", plan) == [
        "struct<user_id:string,product_id:string,seller_id:string,action_type:string>"
    ]


def test_top_k_limits_before_the_shuffle(spark, small_dir):
    plan = _plan(graph_jobs.top_degree_vertices(spark, small_dir))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize(
    "job", [graph_jobs.graph_counts, graph_jobs.interaction_graph, graph_jobs.merged_graph_degrees, graph_jobs.graph_summary_by_type],
    ids=lambda j: j.__name__,
)
def test_distinct_elements_are_held_in_narrow_rows(spark, small_dir, job):
    keys = [k.split(",") for k in re.findall(r"HashAggregate\(keys=\[([^\]]+)\]", _plan(job(spark, small_dir)))]
    assert keys and max(map(len, keys)) <= 4

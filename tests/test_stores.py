"""Stores stay correct when a batch is written again and never delete output."""

from __future__ import annotations

import json
import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from mercato.operators.graph import graph_elements
from mercato.plans import graph as graph_jobs
from mercato.sources import ingest
from mercato.sources.graph_store import GraphStore
from mercato.sources.tables import interactions, read_table
from mercato.sources.window_store import WindowMetricsStore
from tests.helpers import normalised


def test_window_documents_upsert_by_key(spark, small_dir, scratch):
    store = WindowMetricsStore(spark, scratch)
    updates = read_table(spark, small_dir, "window_updates")
    early = updates.where(F.col("batch_id") <= 2)
    store.upsert(early)
    store.upsert(updates)
    store.upsert(updates.where(F.col("batch_id") == 3))
    got = store.documents().collect()
    fresh = WindowMetricsStore(spark, os.path.join(scratch, "fresh"))
    fresh.upsert(updates)
    assert normalised(got) == normalised(fresh.documents().collect())
    assert len({r.window_key for r in got}) == len(got)


def test_published_versions_replace_each_other(spark, small_dir, scratch):
    store = GraphStore(spark, scratch)
    first = graph_elements(interactions(spark, small_dir).where("user_id < 'usr_15'"))
    store.publish(first)
    merged = graph_jobs.merged_graph(spark, small_dir)
    assert store.publish(merged) == 2
    assert normalised(store.elements().collect()) == normalised(merged.collect())
    assert len([n for n in os.listdir(scratch) if n.startswith("v") and n != "versions"]) == 2


def test_an_update_rewrites_only_the_buckets_it_touches(spark, small_dir, scratch):
    store = GraphStore(spark, scratch, buckets=16)
    whole = graph_jobs.merged_graph(spark, small_dir)
    assert store.merge(whole) == 1
    assert store.merge(whole) == 1  # nothing new
    # made-up elements, one of them with nulls, and one that the graph has
    added = spark.createDataFrame(
        [("vertex", "usr_new", None, None, None, None, None), ("edge", None, None, None, "usr_new", "prod_1", None)],
        whole.schema,
    )
    update = added.unionByName(whole.limit(1))
    for _ in range(2):
        assert store.merge(update) == 2
    assert normalised(store.elements().collect()) == normalised(whole.unionByName(added).collect())
    newest = [n for n in os.listdir(scratch) if n.startswith("v2-")]
    assert len(newest) == 1
    assert 1 <= len([n for n in os.listdir(os.path.join(scratch, newest[0])) if n.startswith("bucket=")]) <= 2


def test_window_store_compaction_keeps_documents(spark, small_dir, scratch):
    updates = read_table(spark, small_dir, "window_updates")
    last = updates.agg(F.max("batch_id")).first()[0]
    store = WindowMetricsStore(spark, os.path.join(scratch, "compacted"))
    store.upsert(updates.where(F.col("batch_id") <= last // 2))
    assert store.compact() is not None
    store.upsert(updates.where(F.col("batch_id") > last // 2))
    assert store.compact() is not None
    store.upsert(updates.where(F.col("batch_id") == last))
    fresh = WindowMetricsStore(spark, os.path.join(scratch, "fresh"))
    fresh.upsert(updates)
    assert normalised(store.documents().collect()) == normalised(fresh.documents().collect())
    assert sorted(os.listdir(os.path.join(scratch, "compacted", "changelog"))) == ["gen=0", "gen=1", "gen=2"]


def test_a_load_that_fails_part_way_is_loaded_once(spark, scratch, monkeypatch):
    files = spark.sql("select 'a.json' file_name, timestamp '2026-03-02 00:00:00' modified_at, '{}\\nbad' body")
    write = DataFrameWriter.parquet
    for k, failing in enumerate(("events", "quarantine", "loaded", "loads")):
        root = f"{scratch}/{k}"

        def fail(self, path, *args, failing=failing, **kwargs):
            if path.endswith(failing):
                raise OSError("disk full")
            return write(self, path, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, "parquet", fail)
        with pytest.raises(OSError):
            ingest.load_event_files(files, root)
        monkeypatch.setattr(DataFrameWriter, "parquet", write)
        for _ in range(2):
            ingest.load_event_files(files, root)
        assert ingest.loaded_lines(spark, root).count() == 2


def test_exported_files_list_nodes_before_edges(spark, scratch, medium_dir):
    rows = graph_jobs.graph_snapshot(spark, medium_dir, f"{scratch}/export")
    files = sorted(Path(f"{scratch}/export/elements").glob("*/part-*"))
    kinds = ["source" in json.loads(line)["data"] for f in files for line in f.read_text(encoding="utf-8").splitlines()]
    assert kinds == sorted(kinds) and len(kinds) == rows.count()

"""Command line: run one job over stored tables, or the streaming application.

    python -m mercato jobs
    python -m mercato job interaction_graph /data/tables /data/out/graph [--format json]
    python -m mercato app /landing/events /shared/mercato [--bounded] [--timeout 3600]
    python -m mercato compact /shared/mercato

``spark-submit`` works the same way with ``-m`` replaced by the path of this
file.  The session comes from the environment (``spark-submit`` settings or
``SparkSession.builder`` defaults); jobs that iterate or keep state need
``spark.checkpoint.dir`` to name a folder shared by all executors.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from mercato.plans import graph, ingest, market, replay, snapshots, streams, windows

# Job name -> function of (spark, tables_dir) returning the result DataFrame.
JOBS = {
    "user_vertices": graph.user_vertices,
    "product_vertices": graph.product_vertices,
    "seller_vertices": graph.seller_vertices,
    "interaction_edges": graph.interaction_edges,
    "offer_edges": graph.offer_edges,
    "graph_vertices": graph.graph_vertices,
    "graph_edges": graph.graph_edges,
    "vertex_degrees": graph.vertex_degrees,
    "interaction_graph": graph.interaction_graph,
    "graph_counts": graph.graph_counts,
    "node_elements": graph.node_elements,
    "edge_elements": graph.edge_elements,
    "graph_elements_json": graph.graph_elements_json,
    "graph_snapshot": graph.graph_snapshot,
    "degree_by_action": graph.degree_by_action,
    "degree_distribution": graph.degree_distribution,
    "graph_summary_by_type": graph.graph_summary_by_type,
    "daily_graph_degrees": graph.daily_graph_degrees,
    "new_vertices_per_day": graph.new_vertices_per_day,
    "top_degree_vertices": graph.top_degree_vertices,
    "ids_in_two_roles": graph.ids_in_two_roles,
    "approx_degree_quantiles": graph.approx_degree_quantiles,
    "graph_components": graph.graph_components,
    "prior_vertices_with_degree": graph.prior_vertices_with_degree,
    "merged_graph_degrees": graph.merged_graph_degrees,
    "graph_merge": graph.graph_merge,
    "window_action_counts": windows.window_action_counts,
    "window_action_map": windows.window_action_map,
    "window_totals": windows.window_totals,
    "window_documents": windows.window_documents,
    "window_document_names": windows.window_document_names,
    "window_metrics_batch": windows.window_metrics_batch,
    "hourly_window_documents": windows.hourly_window_documents,
    "window_updates_current": windows.window_updates_current,
    "window_documents_from_change_log": windows.window_documents_from_change_log,
    "graph_snapshot_latest": snapshots.graph_snapshot_latest,
    "graph_snapshot_history": snapshots.graph_snapshot_history,
    "graph_snapshot_elements": snapshots.graph_snapshot_elements,
    "graph_delta_compaction": snapshots.graph_delta_compaction,
    "json_decode_events": ingest.json_decode_events,
    "event_file_ingest": ingest.event_file_ingest,
    "dirty_event_report": ingest.dirty_event_report,
    "json_event_sink": ingest.json_event_sink,
    "stream_window_counts": streams.stream_window_counts,
    "stream_late_data": streams.stream_late_data,
    "replayed_late_data": replay.stream_late_data,
    "late_events_per_window": streams.late_events_per_window,
    "watermarked_window_documents": streams.watermarked_window_documents,
    "window_metrics_stream": streams.window_metrics_stream,
    "stream_graph_growth": streams.stream_graph_growth,
    "graph_deltas_by_batch": streams.graph_deltas_by_batch,
    "replayed_graph_deltas_by_batch": replay.graph_deltas_by_batch,
    "replayed_graph_growth": replay.stream_graph_growth,
    "marketplace_stream_app": streams.marketplace_stream_app,
    "watermark_delay_sweep": replay.watermark_delay_sweep,
    "arrival_delay_profile": replay.arrival_delay_profile,
    "stream_graph": streams.stream_graph,
    "stream_degrees": streams.stream_degrees,
    "interaction_graph_stream": streams.interaction_graph_stream,
    "json_stream_source": streams.json_stream_source,
    "app_graph_elements": streams.app_graph_elements,
    "graph_snapshot_diff": snapshots.graph_snapshot_diff,
    "seller_daily_sales": market.seller_daily_sales,
    "purchase_funnel": market.purchase_funnel,
    "trending_products": market.trending_products,
    "user_sessions": market.user_sessions,
    "product_recommendations": market.product_recommendations,
    "user_retention": market.user_retention,
    "regional_demand": market.regional_demand,
    "traffic_anomalies": market.traffic_anomalies,
    "price_drop_alerts": market.price_drop_alerts,
    "coordinated_accounts": market.coordinated_accounts,
    "similar_products": market.similar_products,
    "user_erasure": ingest.user_erasure,
    "future_event_losses": replay.future_event_losses,
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="mercato", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    sub.add_parser("jobs", help="list the jobs")
    job = sub.add_parser("job", help="run one job and write its result")
    job.add_argument("name", choices=sorted(JOBS))
    job.add_argument("tables_dir", help="folder holding <table>.parquet")
    job.add_argument("output", help="folder to write the result to (must not exist)")
    job.add_argument("--format", choices=["parquet", "json", "csv"], default="parquet")
    app_cmd = sub.add_parser("app", help="run the streaming application")
    app_cmd.add_argument("landing", help="landing folder to watch")
    app_cmd.add_argument("root", help="folder for the application's outputs and checkpoints")
    app_cmd.add_argument("--bounded", action="store_true", help="drain the input, then stop")
    app_cmd.add_argument("--timeout", type=float, default=None, help="stop after this many seconds")
    app_cmd.add_argument("--max-files-per-trigger", type=int, default=10_000)
    app_cmd.add_argument("--late-events", action="store_true", help="also write dropped late events")
    elements = sub.add_parser("graph", help="write the application's current graph as display rows")
    elements.add_argument("root")
    elements.add_argument("output", help="folder to write JSON lines to (must not exist)")
    compact = sub.add_parser("compact", help="compact the application's graph deltas and window store")
    compact.add_argument("root")
    return p


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run the chosen command; returns the exit code."""
    args = _parser().parse_args(argv)
    if args.command == "jobs":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:34s} {doc}")
        return 0
    spark = SparkSession.builder.appName(f"mercato-{args.command}").getOrCreate()
    from mercato.streaming import app

    if args.command == "job":
        JOBS[args.name](spark, args.tables_dir).write.mode("errorifexists").format(args.format).save(
            args.output
        )
    elif args.command == "app":
        app.run(
            spark,
            args.landing,
            app.AppFolders(args.root),
            bounded=args.bounded,
            timeout_s=args.timeout,
            max_files_per_trigger=args.max_files_per_trigger,
            late_events=args.late_events,
        )
    elif args.command == "graph":
        app.graph_elements(spark, app.AppFolders(args.root)).write.mode("errorifexists").json(args.output)
    elif args.command == "compact":
        folders = app.AppFolders(args.root)
        print(app.compact_graph(spark, folders), app.compact_windows(spark, folders))
    return 0


if __name__ == "__main__":
    sys.exit(main())

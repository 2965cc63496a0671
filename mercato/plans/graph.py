"""Batch jobs over stored events that build and summarise the interaction graph.

Every job takes a session and the folder holding the stored tables, reads
what it needs with the declared schemas, and returns a DataFrame; nothing is
collected.  The events are read once per job and only the columns a job needs
reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import analysis, elements, graph
from mercato.operators.components import connected_components
from mercato.operators.influence import pagerank
from mercato.session import materialize, work_dir
from mercato.sources.graph_store import GraphStore
from mercato.sources.tables import interactions, read_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interactions(spark, tables_dir)


def user_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users of the events as vertices tagged 'user'."""
    return graph.user_vertices(_events(spark, tables_dir))


def product_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct products of the events as vertices tagged 'product'."""
    return graph.product_vertices(_events(spark, tables_dir))


def seller_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sellers of the events as vertices tagged 'seller'."""
    return graph.seller_vertices(_events(spark, tables_dir))


def interaction_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One user->product edge per event, labelled with its action."""
    return graph.interaction_edges(_events(spark, tables_dir))


def offer_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One seller->product 'PROPOSE' edge per event."""
    return graph.offer_edges(_events(spark, tables_dir))


def graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vertex set of the interaction graph."""
    return graph.graph_vertices(_events(spark, tables_dir))


def graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edge set of the interaction graph."""
    return graph.graph_edges(_events(spark, tables_dir))


def vertex_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct edges starting or ending at every id."""
    return graph.vertex_degrees(graph.graph_edges(_events(spark, tables_dir)))


def interaction_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill: every user, product and seller vertex with its degree."""
    return graph.interaction_graph(_events(spark, tables_dir))


def graph_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct vertices and of distinct edges."""
    return graph.graph_counts(graph.graph_elements(_events(spark, tables_dir)))


def node_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display node records, caption and size following the degree."""
    return elements.node_elements(graph.interaction_graph(_events(spark, tables_dir)))


def edge_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display edge records of the distinct edges."""
    return elements.edge_elements(graph.graph_edges(_events(spark, tables_dir)))


def _nodes_and_edges(spark: SparkSession, tables_dir: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Node and edge records from one stored table of the events' distinct elements."""
    stored = materialize(graph.graph_elements(_events(spark, tables_dir)), f"{folder}/graph")
    return elements.node_elements(graph.degrees_of_elements(stored)), elements.edge_elements(graph.element_edges(stored))


def graph_elements_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node then edge records as compact JSON elements: ``(kind, element)``."""
    return elements.element_json(*_nodes_and_edges(spark, tables_dir, work_dir(spark, "graph_elements")))


def graph_snapshot(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Export the whole graph for a viewer and return its element rows.

    Writes the JSON element records (nodes before edges) and a one-line JSON
    file with the vertex and edge counts under ``folder`` (a new folder under
    the checkpoint folder by default); returns the flat node and edge rows,
    each with both counts.
    """
    folder = folder or work_dir(spark, "graph_snapshot_export")
    rows = materialize(elements.snapshot_rows(*_nodes_and_edges(spark, tables_dir, folder)), f"{folder}/rows")
    elements.export_snapshot(rows, folder)
    return elements.with_snapshot_counts(rows)


def degree_by_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct edges touching each id, split by action label."""
    return analysis.degree_by_action(graph.graph_edges(_events(spark, tables_dir)))


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices per (type, degree)."""
    return analysis.degree_distribution(graph.interaction_graph(_events(spark, tables_dir)))


def graph_summary_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices per type and distinct edges per action."""
    return analysis.summary_by_type(graph.graph_elements(_events(spark, tables_dir)))


def daily_graph_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degrees within a separate graph per UTC day of event time."""
    return analysis.daily_graph_degrees(_events(spark, tables_dir))


def new_vertices_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users, products and sellers entering the graph per UTC day."""
    return analysis.new_vertices_per_day(_events(spark, tables_dir))


def top_degree_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most connected vertices of each type."""
    return analysis.top_degree_vertices(graph.interaction_graph(_events(spark, tables_dir)), 10)


def ids_in_two_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that are vertices of several types, with their shared degree."""
    return analysis.ids_in_two_roles(_events(spark, tables_dir))


def approx_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertex count, maximum and approximate p50/p90/p99 degree per type."""
    return analysis.approx_degree_quantiles(graph.interaction_graph(_events(spark, tables_dir)))


def graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the graph, edge direction ignored."""
    events = _events(spark, tables_dir)
    return connected_components(graph.vertex_candidates(events), graph.graph_edges(events))


def graph_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Influence of every id over the distinct edges, which count in both directions."""
    return pagerank(graph.graph_edges(_events(spark, tables_dir)))


# ---------------------------------------------------------------------------
# A previously published graph
# ---------------------------------------------------------------------------


def _prior_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = graph.vertices_as_elements(read_table(spark, tables_dir, "prior_vertices"))
    e = graph.edges_as_elements(read_table(spark, tables_dir, "prior_edges"))
    return v.unionByName(e)


def prior_vertices_with_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degrees of a separately supplied vertex table over its edge table."""
    return graph.degrees_of_elements(_prior_elements(spark, tables_dir).distinct())


def merged_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prior graph merged with the graph of the stored events."""
    new = graph.element_candidates(_events(spark, tables_dir))
    return graph.merge_graphs(_prior_elements(spark, tables_dir), new)


def merged_graph_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every merged vertex with its degree over the merged edges."""
    return graph.degrees_of_elements(merged_graph(spark, tables_dir))


def graph_merge(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge the events' graph into the prior graph and publish the result.

    The merged graph becomes the current version of the graph store under
    ``store_root`` (a new folder under the checkpoint folder by default) and is
    read back as one element table.  If the store holds a graph already, only the
    parts that get new elements are written.
    """
    store = GraphStore(spark, store_root or work_dir(spark, "graph_merge"))
    store.merge(merged_graph(spark, tables_dir))
    return store.elements()

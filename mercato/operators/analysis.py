"""Graph summaries for monitoring: degree splits, distributions, top-k, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions import utc_date
from mercato.operators.graph import id_types_with_degree, interaction_graph, vertex_candidates
from mercato.schema import VERTEX


def degree_by_action(edges: DataFrame) -> DataFrame:
    """Distinct edges touching each id, split by edge label.

    ``(id, action, edges)``; summed over actions it gives the id's degree.
    """
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"), "action")
    return ends.groupBy("id", "action").agg(F.count(F.lit(1)).alias("edges"))


def degree_distribution(graph: DataFrame) -> DataFrame:
    """How many vertices of each type have each degree: ``(type, degree, vertices)``."""
    return graph.groupBy("type", "degree").agg(F.count(F.lit(1)).alias("vertices"))


def summary_by_type(elements: DataFrame) -> DataFrame:
    """Vertices per type and distinct edges per action label.

    ``elements`` is a distinct element table; returns ``(kind, category, n)``
    where a null action is its own category.
    """
    category = F.when(F.col("kind") == VERTEX, F.col("type")).otherwise(F.col("action"))
    return elements.groupBy("kind", category.alias("category")).agg(
        F.count(F.lit(1)).alias("n")
    )


def daily_graph_degrees(events: DataFrame) -> DataFrame:
    """One graph per UTC day of event time: ``(day, id, type, degree)``."""
    dated = events.where(F.col("ts").isNotNull()).withColumn("day", utc_date("ts"))
    graph = interaction_graph(dated, by=("day",))
    return graph.select("day", "id", "type", "degree")


def new_vertices_per_day(events: DataFrame) -> DataFrame:
    """Vertices entering the graph per UTC day of their first event time.

    ``(day, type, new_vertices)``; rows with a null time are ignored.
    """
    timed = events.where(F.col("ts").isNotNull())
    first = vertex_candidates(timed, by=("ts",)).groupBy("id", "type").agg(
        F.min("ts").alias("first_ts")
    )
    return first.groupBy(utc_date("first_ts").alias("day"), "type").agg(
        F.count(F.lit(1)).alias("new_vertices")
    )


def top_degree_vertices(graph: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most connected vertices of each type.

    Ordered by degree descending, then id ascending (code-point order), so the
    ranking is unique.  ``row_number() <= k`` lets Spark keep only the first
    ``k`` rows of each type in every task before the shuffle, so each type's
    partition receives at most ``k`` rows per map task however many vertices
    it has.
    """
    order = Window.partitionBy("type").orderBy(F.col("degree").desc(), F.col("id").asc())
    ranked = graph.select("type", "id", "degree", F.row_number().over(order).alias("rank"))
    return ranked.where(F.col("rank") <= k).select("type", "rank", "id", "degree")


def ids_in_two_roles(events: DataFrame) -> DataFrame:
    """Ids that are vertices of two or more types: ``(id, types, degree)``."""
    ids = id_types_with_degree(events)
    return ids.where(F.size("types") >= 2).select(
        "id", F.array_sort("types").alias("types"), "degree"
    )


def approx_degree_quantiles(
    graph: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Exact counts and maxima, approximate degree quantiles per vertex type.

    One aggregation pass: ``percentile_approx`` keeps a mergeable quantile
    summary per task and merges them, so the rank error stays within
    ``n / accuracy`` without sorting any type's degrees.
    """
    q = F.percentile_approx("degree", list(quantiles), accuracy)
    agg = graph.groupBy("type").agg(
        F.count(F.lit(1)).alias("vertices"),
        F.max("degree").cast("long").alias("max_degree"),
        q.alias("q"),
    )
    names = ["p" + str(round(x * 100)) for x in quantiles]
    return agg.select(
        "type",
        "vertices",
        "max_degree",
        *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(names)],
    )


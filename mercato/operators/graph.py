"""Interaction graph operators.

The graph is a pair of DataFrames:

* vertices ``(id, label, type)``: one per distinct (id, type); label equals id
  for vertices derived from events,
* edges ``(src, dst, action)``: one per distinct triple.  A user's action on a
  product gives a user->product edge labelled with the action; every event
  also gives a seller->product offer edge labelled ``PROPOSE``.

Ids and actions are compared exactly as stored (case, white space and Unicode
form matter); a null action is one more action value; rows with a null end are
not edges.  Each derivation reads the events once: the candidate rows of the
three vertex roles, or of the two edge kinds, are produced by one ``inline``
of an array of structs, so Spark scans the input a single time and shuffles
once for the ``distinct``.  Partial (map-side) aggregation absorbs hot ids
such as a product present in a large share of all events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.schema import EDGE, OFFER_ACTION, PRODUCT, SELLER, USER, VERTEX


def _null_str() -> F.Column:
    return F.lit(None).cast("string")


# ---------------------------------------------------------------------------
# Vertices
# ---------------------------------------------------------------------------


def role_vertices(events: DataFrame, id_col: str, vertex_type: str) -> DataFrame:
    """Distinct non-null values of one id column as vertices of one type."""
    ids = events.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull()).distinct()
    return ids.select("id", F.col("id").alias("label"), F.lit(vertex_type).alias("type"))


def user_vertices(events: DataFrame) -> DataFrame:
    """Distinct non-null users as vertices of type ``user``."""
    return role_vertices(events, "user_id", USER)


def product_vertices(events: DataFrame) -> DataFrame:
    """Distinct non-null products as vertices of type ``product``."""
    return role_vertices(events, "product_id", PRODUCT)


def seller_vertices(events: DataFrame) -> DataFrame:
    """Distinct non-null sellers as vertices of type ``seller``."""
    return role_vertices(events, "seller_id", SELLER)


def vertex_candidates(events: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One ``(<by...>, id, type)`` row per non-null id of each role of each event."""
    roles = F.array(
        F.struct(F.col("user_id").alias("id"), F.lit(USER).alias("type")),
        F.struct(F.col("product_id").alias("id"), F.lit(PRODUCT).alias("type")),
        F.struct(F.col("seller_id").alias("id"), F.lit(SELLER).alias("type")),
    )
    return events.select(*by, F.inline(roles)).where(F.col("id").isNotNull())


def graph_vertices(events: DataFrame) -> DataFrame:
    """Distinct union of user, product and seller vertices."""
    v = vertex_candidates(events).distinct()
    return v.select("id", F.col("id").alias("label"), "type")


# ---------------------------------------------------------------------------
# Edges
# ---------------------------------------------------------------------------


def interaction_edges(events: DataFrame) -> DataFrame:
    """One user->product edge per event, labelled with its action (not distinct)."""
    return events.select(
        F.col("user_id").alias("src"),
        F.col("product_id").alias("dst"),
        F.col("action_type").alias("action"),
    ).where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def offer_edges(events: DataFrame) -> DataFrame:
    """One seller->product ``PROPOSE`` edge per event, whatever its action."""
    return events.select(
        F.col("seller_id").alias("src"),
        F.col("product_id").alias("dst"),
        F.lit(OFFER_ACTION).alias("action"),
    ).where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def edge_candidates(events: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Both edge kinds of every event, from a single scan (not distinct)."""
    kinds = F.array(
        F.struct(
            F.col("user_id").alias("src"),
            F.col("product_id").alias("dst"),
            F.col("action_type").alias("action"),
        ),
        F.struct(
            F.col("seller_id").alias("src"),
            F.col("product_id").alias("dst"),
            F.lit(OFFER_ACTION).alias("action"),
        ),
    )
    return events.select(*by, F.inline(kinds)).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull()
    )


def graph_edges(events: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct union of user->product action edges and seller->product offers.

    With ``by`` columns, one separate edge set per value of those columns.
    """
    return edge_candidates(events, by).distinct()


# ---------------------------------------------------------------------------
# Degrees
# ---------------------------------------------------------------------------


def vertex_degrees(edges: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """In-degree plus out-degree of every id over the given (distinct) edges.

    The explode and the count are combined map-side before the shuffle, so a
    hot id contributes one partial count per input partition.
    """
    ends = edges.select(*by, F.explode(F.array("src", "dst")).alias("id"))
    return ends.groupBy(*by, "id").agg(F.count(F.lit(1)).alias("degree"))


def attach_degrees(vertices: DataFrame, degrees: DataFrame) -> DataFrame:
    """Left join of vertices to degrees on ``id``; a vertex without edges gets 0.

    Neither side is broadcast by hint: both grow with the graph, so the choice
    is left to Spark's size estimates and adaptive execution.
    """
    joined = vertices.join(degrees, "id", "left")
    return joined.select(
        "id", "label", "type", F.coalesce(F.col("degree"), F.lit(0)).cast("long").alias("degree")
    )


def _degree_contributions(elements: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per element, what it adds to the row of each id it touches.

    A vertex row adds its (label, type) and no degree; an edge row adds one to
    the degree of its source and one to that of its destination.
    """
    no_vertex = F.lit(None).cast("struct<label:string,type:string>")
    vertex = F.array(
        F.struct(
            F.col("id").alias("vid"),
            F.struct("label", "type").alias("v"),
            F.lit(0).cast("long").alias("e"),
        )
    )
    edge = F.array(
        F.struct(F.col("src").alias("vid"), no_vertex.alias("v"), F.lit(1).cast("long").alias("e")),
        F.struct(F.col("dst").alias("vid"), no_vertex.alias("v"), F.lit(1).cast("long").alias("e")),
    )
    return elements.select(*by, F.inline(F.when(F.col("kind") == VERTEX, vertex).otherwise(edge)))


def degrees_of_elements(elements: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Vertices of a distinct element table with their degree over its edges.

    ``(<by...>, id, label, type, degree)``: one row per distinct vertex; an id
    with several labels or types has one row each, sharing the degree; a
    vertex without edges has degree 0 and an edge end without a vertex row
    gives no row.  Vertex rows and edge ends are folded in one aggregation
    keyed by id (the set of (label, type) pairs of an id is small), so no join
    is needed and a hot id is combined map-side in every task.
    """
    per_id = _degree_contributions(elements, by).groupBy(*by, "vid").agg(
        F.collect_set("v").alias("vs"), F.sum("e").alias("degree")
    )
    return per_id.select(
        *by,
        F.col("vid").alias("id"),
        F.explode("vs").alias("v"),
        F.col("degree").cast("long").alias("degree"),
    ).select(*by, "id", "v.label", "v.type", "degree")


def id_types_with_degree(events: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Every vertex id of the events with its set of types and its degree.

    Returns ``(<by...>, id, types, degree)`` from one scan of the events: the
    distinct elements, then one aggregation per id.  A vertex's label is its
    id for events, so the label is left out of the shuffled rows; the types
    are the three roles, so each is a boolean maximum and the aggregation
    stays a code-generated hash aggregation.
    """
    roles = (USER, PRODUCT, SELLER)
    no_type, one = _null_str().alias("role"), F.lit(1).cast("long").alias("e")
    vertex = F.array(F.struct(F.col("id").alias("vid"), F.col("type").alias("role"), F.lit(0).cast("long").alias("e")))
    ends = F.array(F.struct(F.col("id").alias("vid"), no_type, one), F.struct(F.col("label").alias("vid"), no_type, one))
    touched = _narrow_candidates(events, by).distinct().select(*by, F.inline(F.when(F.col("edge"), ends).otherwise(vertex)))
    per_id = touched.groupBy(*by, "vid").agg(
        *[F.max(F.col("role") == t).alias(f"is_{t}") for t in roles], F.sum("e").alias("degree")
    )
    types = F.array_compact(F.array(*[F.when(F.col(f"is_{t}"), F.lit(t)) for t in roles]))
    return per_id.select(
        *by, F.col("vid").alias("id"), types.alias("types"), F.col("degree").cast("long").alias("degree")
    ).where(F.size("types") > 0)


def interaction_graph(events: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Every user, product and seller vertex of the events with its degree.

    ``(<by...>, id, label, type, degree)``: label equals id; an id used in two
    roles gives two rows sharing one degree.  With ``by`` columns, one
    separate graph per value of those columns.
    """
    return id_types_with_degree(events, by).select(
        *by, "id", F.col("id").alias("label"), F.explode("types").alias("type"), "degree"
    )


# ---------------------------------------------------------------------------
# Elements: one table for vertices and edges together
# ---------------------------------------------------------------------------


def element_candidates(events: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Five tagged rows per event: three vertices and two edges, not distinct.

    Columns are ``<by...>, kind, id, label, type, src, dst, action``; rows
    whose id (or edge end) is null are dropped.
    """
    n = _null_str()

    def vertex(c: str, t: str) -> F.Column:
        return F.struct(
            F.lit(VERTEX).alias("kind"),
            F.col(c).alias("id"),
            F.col(c).alias("label"),
            F.lit(t).alias("type"),
            n.alias("src"),
            n.alias("dst"),
            n.alias("action"),
        )

    def edge(s: str, d: str, action: F.Column) -> F.Column:
        return F.struct(
            F.lit(EDGE).alias("kind"),
            n.alias("id"),
            n.alias("label"),
            n.alias("type"),
            F.col(s).alias("src"),
            F.col(d).alias("dst"),
            action.alias("action"),
        )

    rows = F.array(
        vertex("user_id", USER),
        vertex("product_id", PRODUCT),
        vertex("seller_id", SELLER),
        edge("user_id", "product_id", F.col("action_type")),
        edge("seller_id", "product_id", F.lit(OFFER_ACTION)),
    )
    out = events.select(*by, F.inline(rows))
    return out.where(
        ((F.col("kind") == VERTEX) & F.col("id").isNotNull())
        | ((F.col("kind") == EDGE) & F.col("src").isNotNull() & F.col("dst").isNotNull())
    )


def _narrow(elements: DataFrame) -> DataFrame:
    """Elements in four columns: an edge's ends and action take the places of a vertex's fields.

    Half the columns of an element are null, and a ``distinct`` keeps every
    column of its rows in memory.
    """
    edge = F.col("kind") == EDGE
    fields = zip(("src", "dst", "action"), ("id", "label", "type"), strict=True)
    return elements.select(edge.alias("edge"), *[F.when(edge, F.col(e)).otherwise(F.col(v)).alias(v) for e, v in fields])


def _widen(rows: DataFrame) -> DataFrame:
    """The element table of rows in four columns."""
    edge = F.col("edge")
    return rows.select(
        F.when(edge, F.lit(EDGE)).otherwise(F.lit(VERTEX)).alias("kind"), *[F.when(~edge, F.col(v)).alias(v) for v in ("id", "label", "type")],
        *[F.when(edge, F.col(v)).alias(e) for e, v in (("src", "id"), ("dst", "label"), ("action", "type"))],
    )


def _narrow_candidates(events: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``element_candidates`` in four columns, without the labels, which equal the ids."""
    def row(edge: bool, first: str, second: F.Column, third: F.Column) -> F.Column:
        return F.struct(F.lit(edge).alias("edge"), F.col(first).alias("id"), second.alias("label"), third.alias("type"))

    rows = [row(False, c, _null_str(), F.lit(t)) for c, t in (("user_id", USER), ("product_id", PRODUCT), ("seller_id", SELLER))]
    edges = (("user_id", F.col("action_type")), ("seller_id", F.lit(OFFER_ACTION)))
    rows += [row(True, c, F.col("product_id"), action) for c, action in edges]
    return events.select(*by, F.inline(F.array(*rows))).where("id is not null and (not edge or label is not null)")


def graph_elements(events: DataFrame) -> DataFrame:
    """The distinct vertices and edges of the events as one element table."""
    rows = _narrow_candidates(events).distinct()
    return _widen(rows.withColumn("label", F.when(F.col("edge"), F.col("label")).otherwise(F.col("id"))))


def vertices_as_elements(vertices: DataFrame) -> DataFrame:
    """Vertex rows ``(id, label, type)`` as elements; null ids are dropped."""
    n = _null_str()
    return vertices.where(F.col("id").isNotNull()).select(
        F.lit(VERTEX).alias("kind"), "id", "label", "type",
        n.alias("src"), n.alias("dst"), n.alias("action"),
    )


def edges_as_elements(edges: DataFrame) -> DataFrame:
    """Edge rows ``(src, dst, action)`` as elements; rows with a null end are dropped."""
    n = _null_str()
    return edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select(
        F.lit(EDGE).alias("kind"), n.alias("id"), n.alias("label"), n.alias("type"),
        "src", "dst", "action",
    )


def element_vertices(elements: DataFrame) -> DataFrame:
    """The vertex rows of an element table as ``(id, label, type)``."""
    return elements.where(F.col("kind") == VERTEX).select("id", "label", "type")


def element_edges(elements: DataFrame) -> DataFrame:
    """The edge rows of an element table as ``(src, dst, action)``."""
    return elements.where(F.col("kind") == EDGE).select("src", "dst", "action")


def merge_graphs(*element_tables: DataFrame) -> DataFrame:
    """Merge element tables without duplicates.

    Identity is the whole row, so the merge is idempotent, commutative and
    associative: merging the same input twice, or in another order, gives the
    same rows.
    """
    first, *rest = element_tables
    merged = first
    for other in rest:
        merged = merged.unionByName(other)
    return _widen(_narrow(merged).distinct())


def graph_counts(elements: DataFrame) -> DataFrame:
    """One row: the number of distinct vertices and of distinct edges.

    ``elements`` must already be distinct; both counts come from one pass.
    """
    return elements.agg(
        F.count_if(F.col("kind") == VERTEX).cast("long").alias("vertex_count"),
        F.count_if(F.col("kind") == EDGE).cast("long").alias("edge_count"),
    )



# ---------------------------------------------------------------------------
# The graph as a value: a pair of DataFrames
# ---------------------------------------------------------------------------


class InteractionGraph:
    """A property graph held as two DataFrames, ``vertices (id, label, type)``
    and ``edges (src, dst, action)``, with the column names graph libraries
    use, so the tables can be handed to one directly.

    Both tables are kept distinct; every method returns DataFrames and
    collects nothing.
    """

    def __init__(self, vertices: DataFrame, edges: DataFrame):
        self.vertices = vertices.select("id", "label", "type")
        self.edges = edges.select("src", "dst", "action")

    @classmethod
    def from_events(cls, events: DataFrame) -> "InteractionGraph":
        """The graph of stored or streamed events."""
        return cls(graph_vertices(events), graph_edges(events))

    @classmethod
    def from_elements(cls, elements: DataFrame) -> "InteractionGraph":
        """The graph held by a distinct element table."""
        return cls(element_vertices(elements), element_edges(elements))

    def elements(self) -> DataFrame:
        """Vertices and edges as one element table."""
        return vertices_as_elements(self.vertices).unionByName(edges_as_elements(self.edges))

    def degrees(self) -> DataFrame:
        """``(id, degree)`` for every id that ends an edge."""
        return vertex_degrees(self.edges)

    def vertices_with_degree(self) -> DataFrame:
        """``(id, label, type, degree)``: vertices joined to their degrees; 0 without edges."""
        return attach_degrees(self.vertices, self.degrees())

    def counts(self) -> DataFrame:
        """One row: ``vertex_count, edge_count``."""
        return graph_counts(self.elements())

    def merge(self, other: "InteractionGraph") -> "InteractionGraph":
        """The union of two graphs without duplicates (idempotent, commutative)."""
        return InteractionGraph.from_elements(merge_graphs(self.elements(), other.elements()))

"""Schemas and defaults shared by batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one event as written in a landing file, in their usual order.
EVENT_FIELDS = (
    "timestamp",
    "user_id",
    "user_city",
    "product_id",
    "product_cat",
    "seller_id",
    "action_type",
    "price",
)

# Declared event schema: every field is nullable because a file source cannot
# enforce non-null columns anyway.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("user_city", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_cat", T.StringType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("action_type", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

# The same fields once decoded into a table: the event time is called ``ts``.
EVENT_COLUMNS = (
    "ts",
    "user_id",
    "user_city",
    "product_id",
    "product_cat",
    "seller_id",
    "action_type",
    "price",
)

INTERACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("user_city", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_cat", T.StringType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("action_type", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

EVENT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

VERTEX_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)

EDGE_SCHEMA = T.StructType(
    [
        T.StructField("src", T.StringType()),
        T.StructField("dst", T.StringType()),
        T.StructField("action", T.StringType()),
    ]
)

WINDOW_STRUCT = T.StructType(
    [T.StructField("start", T.TimestampType()), T.StructField("end", T.TimestampType())]
)

WINDOW_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("window", WINDOW_STRUCT),
        T.StructField("action_type", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)

# A graph element: a vertex (id, label, type) or an edge (src, dst, action),
# the other three fields null.  Used for deltas, merges and the stream state.
ELEMENT_COLUMNS = ("kind", "id", "label", "type", "src", "dst", "action")

GRAPH_DELTAS_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ELEMENT_COLUMNS]
)

GRAPH_COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "interactions": INTERACTIONS_SCHEMA,
    "event_files": EVENT_FILES_SCHEMA,
    "prior_vertices": VERTEX_SCHEMA,
    "prior_edges": EDGE_SCHEMA,
    "window_updates": WINDOW_UPDATES_SCHEMA,
    "graph_deltas": GRAPH_DELTAS_SCHEMA,
    "graph_commits": GRAPH_COMMITS_SCHEMA,
}

# Vertex types and the derived offer label.
USER, PRODUCT, SELLER = "user", "product", "seller"
VERTEX_TYPES = (USER, PRODUCT, SELLER)
VERTEX, EDGE = "vertex", "edge"
OFFER_ACTION = "PROPOSE"

# The three event actions the marketplace emits: like, want, buy.
KNOWN_ACTIONS = ("AIME", "VOUT", "ACHAT")

# Window and watermark settings of the live application.
WINDOW_DURATION = "10 seconds"
WINDOW_SECONDS = 10
WATERMARK_DELAY = "30 seconds"
WATERMARK_SECONDS = 30
TRIGGER_INTERVAL = "10 seconds"
SLOT_SECONDS = 10

# Display node size: base plus a step per incident edge.
NODE_BASE_SIZE = 45
NODE_SIZE_STEP = 3

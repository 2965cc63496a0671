"""Influence of every node of an undirected multigraph (PageRank)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.session import materialize, work_dir

LIST_LENGTH = 10_000


def _pieces(size: str) -> Column:
    """How many lists the links of a node with ``size`` links are in."""
    return F.ceil(F.col(size) / LIST_LENGTH)


def _lists(links: DataFrame) -> DataFrame:
    """``(node, size, other)`` links as kept lists ``(node, piece, others)`` of about ``LIST_LENGTH``.

    A hot node has many lists, spread over the partitions.  The lists stay where
    they are; only the values passed along them are shuffled.
    """
    piece = F.pmod(F.xxhash64("other"), _pieces("size"))
    lists = links.groupBy("node", piece.alias("piece")).agg(F.collect_list("other").alias("others"))
    width = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lists.repartition(width, "node", "piece").persist(StorageLevel.DISK_ONLY)


def _received(lists: DataFrame, values: DataFrame) -> DataFrame:
    """``(node, sum)``: what every node gets if each ``(node, degree, value)`` is passed along the node's links."""
    copies = values.select("node", F.explode(F.sequence(F.lit(0).cast("long"), _pieces("degree") - 1)).alias("piece"), "value")
    passed = lists.join(copies, ["node", "piece"]).select(F.explode("others").alias("node"), "value")
    return passed.groupBy("node").agg(F.sum("value").alias("sum"))


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4, max_rounds: int = 200) -> DataFrame:
    """Degree and rank of every id at an edge's end: ``(id, degree, rank)``; ranks sum to 1.

    ``edges`` has ``src`` and ``dst``, both non-null.  Each row counts, in both
    directions, and an edge from a node to itself has two ends there.  No
    edges give no rows.

    In an undirected graph the equations for rank / degree are symmetric and
    positive definite, so conjugate gradients solve them in few rounds.  No
    edge joins two nodes without incoming edges (``sources``), so their ranks
    follow from those of the other nodes (``targets``), and only these are
    solved for, which halves the rounds.  It ends when no target's equation is
    off by more than ``tolerance`` of its rank.
    """
    root = work_dir(edges.sparkSession, "pagerank")
    edges = materialize(edges.select("src", "dst"), f"{root}/edges")
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("src").alias("id"), F.lit(False).alias("target")), F.struct(F.col("dst").alias("id"), F.lit(True).alias("target")),
    )))
    nodes = ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"), F.max("target").alias("target"))
    nodes = materialize(nodes.select(F.monotonically_increasing_id().alias("node"), "id", "degree", "target"), f"{root}/nodes")
    count, total = nodes.agg(F.count(F.lit(1)), F.sum("degree")).first()
    if not count:
        return nodes.select("id", "degree", F.lit(0.0).alias("rank"))
    base = (1 - damping) / count

    def end(name: str) -> DataFrame:
        return nodes.select(F.col("id").alias(name), F.struct("node", F.col("degree").alias("size"), "target").alias(f"{name}_node"))

    links = edges.join(end("src"), "src").select("dst", "src_node").join(end("dst"), "dst")
    links = materialize(links.select(F.col("src_node").alias("a"), F.col("dst_node").alias("b")), f"{root}/links")
    to_sources = _lists(links.where("not a.target").select("b.node", "b.size", F.col("a.node").alias("other")))
    to_targets = links.select(F.inline(F.array(
        F.struct("a.node", "a.size", F.col("b.node").alias("other")),
        F.when(F.col("a.target"), F.struct("b.node", "b.size", F.col("a.node").alias("other"))),
    ))).where("node is not null")
    to_targets = _lists(to_targets)
    targets, sources = nodes.where("target").select("node", "degree"), nodes.where("not target").select("node", "degree")

    def of_sources(values: DataFrame, constant: float) -> DataFrame:
        """The sources' values that solve their equations, given the targets'."""
        value = (constant + damping * F.col("sum")) / F.col("degree")
        return sources.join(_received(to_sources, values), "node").select("node", "degree", value.alias("value"))

    # Ranks in proportion to the degree are the first guess: each value, rank / degree, is 1 / total.
    first = F.when(F.col("target"), 1 / total).otherwise(base / F.col("degree") + damping / total)
    received = _received(to_targets, nodes.select("node", "degree", first.alias("value")))
    error = base + damping * F.col("sum") - F.col("degree") / total
    state = targets.join(received, "node").select("node", "degree", F.lit(1 / total).alias("value"), error.alias("error"))
    state = materialize(state.withColumn("step", F.col("error") / F.col("degree")), f"{root}/round=0")

    def measured(value: Column, error: Column) -> tuple[float, float]:
        """The squared length of the errors, and the largest as a part of its rank."""
        return state.agg(F.sum(error * error / F.col("degree")), F.max(F.abs(error) / F.abs(F.col("degree") * value))).first()

    length, worst = measured(F.col("value"), F.col("error"))
    for i in range(1, max_rounds + 1):
        if worst <= tolerance:
            break
        steps = state.select("node", "degree", F.col("step").alias("value"))
        received = _received(to_targets, steps.unionByName(of_sources(steps, 0.0)))
        change = F.col("degree") * F.col("step") - damping * F.col("sum")
        state = materialize(state.join(received, "node").select(*state.columns, change.alias("change")), f"{root}/round={i}")
        far = length / state.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        value, error = F.col("value") + far * F.col("step"), F.col("error") - far * F.col("change")
        before, (length, worst) = length, measured(value, error)
        step = error / F.col("degree") + length / before * F.col("step")
        state = state.select("node", "degree", value.alias("value"), error.alias("error"), step.alias("step"))
    else:
        raise RuntimeError("ranks did not converge")
    values = state.select("node", "degree", "value")
    values = materialize(values.unionByName(of_sources(values, base)).select("node", "value"), f"{root}/values")
    to_sources.unpersist()
    to_targets.unpersist()
    return nodes.join(values, "node").select("id", "degree", (F.col("degree") * F.col("value")).alias("rank"))

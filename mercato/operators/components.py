"""Connected components of the interaction graph, edges taken as undirected.

The algorithm is the alternating Large-Star / Small-Star method of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014).  Each step is
one ``groupBy`` (the smallest neighbour of every node) and one equi-join back
to the edges, and the number of rounds grows with the logarithm of the
number of nodes, not with the graph's diameter.  When it converges every
component is a star whose centre is its smallest id (code-point order, as
Spark compares strings).

Lineage is cut after every round by writing the round's links as a table in
the cluster's checkpoint folder (``spark.checkpoint.dir``), so a lost executor
recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.session import materialize, work_dir


def id_codes(ids: DataFrame, path: str) -> DataFrame:
    """Distinct ids with order-preserving BIGINT codes, written as a table.

    ``orderBy`` range-partitions the ids and ``monotonically_increasing_id``
    grows with the partition index and the row position, so codes follow the
    ids' code-point order: the smallest code of a component is its smallest
    id.  Long codes let every later step use hash aggregation and compact
    shuffles instead of sorting strings.
    """
    ordered = ids.distinct().orderBy("id")
    return materialize(ordered.select("id", F.monotonically_increasing_id().alias("code")), path)


def _encoded_links(edges: DataFrame, codes: DataFrame) -> DataFrame:
    """Distinct undirected links ``(a, b)`` of codes with ``a < b``; self-links dropped."""
    src = codes.select(F.col("id").alias("src"), F.col("code").alias("s"))
    dst = codes.select(F.col("id").alias("dst"), F.col("code").alias("d"))
    pairs = edges.select("src", "dst").join(src, "src").join(dst, "dst")
    return (
        pairs.where(F.col("s") != F.col("d"))
        .select(F.least("s", "d").alias("a"), F.greatest("s", "d").alias("b"))
        .distinct()
    )


def _large_star(links: DataFrame, path: str) -> DataFrame:
    """Link every neighbour larger than a node to the node's smallest neighbour.

    The smallest neighbours are written as a table at ``path``: Spark splits a
    hot key of a join, such as a component's centre, only between plain scans.
    """
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        links.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = both.where(F.col("v") > F.col("u")).join(materialize(smallest, path), "u")
    return out.select(
        F.least("v", "m").alias("a"), F.greatest("v", "m").alias("b")
    ).where(F.col("a") != F.col("b")).distinct()


def _small_star(links: DataFrame, path: str) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them (written at ``path``)."""
    down = links.select(F.col("b").alias("u"), F.col("a").alias("v"))
    smallest = materialize(down.groupBy("u").agg(F.min("v").alias("m")), path)
    moved = down.join(smallest, "u").select(F.col("v").alias("x"), "m")
    centre = smallest.select(F.col("u").alias("x"), "m")
    out = moved.unionByName(centre)
    return out.select(
        F.least("x", "m").alias("a"), F.greatest("x", "m").alias("b")
    ).where(F.col("a") != F.col("b")).distinct()


def _same(x: DataFrame, y: DataFrame) -> bool:
    """Two distinct link tables are equal when their sizes and their overlap agree.

    The sizes come from the written tables' metadata; the overlap is one join.
    """
    n = x.count()
    return n == y.count() and x.join(y, ["a", "b"]).count() == n


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Component of every node: ``(id, component, component_size)``.

    ``nodes`` has an ``id`` column (duplicates allowed); ``edges`` has ``src``
    and ``dst``, both ids of ``nodes``.  ``component`` is the smallest id of
    the component.
    """
    root = work_dir(nodes.sparkSession, "connected_components")
    ids = nodes.select("id").where(F.col("id").isNotNull())
    codes = id_codes(ids, f"{root}/codes")
    # Each round's links are written and compared with the previous round's.

    def step(links: DataFrame, i: int) -> DataFrame:
        large = _large_star(links, f"{root}/large={i}")
        return materialize(_small_star(large, f"{root}/small={i}"), f"{root}/round={i}")

    links = step(materialize(_encoded_links(edges, codes), f"{root}/round=0"), 1)
    for i in range(2, max_rounds + 1):
        stepped = step(links, i)
        if _same(stepped, links):
            links = stepped
            break
        links = stepped
    else:
        raise RuntimeError("connected components did not converge")
    # Converged: every link joins a component's centre (a) to a member (b).
    member_of = links.select(F.col("b").alias("code"), F.col("a").alias("centre"))
    labelled = codes.join(member_of, "code", "left").select(
        "id", F.coalesce("centre", "code").alias("centre")
    )
    sizes = labelled.groupBy("centre").agg(F.count(F.lit(1)).alias("component_size"))
    names = codes.select(F.col("code").alias("centre"), F.col("id").alias("component"))
    named = materialize(sizes.join(names, "centre"), f"{root}/named")
    return materialize(labelled, f"{root}/labelled").join(named, "centre").select(
        "id", "component", "component_size"
    )

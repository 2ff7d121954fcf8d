"""Connected components of a graph that is too large for one task."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import fresh_path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared folder: it survives lost executors and keeps the plans of long loops short."""
    path = fresh_path(df.sparkSession, "scratch", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Edges that one task brings to an end; more are worked off in rounds first.
FEW = 20_000


def joined_at_once(edges: DataFrame) -> DataFrame:
    """``from`` and ``to``, one node of its component, for the nodes of at most :data:`FEW` edges."""
    kind = dict(edges.dtypes)["a"]

    def unite(table: pa.Table) -> pa.Table:
        above: dict = {}

        def top(node):
            while (up := above.setdefault(node, node)) != node:
                above[node] = above[up]
                node = up
            return node

        for a, b in zip(table.column("a").to_pylist(), table.column("b").to_pylist()):
            above[top(a)] = top(b)
        node = table.schema.field("a").type
        return pa.table({"from": pa.array(list(above), node), "to": pa.array([top(n) for n in list(above)], node)})

    return edges.groupBy().applyInArrow(unite, f"from {kind}, to {kind}")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for the nodes of ``edges`` (``a``, ``b``).

    In every round each node moves to its first neighbour, itself included, and the
    edges move along.  This keeps what is connected together.  In the order of the
    ids a star falls together at once, and in a random order a long chain loses a
    fraction of its nodes, so the two take turns and a few rounds suffice.  A node
    with very many neighbours is no problem, as the first of them is found by
    partial aggregation.  The last few edges are not worth a round each.
    """
    edges = written(edges.where("a <> b").select("a", "b").distinct(), "edges")
    names = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("at", F.col("node"))
    turn, left = 0, edges.count()
    while left > FEW:
        turn += 1
        neighbours = edges.select(F.explode(F.array("a", "b")).alias("from"), F.array("a", "b").alias("ends"))
        order = F.transform("ends", lambda n: F.struct((F.xxhash64(F.lit(turn), n) if turn % 2 == 0 else F.lit(0)).alias("first"), n.alias("node")))
        moves = neighbours.groupBy("from").agg(F.min(F.array_min(order))["node"].alias("to"))
        moves = written(moves, "moves")
        names = written(
            names.join(moves, names["at"] == moves["from"], "left").select("node", F.coalesce("to", "at").alias("at")),
            "names",
        )
        for _ in range(2):  # one end, then the other
            edges = edges.join(moves, edges["a"] == moves["from"]).select(F.col("b").alias("a"), F.col("to").alias("b"))
        edges = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        edges = written(edges.distinct(), "edges")
        left = edges.count()
    last = joined_at_once(edges)
    names = names.join(last, names["at"] == last["from"], "left").select("node", F.coalesce("to", "at").alias("at"))
    smallest = names.groupBy("at").agg(F.min("node").alias("component"))
    return names.join(smallest, "at").select("node", "component")

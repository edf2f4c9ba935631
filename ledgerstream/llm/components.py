"""Connected components of a large link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstream.llm.staging import staged


def _priority(node: Column, turn: int) -> Column:
    return F.struct(F.xxhash64(node, F.lit(turn)).alias("rank"), node.alias("node"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; ``component`` is one node of the component.

    Each turn moves every node to the neighbour (or itself) that ranks first in
    a fresh pseudo-random order and renames the links accordingly. That keeps
    what is connected connected and removes a constant share of the nodes on
    average, also on long chains. A hub with any number of links is only ever
    reduced by a partial aggregate or met in a join that can be split. Self
    links, repeated links and links with a null end are allowed; the latter are ignored.
    """
    links = staged(links.select("a", "b").where("a <> b").distinct(), "links")
    labels, turn = None, 0
    while not links.isEmpty():
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = staged(
            ends.groupBy("a")
            .agg(F.least(F.min(_priority(F.col("b"), turn)), F.min(_priority(F.col("a"), turn))).alias("best"))
            .select(F.col("a").alias("node"), F.col("best.node").alias("to")), "moves")
        if labels is None:
            labels = moves.withColumnRenamed("to", "component")
        else:
            labels = (labels.join(moves.select(F.col("node").alias("component"), "to"), "component", "left")
                      .select("node", F.coalesce("to", "component").alias("component")))
        labels = staged(labels, "labels")
        links = staged(
            links.join(moves.select(F.col("node").alias("a"), F.col("to").alias("a2")), "a")
            .join(moves.select(F.col("node").alias("b"), F.col("to").alias("b2")), "b")
            .where("a2 <> b2")
            .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct(), "links")
        turn += 1
    return labels if labels is not None else links.select(F.col("a").alias("node"), F.col("b").alias("component"))

"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlens.llm.tables import materialize


def _follow(step: DataFrame) -> DataFrame:
    """Point every node at the end of its chain of ``to``; chains halve with each join."""
    while True:
        on = step.select(F.col("node").alias("to"), F.col("to").alias("next"))
        step = materialize(
            step.join(on, "to", "left").select(
                "node", F.coalesce("next", "to").alias("to"), (F.col("next") != F.col("to")).alias("moved")
            ),
            "component-steps",
        )
        if step.where("moved").isEmpty():
            return step.select("node", "to")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (a, b); a root is its component's least node.

    Each pass points a node at its least neighbour, follows the chains, and keeps just the links
    between different ends. Links and labels stay in tables throughout; what reaches the driver
    is whether a table is empty.
    """
    edges = links.select("a", "b").where("a <> b").distinct()
    labels = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = _follow(
            both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to")).select(
                "node", F.least("node", "to").alias("to")
            )
        )
        if labels is None:
            labels = step.select("node", F.col("to").alias("root"))
        else:
            new = step.select(F.col("node").alias("root"), "to")
            labels = materialize(
                labels.join(new, "root", "left").select("node", F.coalesce("to", "root").alias("root")),
                "component-labels",
            )
        of = lambda end: step.select(F.col("node").alias(end), F.col("to").alias(f"{end}_root"))
        edges = materialize(
            edges.join(of("a"), "a").join(of("b"), "b")
            .select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
            .where("a <> b").distinct(),
            "component-links",
        )
        if edges.isEmpty():
            return labels

"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.plans.output import materialize


def _settled(edges: DataFrame) -> bool:
    """Whether every linked node has one link only, to a node that has none itself."""
    ends = edges.select("u", F.lit(1).alias("out"), F.lit(0).alias("into")).union(edges.select("v", F.lit(0), F.lit(1)))
    sums = ends.groupBy("u").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return sums.where("out > 1 OR (out = 1 AND into = 1)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """The least id that each linked id reaches: ``id, component_id``, one row per id in ``links`` (``a, b``).

    Each round links every node to the least node around it, so distances shrink by a constant
    factor at least, until all links lead to the least node of their component. Links are stored in
    the shared folder between rounds.
    """
    spark = links.sparkSession
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = materialize(spark, edges, "components", "links")
    while not _settled(edges):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(spark, least.select("u", F.col("m").alias("v")).union(small).distinct(), "components", "links")
    ends = edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
    return ends.union(edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct())


def connect(near: np.ndarray) -> np.ndarray:
    """For each column, the first one that links reach from it.

    ``near[i, j]`` says whether row ``i`` and column ``j`` are linked; the rows are the last columns.
    """
    rows, columns = near.shape
    near[np.arange(rows), np.arange(columns - rows, columns)] = True
    label = np.arange(columns)
    while True:
        least = np.where(near, label, columns).min(1)
        new = np.minimum(label, np.where(near, least[:, None], columns).min(0))
        new = new[new]
        if (new == label).all():
            return label
        label = new

"""Connected components of a graph of any size.

Each node takes the least label among its own, its neighbours' and that of the
node its label names, until nothing changes. Labels and edges are read from
files, so both sides of each join have a shuffle of their own, and Spark can
split a node with very many edges or the label of a very large component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import store


def components(edges: DataFrame) -> DataFrame:
    """``(id, label)``: the least id of the component of each node of ``edges(a, b)``.
    Rows with a null end are no edges; one with equal ends names a node."""
    ends = F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    both = store(edges.select("a", "b").dropna().select(ends).distinct(), "component_edges")
    labels = store(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("label")), "component_labels")
    while True:
        named = labels.select(F.col("id").alias("of"), F.col("label").alias("found"))
        was = F.lit(None).cast(labels.schema["label"].dataType)
        near = both.filter("a <> b").join(named, F.col("b") == F.col("of")).select(F.col("a").alias("id"), "found", was.alias("was"))
        far = labels.join(named, F.col("label") == F.col("of")).select("id", "found", was.alias("was"))
        own = labels.select("id", F.col("label").alias("found"), F.col("label").alias("was"))
        new = store(own.unionByName(near).unionByName(far).groupBy("id").agg(F.min("found").alias("label"), F.max("was").alias("was")), "component_labels")
        labels = new.select("id", "label")
        if new.filter("label < was").isEmpty():
            return labels

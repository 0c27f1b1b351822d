"""Customer records that are the same buyer: connected components over ids
linked by a shared email or phone.

Ids sharing a value are linked to that value's smallest id (a star, never all
pairs), and components are found by min-label propagation with pointer
jumping. Each round is two joins and an aggregation; labels are written to
the shared folder each round so lineage stays short and a lost executor
recomputes one round only.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.text import strip_white
from orderlake.session import run_dir
from orderlake.sources.tables import materialize

MIN_PHONE_DIGITS = 6


def link_edges(customers: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` between ids sharing an email (trimmed, case-folded)
    or a phone (digits only, at least six)."""
    email = F.lower(strip_white(F.col("email")))
    phone = F.regexp_replace(F.col("phone"), "[^0-9]", "")
    keys = customers.select("id", F.concat(F.lit("e:"), email).alias("k")).filter(
        email.isNotNull() & (email != "")).unionByName(
        customers.select("id", F.concat(F.lit("p:"), phone).alias("k")).filter(
            F.length(phone) >= MIN_PHONE_DIGITS)).distinct()
    roots = keys.groupBy("k").agg(F.min("id").alias("root"))
    return keys.join(roots, "k").filter(F.col("id") != F.col("root")).select(
        F.col("id").alias("a"), F.col("root").alias("b")).distinct()


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(v, label)``: the smallest node id of each node's component."""
    spark = nodes.sparkSession
    folder = run_dir(spark, "components")
    both = materialize(spark, edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), f"{folder}/edges")
    labels = materialize(spark, nodes.select(F.col("id").alias("v"), F.col("id").alias("l")).distinct(), f"{folder}/labels")
    # Rounds run until no label changes; pointer jumping keeps the count near
    # the logarithm of the longest chain. Both sides of each join are read from
    # files and shuffled by it, so Spark can split the label of a large component.
    for round_no in itertools.count():
        named = labels.select(F.col("v").alias("_v"), F.col("l").alias("_l"))
        near = both.join(named, both["b"] == named["_v"]).select(F.col("a").alias("v"), F.col("_l").alias("l"))
        jumped = labels.join(named, labels["l"] == named["_v"]).select("v", F.col("_l").alias("l"))
        was = F.lit(None).cast(labels.schema["l"].dataType).alias("was")
        found = labels.select("v", "l", F.col("l").alias("was")).unionByName(near.unionByName(jumped).select("v", "l", was))
        new = materialize(spark, found.groupBy("v").agg(F.min("l").alias("l"), F.max("was").alias("was")), f"{folder}/round={round_no}")
        labels = new.select("v", "l")
        if new.filter("l < was").isEmpty():
            return labels


def customer_identity_links(customers: DataFrame) -> DataFrame:
    nodes = customers.select("id").distinct()
    labels = components(nodes, link_edges(customers))
    spark = customers.sparkSession
    sizes = materialize(spark, labels.groupBy(F.col("l").alias("_l")).agg(F.count(F.lit(1)).alias("size")), f"{run_dir(spark, 'component_sizes')}/rows")
    return labels.join(sizes, labels["l"] == sizes["_l"]).select(
        F.col("v").alias("customer_id"), F.col("l").alias("component_id"), F.col("size").cast("bigint"))

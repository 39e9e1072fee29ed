"""Connected components of a link table, kept distributed throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.session import run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: ``node``, ``component``.

    ``links`` has the bigint columns ``a`` and ``b``; direction, repeats, self
    links and links with a null do not matter. Alternates two steps until
    nothing changes: every node links its larger neighbours, then its smaller
    ones, to the smallest node it knows. Each turn is written to the shared
    folder, so a lost executor costs at most one turn.
    """
    spark = links.sparkSession
    folder = run_dir(spark, "components")
    edge = F.struct(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = links.where("a != b").select(edge.alias("e")).select("e.*").distinct()
    state, turn = None, 0
    while True:
        path = f"{folder}/turn-{turn}"
        edges.write.parquet(path)
        edges = spark.read.schema("a bigint, b bigint").parquet(path)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            # Every edge now leads from a node to the smallest of its component.
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        state, turn = now, turn + 1
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(smallest, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = smaller.union(smallest).distinct()


def tree_roots(parents: DataFrame) -> DataFrame:
    """Root of every node that has a parent: ``node``, ``root``.

    ``parents`` has the bigint columns ``node`` (unique) and ``parent``, and no
    circle. Each turn doubles how far the nodes look up that have not arrived, so
    the number of turns is the logarithm of the depth. Turns are written to the shared folder.
    """
    spark = parents.sparkSession
    folder, turn = run_dir(spark, "tree-roots"), 0
    climbing = parents.select("node", F.col("parent").alias("root"))
    arrived = climbing.limit(0)
    while True:
        above = arrived.union(climbing).select(F.col("node").alias("root"), F.col("root").alias("above"))
        path = f"{folder}/turn-{turn}"
        climbing.join(above, "root", "left").select("node", "root", "above").write.parquet(path)
        looked = spark.read.schema("node bigint, root bigint, above bigint").parquet(path)
        arrived = arrived.union(looked.where("above is null").select("node", "root"))
        climbing, turn = looked.where("above is not null").select("node", F.col("above").alias("root")), turn + 1
        if climbing.isEmpty():
            return arrived

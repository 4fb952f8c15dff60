"""Connected components with DataFrames.

Nodes carry a label, at first their own id.  In every round each node looks up
its neighbours' labels and hands the smallest one to itself and to the node its
own label names (its root), then jumps to its label's label.  Handing labels to
roots joins whole trees at once, so chains of any length and order collapse in
about a logarithmic number of rounds; the loop ends when no label changes.

Every round writes its labels to the shared work folder and the next one reads
them back, so a lost executor repeats at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.session import new_work_folder


def link_components(links: DataFrame) -> DataFrame:
    """(node, component) for links of two columns (a, b).

    component is the smallest node id that a chain of links reaches.  Links
    with a NULL end are ignored, repeated links and self-links are harmless,
    and a node without a link to another node appears if it has a self-link.
    """
    spark = links.sparkSession
    folder = new_work_folder(spark, "components")
    a, b = links.columns[:2]
    one_way = links.select(F.col(a).alias("node"), F.col(b).alias("nb")).dropna()
    # Links are worked out once and stored: a second evaluation may pick others that join
    # the same groups, and each link must be there in both directions.
    one_way.write.parquet(f"{folder}/given")
    one_way = spark.read.parquet(f"{folder}/given")
    one_way.unionByName(one_way.select(F.col("nb").alias("node"), F.col("node").alias("nb"))).distinct().write.parquet(
        f"{folder}/links"
    )
    links = spark.read.parquet(f"{folder}/links")
    # The first labels need no lookup: the smallest id among a node and its neighbours.
    links.groupBy("node").agg(F.min("nb").alias("nb")).select(
        "node", F.least("node", "nb").alias("label"), F.lit(True).alias("changed")
    ).write.parquet(f"{folder}/labels-0")
    labels = spark.read.parquet(f"{folder}/labels-0")
    links = links.where(F.col("node") != F.col("nb"))
    done = 0
    while labels.where("changed").limit(1).count():
        seen = (
            links.join(labels.select(F.col("node").alias("nb"), F.col("label").alias("nb_label")), "nb")
            .groupBy("node")
            .agg(F.min("nb_label").alias("offer"))
        )
        offered = labels.join(seen, "node").where(F.col("offer") < F.col("label"))
        offers = (
            offered.select("node", "offer")
            .unionByName(offered.select(F.col("label").alias("node"), "offer"))
            .groupBy("node")
            .agg(F.min("offer").alias("offer"))
        )
        hooked = labels.join(offers, "node", "left").select(
            "node", F.col("label").alias("old"), F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        target = hooked.select(F.col("node").alias("label"), F.col("label").alias("jump"))
        done += 1
        hooked.join(target, "label", "left").select(
            "node", F.coalesce("jump", "label").alias("label"), (F.coalesce("jump", "label") != F.col("old")).alias("changed")
        ).write.parquet(f"{folder}/labels-{done}")
        labels = spark.read.parquet(f"{folder}/labels-{done}")
    return labels.select("node", F.col("label").alias("component"))


def connected_components(edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """(node, component) of nodes that share keys (for example a firm spelling
    with its name and each address it used); component is the smallest node id
    in the node's connected component.

    Each key becomes a star: its nodes link to its smallest node, so a key
    shared by many nodes gives as many links, never all pairs.  A node alone
    with its keys is a component of its own.
    """
    e = edges.select(F.col(node).alias("node"), F.col(key).alias("key")).distinct()
    hub = e.groupBy("key").agg(F.min("node").alias("hub"))
    found = link_components(e.join(hub, "key").select("node", "hub"))
    return found.select(F.col("node").alias(node), "component")

"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcredit.llm.spread import salted_join, with_key_aggregates
from pathcredit.llm.storage import Materializer


def component_roots(pairs: DataFrame, materializer: Materializer) -> DataFrame:
    """Map each ``node`` in the (``a``, ``b``) edge list to its component's smallest id (``root``).

    Root nodes have no output row. The edge count never increases, and the number of iterations is
    logarithmic in the component size.
    """
    edges = pairs.where("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    edges = materializer(edges.withColumn("moved", F.lit(True)))
    while not edges.where("moved").isEmpty():
        edges = materializer(_small_star(_large_star(edges.drop("moved"))))
    return edges.select("node", F.col("parent").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    parents = edges.groupBy("node").agg(F.min("parent").alias("above"))
    joined = salted_join(
        edges, parents.withColumnRenamed("node", "parent"), "parent", "node", "left"
    )
    return joined.selectExpr(
        "node", "coalesce(above, parent) AS parent", "above IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's smallest parent and attach the node's other parents to that parent."""
    relinked = with_key_aggregates(
        edges, "node", "parent", F.min("parent").alias("least")
    ).selectExpr(
        "if(parent = least, node, parent) AS node",
        "least AS parent",
        "moved OR parent != least AS moved",
    )
    return relinked.groupBy("node", "parent").agg(F.bool_or("moved").alias("moved"))

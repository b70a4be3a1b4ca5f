"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulescope.llm.checkpoints import checkpoint_with_metrics
from rulescope.llm.groups import with_group_aggregates


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its connected component.

    Each input edge points from a ``node`` to a smaller ``root``. The minimum node of a component
    has no output row. Each iteration roughly halves the longest path and ends in a checkpoint.
    Salting handles skew, even when one root holds a third of all nodes.
    """
    while True:
        edges_df, metrics = checkpoint_with_metrics(
            _small_star(_large_star(edges_df)), moved=F.count_if("moved")
        )
        edges_df = edges_df.select("node", "root")
        if not metrics["moved"]:
            return edges_df


def attach_leaves(components_df: DataFrame, leaves_df: DataFrame) -> DataFrame:
    """Add leaf nodes, whose only edge is to a smaller ``root``, to the computed components.

    A leaf cannot connect two components, so all leaves can be excluded from the iteration.
    """
    hubs_df = components_df.withColumn("hub", F.col("node"))
    spokes_df = leaves_df.withColumn("hub", F.col("root"))
    assigned_df = with_group_aggregates(
        hubs_df.unionByName(spokes_df), ["hub"], "node", least=(F.min, "root")
    )
    return assigned_df.select("node", F.col("least").alias("root"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    directed_edges = [
        F.struct(F.col(centre).alias("centre"), F.col(neighbour).alias("node"))
        for centre, neighbour in (("root", "node"), ("node", "root"))
    ]
    neighbours_df = edges_df.select(F.inline(F.array(*directed_edges)))
    neighbours_df = with_group_aggregates(
        neighbours_df, ["centre"], "node", least=(F.min, "node")
    )
    return (
        neighbours_df.filter(F.col("node") > F.col("centre"))
        .groupBy("node", F.least("least", "centre").alias("root"))
        .agg(F.bool_or(F.col("least") < F.col("centre")).alias("moved"))
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours (few after large-star) to their minimum."""
    min_root = F.min("root").over(Window.partitionBy("node"))
    needs_relink = F.col("root") != min_root
    return edges_df.select(
        F.when(needs_relink, F.col("root")).otherwise(F.col("node")).alias("node"),
        min_root.alias("root"),
        (F.col("moved") | needs_relink).alias("moved"),
    )

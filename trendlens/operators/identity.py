"""Channel identity: connected components of channel ids and titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.operators.components import connected_components


def channel_components(snapshots: DataFrame) -> DataFrame:
    """Components of the graph linking each channel id to the titles it was seen with.

    The component is named by its smallest id.  An id never seen with a title is
    a component of its own.
    """
    ok = lambda c: F.col(c).isNotNull() & (F.col(c) != "")
    seen = snapshots.where(ok("channel_id")).select("channel_id", F.when(ok("channel_title"), F.col("channel_title")).alias("title")).distinct()
    # Ids sort before titles, so the least node of a component is its smallest id.
    edges = seen.select(F.concat(F.lit("0"), "channel_id").alias("a"),
                        F.coalesce(F.concat(F.lit("1"), "title"), F.concat(F.lit("0"), "channel_id")).alias("b"))
    found = connected_components(edges).select(F.substr("node", F.lit(1), F.lit(1)).alias("kind"), F.substr("node", F.lit(2)).alias("name"),
                                               F.substr("component", F.lit(2)).alias("component_id"))
    sizes = found.groupBy("component_id").agg(F.count_if(F.col("kind") == "0").alias("ids_in_component"),
                                              F.count_if(F.col("kind") == "1").alias("titles_in_component"))
    return found.where("kind = '0'").join(sizes, "component_id").select(
        F.col("name").alias("channel_id"), "component_id", "ids_in_component", "titles_in_component")

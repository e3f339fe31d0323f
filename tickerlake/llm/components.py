"""Connected components of a link table, with joins and grouping only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.workspace import Workspace


def connected_components(space: Workspace, links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots; root is the smallest node of the component.

    ``links`` has two long columns a and b.  Alternates large-star and
    small-star steps (Kiveris et al., 2014) until every node hangs directly
    from its root.  The links live in written tables between steps; nothing is
    gathered in one place, and a node with very many links is only ever
    reduced to the minimum of its neighbours.
    """
    up, down = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    stars = space.keep(links.where("a <> b").select(up, down).distinct())
    while True:
        if stars.join(stars.select(F.col("root").alias("node")), "node", "left_semi").isEmpty() and \
                stars.groupBy("node").count().where("count > 1").isEmpty():
            return stars
        both = stars.union(stars.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = space.keep(both.where("other > node").join(least, "node").select("other", "low").distinct().toDF("node", "root"))
        least = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(least, "node").where("root <> low").select("root", "low").union(least)
        space.drop(stars)
        stars = space.keep(small.distinct().toDF("node", "root"))
        space.drop(large)

"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwise.llm.common import written


def connected_components(links: DataFrame, name: str) -> DataFrame:
    """The smallest id that each linked id can reach: ``id, root``.

    ``links`` has the columns ``a`` and ``b`` (long).  Rounds of joining every
    id's neighbours to its smallest neighbour turn each component into a star;
    chains shorten by half or better per round.  Each round is written to the
    shared folder.  Ids without a link to another id are not returned.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")).distinct()
    stars = written(stars, name)
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars
        before = state
        stars = written(_to_smallest_parent(_to_smallest_neighbour(stars)), name)


def _to_smallest_neighbour(stars: DataFrame) -> DataFrame:
    """Link the larger neighbours of every id to the smallest of its neighbours and itself."""
    pairs = stars.select("id", F.col("root").alias("other")).union(stars.select(F.col("root").alias("id"), F.col("id").alias("other")))
    smallest = pairs.groupBy("id").agg(F.least("id", F.min("other")).alias("root"))
    larger = pairs.where("other > id")
    return larger.join(smallest, "id").select(F.col("other").alias("id"), "root").distinct()


def _to_smallest_parent(stars: DataFrame) -> DataFrame:
    """Link every id and its smaller neighbours to the smallest of them."""
    smallest = stars.groupBy("id").agg(F.min("root").alias("least"))
    others = stars.join(smallest, "id").where("root > least").select(F.col("root").alias("id"), F.col("least").alias("root"))
    return smallest.select("id", F.col("least").alias("root")).union(others).distinct()

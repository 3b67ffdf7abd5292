"""Connected components of a table of links.

See Kiveris and others, "Connected components in MapReduce and beyond", 2014, for the two star steps.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspan.llm.kernels.forest import LINKS_SCHEMA, contract
from tallyspan.plans.joins import LookupTable
from tallyspan.plans.reuse import materialize
from tallyspan.settings import BLOCK_BYTES

_BYTES_PER_EDGE = 16


def with_components(rows: DataFrame, id_column: str, links: DataFrame) -> DataFrame:
    """Add ``component_id``: the smallest id that ``links``, two columns of ids, connect to a row's. Runs jobs."""
    roots = LookupTable(
        find_component_roots(links).toDF(id_column, "component_id"), [id_column]
    )
    return roots.join(rows, "left", skewed=False).withColumn(
        "component_id", F.coalesce("component_id", id_column)
    )


def find_component_roots(links: DataFrame) -> DataFrame:
    """Each linked ``node`` but the smallest of its component, with that one as its ``root``. Runs jobs.

    Rounds of star steps shorten all paths, through partial aggregates and salted joins, so no node's neighbours have
    to meet in one task. Links that are measured to fit in a single block need no further round.
    """
    max_links = BLOCK_BYTES.of(links.sparkSession) // _BYTES_PER_EDGE
    within_blocks = partial(contract, max_links=max_links)
    links = materialize(_orient_edges(links))
    while links.count() > max_links:
        links = materialize(links.mapInArrow(within_blocks, LINKS_SCHEMA).distinct())
        if _is_star_forest(links):
            return links
        links = materialize(_small_star(materialize(_large_star(links))))
    return materialize(links.coalesce(1).mapInArrow(within_blocks, LINKS_SCHEMA))


def _orient_edges(links: DataFrame) -> DataFrame:
    ends = links.toDF("one", "other").filter("one != other")
    return ends.select(
        F.greatest("one", "other").alias("node"), F.least("one", "other").alias("root")
    )


def _get_min_roots(links: DataFrame) -> DataFrame:
    return materialize(links.groupBy("node").agg(F.min("root").alias("least")))


def _large_star(links: DataFrame) -> DataFrame:
    """Move every link on to the least root of its root."""
    lifted = LookupTable(_get_min_roots(links).toDF("root", "least"), ["root"]).join(
        links, "left"
    )
    return lifted.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Leave every node its least root, and hang its other roots below that one."""
    joined = LookupTable(_get_min_roots(links), ["node"]).join(links)
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(node.alias("node"), F.col("least").alias("root"))


def _is_star_forest(links: DataFrame) -> bool:
    """Whether every node has one link only, so that none has two roots or is a root itself."""
    ends = links.select(F.posexplode(F.array("root", "node")).alias("is_node", "id"))
    uses = ends.groupBy("id").agg(
        F.max("is_node").alias("is_node"), F.count("*").alias("n_links")
    )
    return uses.filter("is_node = 1 AND n_links > 1").isEmpty()

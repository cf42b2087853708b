"""Groups of donor ids that are linked by gifts moved between them.

Each edge points from a larger id, `donor_id`, to a smaller one, `group_id`. Connected components are found with the
alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The edge count never increases, and a chain of n ids converges in about log n iterations.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignmart.operators.gifts import DONOR_KEY, GIFT_KEY, clean_text
from campaignmart.operators.joins import distinct_lookup_join, salted_join
from campaignmart.sources.raw import RawTables
from campaignmart.sources.scratch import materialize, temporary_data

_GROUP_KEY = ("client", "group_id")


def build_moved_gift_edges(raw_gifts: DataFrame) -> DataFrame:
    """Link each gift record's donor ids to their minimum, which connects them with far fewer edges than all pairs."""
    record_key = [GIFT_KEY, "client"]
    gift_donors = clean_text(raw_gifts.select(GIFT_KEY, *DONOR_KEY)).filter(
        "donor_id IS NOT NULL"
    )
    # Few records change donor. Materializing gives Spark their size, so it can usually avoid a second shuffle.
    moved_gifts = materialize(
        gift_donors.groupBy(*record_key)
        .agg(F.expr("min(donor_id) AS group_id"), F.expr("max(donor_id) AS largest"))
        .filter("group_id != largest")
        .drop("largest")
    )
    edges = distinct_lookup_join(gift_donors, moved_gifts, record_key).filter(
        "donor_id != group_id"
    )
    return edges.select(*DONOR_KEY, "group_id").distinct()


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return every linked donor id with the minimum id and the size of its connected component."""
    with temporary_data(links.sparkSession):
        links = materialize(links)
        while not _is_star_forest(links):
            links = materialize(_small_star(_large_star(links)))
        links = materialize(links, lasting=True)
    group_sizes = links.groupBy(*_GROUP_KEY).agg(F.expr("count(*) + 1 AS group_size"))
    members = salted_join(links, group_sizes, _GROUP_KEY, "donor_id", "inner")
    return members.unionByName(group_sizes.withColumn("donor_id", F.col("group_id")))


def _get_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy(*DONOR_KEY).agg(F.min("group_id").alias("smallest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest id that its target points to, if any."""
    target_min_neighbours = _get_min_neighbours(links).withColumnRenamed(
        "donor_id", "group_id"
    )
    joined = salted_join(links, target_min_neighbours, _GROUP_KEY, "donor_id")
    return joined.selectExpr(*DONOR_KEY, "coalesce(smallest, group_id) AS group_id")


def _small_star(links: DataFrame) -> DataFrame:
    """Keep each id's edge to its smallest target, and connect its other targets to that target."""
    joined = salted_join(
        links, _get_min_neighbours(links), DONOR_KEY, "group_id", "inner"
    )
    edge_exprs = (
        "if(group_id = smallest, donor_id, group_id) AS donor_id",
        "smallest AS group_id",
    )
    return joined.selectExpr("client", *edge_exprs).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every id with an outgoing edge has no other edges."""
    endpoints = links.selectExpr(
        "client", "stack(2, donor_id, true, group_id, false) AS (donor_id, points)"
    )
    node_status = endpoints.groupBy(*DONOR_KEY).agg(
        F.expr("bool_or(points) AND count(*) > 1 AS unfinished")
    )
    return node_status.filter("unfinished").isEmpty()


def linked_donor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group donor ids linked directly or transitively by moved gifts, for reviewing merged records."""
    return find_connected_components(
        build_moved_gift_edges(RawTables(spark, data_dir).gifts())
    )

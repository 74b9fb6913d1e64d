"""Link analysis of subscribers by shared ownership, shared sessions or correlated activity."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    collect_set,
    count,
    lit,
    size,
    sort_array,
)

from linesift.functions.clock import hour_start
from linesift.operators.graph import components, shortest_hops
from linesift.operators.joins import skew_join, tiled_join
from linesift.operators.series import distinct_watchlist_ids
from linesift.operators.similarity import SimilarityThreshold, find_similar_sets
from linesift.operators.streaks import anomalies
from linesift.sources.tables import Tables
from linesift.storage.workspace import materialize

CO_FLAG_SIMILARITY = SimilarityThreshold(min_shared=6, min_jaccard=Fraction(3, 5))


class FlagPatterns:
    """Similarity matching of subscribers by their sets of flagged hours.

    Identical sets are deduplicated into one pattern, so a fully synchronized botnet is compared
    only once and can be grouped without enumerating its pairs.
    """

    def __init__(
        self, flagged: DataFrame, similarity: SimilarityThreshold = CO_FLAG_SIMILARITY
    ):
        # The set has at most one entry per hour, regardless of the subscriber's session count.
        hours = sort_array(collect_set("hour_no")).alias("hours")
        members = flagged.groupBy("id_subscriber").agg(hours)
        members = materialize(
            members.filter(size("hours") >= similarity.min_shared), "flag-hours"
        )
        patterns = members.groupBy("hours").agg(
            F.min("id_subscriber").alias("set_id"), count("*").alias("members")
        )
        self._patterns = materialize(patterns, "flag-patterns")
        self._members = skew_join(members, self._patterns, "hours").select(
            "id_subscriber", "set_id"
        )
        self._similar = materialize(
            find_similar_sets(self._patterns, similarity), "similar-patterns"
        )

    def pairs(self) -> DataFrame:
        """Return distinct pairs of subscribers with similar flagged hours, smaller id first."""
        identical = self._patterns.filter("members > 1").selectExpr(
            "set_id AS set_a",
            "set_id AS set_b",
            "size(hours) AS shared_hours",
            "size(hours) AS either_hours",
        )
        pairs = self._similar.unionByName(identical)
        pairs = skew_join(pairs, self._members.toDF("one", "set_a"), "set_a")
        pairs = tiled_join(
            pairs, self._members.toDF("other", "set_b"), "set_b", spread_by="other"
        )
        return pairs.filter("set_a != set_b OR one < other").selectExpr(
            "least(one, other) AS id_a",
            "greatest(one, other) AS id_b",
            "shared_hours",
            "either_hours",
            "shared_hours / either_hours AS similarity",
        )

    def groups(self) -> DataFrame:
        """Return each paired subscriber with its link count and connected component."""
        symmetric_edges = "stack(2, set_a, set_b, set_b, set_a) AS (set_id, hub)"
        neighbours = self._similar.selectExpr(symmetric_edges).unionByName(
            self._patterns.selectExpr("set_id", "set_id AS hub")
        )
        sizes = self._patterns.selectExpr("set_id AS hub", "members")
        degrees = skew_join(neighbours, sizes, "hub").groupBy("set_id")
        degrees = degrees.agg((F.sum("members") - 1).alias("links")).filter("links > 0")
        component_labels = components(neighbours.withColumnRenamed("set_id", "member"))
        linked = self._patterns.join(degrees, "set_id").join(
            component_labels.withColumnRenamed("member", "set_id"), "set_id"
        )
        linked = linked.withColumn("first_hour", array_min("hours")).drop("hours")
        linked = materialize(linked, "linked-patterns")
        groups = linked.groupBy("component").agg(
            F.min("set_id").alias("group_id"),
            F.sum("members").alias("group_size"),
            hour_start(F.min("first_hour")).alias("group_first_hour"),
        )
        return skew_join(
            self._members, skew_join(linked, groups, "component"), "set_id"
        ).select("id_subscriber", "group_id", "group_size", "links", "group_first_hour")


def co_flagged_subscriber_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscriber pairs with at least six shared flagged hours and a Jaccard similarity of
    at least 3/5, which suggests that one attacker controls both."""
    return FlagPatterns(anomalies(Tables(spark, data_dir).session_hours())).pairs()


def coordinated_upload_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected botnets as connected components of co-flagged subscriber pairs."""
    return FlagPatterns(anomalies(Tables(spark, data_dir).session_hours())).groups()


def _ownership_edges(subscribers: DataFrame) -> DataFrame:
    ownerships = subscribers.dropna().distinct()
    return ownerships.selectExpr(
        "id_subscriber AS member", "concat('client ', uid) AS hub"
    )


def find_ownership_groups(subscribers: DataFrame, flagged: DataFrame) -> DataFrame:
    """Return each subscriber with its shared-ownership component and that component's counts."""
    edges = _ownership_edges(subscribers)
    # Assign each client to its lowest subscriber id so it is counted exactly once in its group.
    clients = (
        edges.groupBy("hub").agg(F.min("member").alias("member")).groupBy("member")
    )
    vertices = (
        distinct_watchlist_ids(subscribers)
        .toDF("member")
        .join(components(edges), "member", "left")
        .join(clients.agg(count("*").alias("clients")), "member", "left")
        .join(
            distinct_watchlist_ids(flagged)
            .toDF("member")
            .withColumn("flagged", lit(1)),
            "member",
            "left",
        )
        .withColumn("component", coalesce("component", "member"))
        .fillna(0)
    )
    vertices = materialize(vertices, "lines")
    groups = vertices.groupBy("component").agg(
        F.min("member").alias("group_id"),
        count("*").alias("group_subscribers"),
        F.sum("clients").alias("group_clients"),
        F.sum("flagged").alias("group_flagged"),
    )
    members = vertices.selectExpr("component", "member AS id_subscriber")
    return skew_join(members, groups, "component").drop("component")


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group subscribers that are transitively linked by shared ownership, and count the
    flagged subscribers in each group."""
    tables = Tables(spark, data_dir)
    return find_ownership_groups(
        tables["subscribers"], anomalies(tables.session_hours())
    )


def compute_link_distances(
    watchlist: DataFrame, subscribers: DataFrame, clean_records: DataFrame
) -> DataFrame:
    """Compute hop counts for watchlisted subscribers and all subscribers reachable from them
    through shared clients or session ids."""
    session_users = clean_records.select("id_session", "id_subscriber").distinct()
    shared_sessions = session_users.groupBy("id_session").count().filter("count > 1")
    session_edges = skew_join(
        session_users, shared_sessions, "id_session", "left_semi"
    ).selectExpr("id_subscriber AS member", "concat('session ', id_session) AS hub")
    edges = _ownership_edges(subscribers).unionByName(session_edges)
    return shortest_hops(
        edges, distinct_watchlist_ids(watchlist).toDF("member")
    ).selectExpr("member AS id_subscriber", "hops", "origin AS nearest_listed")


def watchlist_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hop counts to the nearest watchlisted subscriber, to widen an investigation."""
    tables = Tables(spark, data_dir)
    return compute_link_distances(
        tables["watchlist"], tables["subscribers"], tables.clean_records()
    )

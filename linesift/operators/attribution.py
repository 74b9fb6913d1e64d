"""Attribute suspicious traffic to the client who owns the line, with client type and plan."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from linesift.operators.joins import skew_join

# UNLISTED_TYPE marks a client found in neither the person list nor the company list.
# UNKNOWN_TYPE is assigned to all clients when both lists are missing or empty.
UNLISTED_TYPE = "1"
UNKNOWN_TYPE = "0"

REPORT_COLUMNS = ["id", "uid", "type", "id_plan", "turn_on", "hacked", "traffic"]
FINDING_SCHEMA = (
    "id bigint, uid string, type string, id_plan bigint, turn_on boolean, hacked boolean, "
    "traffic double, hour_no int, id_session bigint, id_psx bigint"
)


def build_owner_lookup(subscribers: DataFrame, clients: DataFrame) -> DataFrame:
    """Left-join subscribers to clients, returning id_subscriber, uid and id_plan for each match."""
    return skew_join(subscribers, clients, "uid", "left").select(
        "id_subscriber", "uid", "id_plan"
    )


@dataclass(frozen=True)
class Accounts:
    """Reference tables for line ownership. Join keys may be duplicated or null."""

    subscribers: DataFrame
    clients: DataFrame
    plans: DataFrame
    client_types: DataFrame

    def owners(self) -> DataFrame:
        """Join the reference tables into rows of id_subscriber, uid, type, id_plan and enabled.

        Duplicate keys fan out into multiple rows, and lines with no client or plan ID are dropped.
        The four tables are pre-joined so that the traffic data goes through only one join.
        """
        owners = build_owner_lookup(self.subscribers, self.clients)
        owners = owners.filter("uid IS NOT NULL AND id_plan IS NOT NULL")
        with_plans = skew_join(owners, self.plans, "id_plan", "left")
        if self.client_types.isEmpty():
            return with_plans.withColumn("type", lit(UNKNOWN_TYPE))
        return skew_join(with_plans, self.client_types, "uid", "left").fillna(
            {"type": UNLISTED_TYPE}
        )


def attribute_anomalies(anomalies: DataFrame, owners: DataFrame) -> DataFrame:
    """Return one finding per anomaly and owner: report columns plus the session-hour key.

    In the report, id is the subscriber ID and turn_on is whether the client's plan is enabled.
    """
    return skew_join(anomalies, owners, "id_subscriber").selectExpr(
        "id_subscriber AS id",
        "uid",
        "type",
        "id_plan",
        "enabled AS turn_on",
        "true AS hacked",
        "traffic",
        "hour_no",
        "id_session",
        "id_psx",
    )

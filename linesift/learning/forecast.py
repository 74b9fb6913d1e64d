"""Forecast hourly session counts per switch as a baseline for detecting spikes and missing logs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, try_divide

from linesift.functions.clock import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    first_hour_of,
    hour_of_day,
    hour_start,
    is_weekend,
)
from linesift.functions.generators import explode_range, explode_literals
from linesift.learning import HOLDOUT_FROM
from linesift.sources.tables import Tables
from linesift.storage.workspace import materialize

_SLOT_COLUMNS = ["weekend", "hour_of_day"]

# Recency weighting: an hour's weight decays to 1/4 at this age and to 1/16 at three times this age.
_QUARTER_WEIGHT_HOURS = 2 * HOURS_PER_WEEK

# Prior strength, in sessions, for shrinking a switch's share of a slot towards its overall share.
_PRIOR_SESSIONS = 500


def _with_slot(hours: DataFrame) -> DataFrame:
    return hours.withColumns({"weekend": is_weekend(), "hour_of_day": hour_of_day()})


def _expected_load(switches: DataFrame, history: DataFrame) -> DataFrame:
    """Estimate load per switch and slot as the weighted mean network load times the switch's share.

    A slot is an hour of day on a weekday or weekend. Pooling lets low-volume switches use the
    network's seasonality. An unobserved slot falls back to the same hour of the other day type.
    """
    history = _with_slot(history)
    weighted_sum = F.sum(col("actual") * col("weight"))
    hourly_load = history.groupBy(*_SLOT_COLUMNS, "hour_no", "weight").agg(
        F.sum("actual").alias("actual")
    )
    network_load = hourly_load.groupBy(_SLOT_COLUMNS).agg(
        weighted_sum.alias("network"), F.sum("weight").alias("hours_seen")
    )
    switch_load = history.groupBy("id_psx", *_SLOT_COLUMNS).agg(
        weighted_sum.alias("own")
    )
    slots = (
        switches.withColumn("weekend", explode_literals([False, True]))
        .withColumn("hour_of_day", explode_range(0, HOURS_PER_DAY - 1))
        .join(network_load, _SLOT_COLUMNS, "left")
        .join(switch_load, ["id_psx", *_SLOT_COLUMNS], "left")
        .fillna(0)
    )
    switch_window = Window.partitionBy("id_psx")
    overall_share = try_divide(
        F.sum("own").over(switch_window), F.sum("network").over(switch_window)
    )
    share = (col("own") + _PRIOR_SESSIONS * overall_share) / (
        col("network") + _PRIOR_SESSIONS
    )
    slots = slots.withColumn("expected", try_divide("network", "hours_seen") * share)
    fallback = avg("expected").over(Window.partitionBy("id_psx", "hour_of_day"))
    return slots.select(
        "id_psx",
        *_SLOT_COLUMNS,
        coalesce("expected", fallback, lit(0.0)).alias("forecast")
    )


def forecast_load(
    session_hours: DataFrame, first_day: date, days: int = 2
) -> DataFrame:
    """The forecast and the actual number of session-hours for each hour of some days, for every
    switch that had traffic before them. All earlier hours are learned, the recent ones most.
    """
    start = first_hour_of(first_day)
    hour = col("hour_no")
    load = session_hours.groupBy("id_psx", "hour_no").agg(count("*").alias("actual"))
    load = materialize(load, "switch-load")
    switches = load.filter(hour < start).select("id_psx").distinct()
    weight = F.pow(1 + (start - hour) / _QUARTER_WEIGHT_HOURS, -2)
    expected = _expected_load(
        switches, load.filter(hour < start).withColumn("weight", weight)
    )
    horizon = switches.withColumn(
        "hour_no", explode_range(start, start + days * HOURS_PER_DAY - 1)
    )
    return (
        _with_slot(horizon)
        .join(expected, ["id_psx", *_SLOT_COLUMNS])
        .join(load, ["id_psx", "hour_no"], "left")
        .select("id_psx", hour_start().alias("hour_start"), "actual", "forecast")
        .fillna({"actual": 0})
    )


def switch_load_forecast(
    spark: SparkSession, data_dir: str, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Return forecast and actual session counts per switch for the 48 hours from `holdout_from`."""
    return forecast_load(Tables(spark, data_dir).session_hours(), holdout_from)

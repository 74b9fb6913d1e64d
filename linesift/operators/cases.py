"""Convert analyst verdicts to labels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or

SUBSCRIBER_DAY_KEY = ["id_subscriber", "session_day"]


def labelled_cases(verdicts: DataFrame) -> DataFrame:
    """Label each subscriber-day with a verdict: positive if any analyst marked it compromised."""
    return (
        verdicts.dropna()
        .groupBy(SUBSCRIBER_DAY_KEY)
        .agg(bool_or("compromised").alias("positive"))
    )

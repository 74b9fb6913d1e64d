"""Intrusion detection rules, defined by an upload ratio threshold and a minimum streak length."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

from linesift.functions.counts import exceeds_threshold, upload_ratio


@dataclass(frozen=True)
class Rule:
    """A rule that flags traffic whose upload/download ratio is strictly above `threshold`.

    A flagged session-hour is reported once its streak of consecutive flagged hours has reached
    `min_streak`.
    """

    threshold: float = 0.924
    min_streak: int = 1

    def flags(self, up: Column | None = None, down: Column | None = None) -> Column:
        """Return whether `up` / `down` exceeds the threshold. Defaults to up_tx and down_tx."""
        up = col("up_tx") if up is None else up
        down = col("down_tx") if down is None else down
        return exceeds_threshold(upload_ratio(up, down), self.threshold)


DEFAULT_RULE = Rule()
SUSTAINED_RULE = Rule(threshold=0.95, min_streak=2)

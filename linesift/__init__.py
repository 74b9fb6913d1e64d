"""Find likely compromised telecom subscribers in switch session logs using Apache Spark."""

from linesift.rules import DEFAULT_RULE, SUSTAINED_RULE, Rule

__all__ = ["DEFAULT_RULE", "SUSTAINED_RULE", "Rule"]

"""A fitted linear model that scores rows with native Spark column expressions."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import exp, expr, lit

from linesift.storage.paths import SharedPath
from linesift.storage.workspace import write_output, read_output

MODEL_NAME = "model"


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def margin(self) -> Column:
        """Return the intercept plus the weighted sum of the feature columns."""
        terms = [
            f"double('{weight}') * {feature}"
            for feature, weight in self.weights.items()
        ]
        return expr(" + ".join([f"double('{self.intercept}')", *terms]))

    def probability(self) -> Column:
        """Return the sigmoid of the margin."""
        return 1 / (1 + exp(-self.margin()))

    def save(self, folder: SharedPath) -> None:
        """Write the model to `model` under `folder`."""
        model_df = folder.spark.range(1, numPartitions=1).select(
            lit(self.intercept).alias("intercept"),
            lit(list(self.weights)).alias("traits"),
            lit(list(self.weights.values())).alias("weights"),
        )
        write_output(model_df, folder, MODEL_NAME)

    @classmethod
    def load(cls, folder: SharedPath) -> "LinearModel":
        """Load a model written by `save`."""
        row = read_output(folder, MODEL_NAME).first()
        return cls(row.intercept, dict(zip(row.traits, row.weights)))

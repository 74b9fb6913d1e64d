"""Score streaming traffic with an online model that trains on verdicts to adapt to drift."""

import json
from bisect import bisect_left
from collections.abc import Callable
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_json, lit, unix_date

from linesift.functions.clock import session_day
from linesift.learning.features import OWN_DAY_TRAITS, day_traits
from linesift.learning.online import Belief
from linesift.operators.cases import SUBSCRIBER_DAY_KEY
from linesift.operators.cleaning import clean_records
from linesift.operators.hour_ranges import DISTINCT_DAYS_SQL, HourRanges
from linesift.operators.joins import lookup_join
from linesift.operators.rollup import (
    SESSION_HOUR_SCHEMA,
    SESSION_HOURS_BY_TIME,
    aggregate_session_hours,
)
from linesift.operators.switches import Switches
from linesift.sources.tables import Tables
from linesift.storage.commits import KeyedTable
from linesift.storage.paths import SharedPath
from linesift.storage.workspace import (
    materialize_with_metrics,
    observe_metrics,
    output_folder,
)
from linesift.streaming.job import StreamJob, replay

_DAY_KEY_SCHEMA = "id_subscriber bigint, session_day date"
_DAYS_BY_TIME = SUBSCRIBER_DAY_KEY[::-1]
_LABEL_COLUMNS = [*_DAYS_BY_TIME, "positive"]
_SCORE_SCHEMA = (
    f"{_DAY_KEY_SCHEMA}, session_hours bigint, probability double, learned_through date"
)
_MODEL_SCHEMA = (
    "learned_through date, coefficients array<double>, precision array<double>"
)

# Model state at the end of each day that had new training examples, oldest first.
Models = dict[date, Belief]


def _score_days(
    features: DataFrame, models: Models, epoch_days: list[int]
) -> DataFrame:
    """Score each day with the latest model trained before that day."""
    cutoffs = [None, *models]
    posteriors = [Belief.initial(), *models.values()]
    model_by_day = {}
    for day in epoch_days:
        idx = bisect_left(cutoffs, date(1970, 1, 1) + timedelta(days=day), lo=1) - 1
        model_by_day[day] = {
            "end": cutoffs[idx],
            "weights": posteriors[idx].coefficients.tolist(),
        }
    lookup = from_json(
        lit(json.dumps(model_by_day, default=str)),
        "map<string, struct<end: date, weights: array<double>>>",
    )
    df = features.withColumn("model", lookup[unix_date("session_day").cast("string")])
    terms = [
        f"model.weights[{i}] * {term}" for i, term in enumerate(["1", *OWN_DAY_TRAITS])
    ]
    probability = f"1 / (1 + exp(-({' + '.join(terms)}))) AS probability"
    return df.selectExpr("*", probability, "model.end AS learned_through")


class AdaptiveDetector(StreamJob):
    """Maintain a score per subscriber-day. Records are expected in received_at order.

    At the end of each day (by received_at), the model trains on the verdicts issued so far for
    completed days. Each distinct verdict is used exactly once, however late it or the matching
    traffic arrives, and its weight halves every `half_life_days`. `read_verdicts` is called again
    for each update. A day is always scored with the model as of the start of that day, so
    rescoring after late records does not leak its label.
    """

    output_mode = "update"

    def __init__(
        self,
        folder: SharedPath,
        switches: Switches,
        read_verdicts: Callable[[], DataFrame],
        half_life_days: float = 7,
    ):
        super().__init__(folder)
        self._switches = switches
        self._read_verdicts = read_verdicts
        self._half_life_days = half_life_days
        totals_schema = f"{SESSION_HOUR_SCHEMA}, up_tx double, down_tx double"
        self._session_hours = KeyedTable(
            self.log, "session_hours", totals_schema, SESSION_HOURS_BY_TIME
        )
        feature_schema = ", ".join(
            [
                _DAY_KEY_SCHEMA,
                "session_hours bigint",
                *map("{} double".format, OWN_DAY_TRAITS),
            ]
        )
        self._traits = KeyedTable(self.log, "traits", feature_schema, _DAYS_BY_TIME)
        self._scores = KeyedTable(self.log, "scores", _SCORE_SCHEMA, _DAYS_BY_TIME)
        self.models = KeyedTable(self.log, "models", _MODEL_SCHEMA, ["learned_through"])
        verdict_schema = f"{_DAY_KEY_SCHEMA}, positive boolean, learned_on date"
        self.learned = KeyedTable(
            self.log, "learned_verdicts", verdict_schema, _LABEL_COLUMNS
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        received_on = F.max("received_at").cast("date").alias("received_on")
        session_hours = aggregate_session_hours(
            clean_records(stream, self._switches), received_on
        )
        return session_hours.drop("turn_on", "records")

    def apply(self, batch: DataFrame, commit: str) -> None:
        batch, metrics = observe_metrics(
            batch, days=DISTINCT_DAYS_SQL, today="max(received_on)", rows="count(*)"
        )
        day = session_day().alias("session_day")
        changed = (
            self._session_hours.upsert(commit, batch)
            .select("id_subscriber", day)
            .distinct()
        )
        metrics = metrics.get

        def filter_to_changed_days(df: DataFrame) -> DataFrame:
            df = df.filter(HourRanges(metrics["days"]).contain()).select("*", day)
            return lookup_join(
                df, changed, SUBSCRIBER_DAY_KEY, metrics["rows"], "left_semi"
            )

        session_hours = self._session_hours.read(commit, filter_to_changed_days)
        features = self._traits.upsert(commit, day_traits(session_hours))
        models = self._saved_models()
        if metrics["today"]:
            models |= self._learn(models, metrics["today"] - timedelta(days=1), commit)
        self._scores.upsert(commit, _score_days(features, models, metrics["days"]))

    def result(self) -> DataFrame:
        return self._scores.read()

    def _saved_models(self) -> Models:
        return {
            cutoff: Belief(
                np.array(coefficients), np.reshape(precision, (len(coefficients), -1))
            )
            for cutoff, coefficients, precision in sorted(self.models.read().collect())
        }

    def _unlearned_examples(
        self, first_day: date, last_day: date, commit: str
    ) -> DataFrame:
        """Return unused verdicts due by `last_day`, with their features and learned_on date."""
        training_day = expr(
            f"greatest(date(min(given_at)), session_day, DATE '{first_day}')"
        )
        verdicts = (
            self._read_verdicts().dropna().withColumnRenamed("compromised", "positive")
        )
        verdicts = verdicts.groupBy(_LABEL_COLUMNS).agg(
            training_day.alias("learned_on")
        )
        verdicts = verdicts.filter(col("learned_on") <= last_day)
        verdicts = verdicts.join(self.learned.read(), _LABEL_COLUMNS, "left_anti")
        verdicts, metrics = materialize_with_metrics(
            verdicts, "verdicts", rows="count(*)"
        )

        def filter_to_labeled_days(df: DataFrame) -> DataFrame:
            return lookup_join(
                df, verdicts, SUBSCRIBER_DAY_KEY, metrics["rows"], "left_semi"
            )

        return self._traits.read(commit, filter_to_labeled_days).join(
            verdicts, SUBSCRIBER_DAY_KEY
        )

    def _learn(self, models: Models, last_day: date, commit: str) -> Models:
        """Train, save and return a model for each day through `last_day` that has new examples."""
        prev_day = max(models, default=date.min)
        if last_day <= prev_day:
            return {}
        examples = self._unlearned_examples(
            prev_day + timedelta(days=1), last_day, commit
        )
        examples, metrics = materialize_with_metrics(
            examples, "cases", days="collect_set(learned_on)"
        )
        model, new_models = models.get(prev_day, Belief.initial()), {}
        for day in sorted(metrics["days"]):
            model = model.faded(0.5 ** ((day - prev_day).days / self._half_life_days))
            model = new_models[day] = model.updated(
                examples.filter(col("learned_on") == day)
            )
            prev_day = day
        if new_models:
            model_data = {
                "learned_through": list(new_models),
                "coefficients": [model.coefficients for model in new_models.values()],
                "precision": [model.precision.ravel() for model in new_models.values()],
            }
            self.models.upsert(
                commit, self.folder.spark.createDataFrame(pa.table(model_data))
            )
            self.learned.upsert(commit, examples)
        return new_models


def stream_adaptive_detector(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the compromise probability for each subscriber-day, scored as its records arrived.

    learned_through is the training cutoff of the scoring model and always precedes the scored day.
    It is null for days before any verdict.
    """
    tables = Tables(spark, data_dir)
    folder = output_folder(spark, output_dir, "adaptive")
    job = AdaptiveDetector(folder, tables.switches, lambda: tables["verdict_log"])
    replay(job, tables["session_records"])
    return job.result()

"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Generators produce overlapping candidate spans with high recall (`pii_candidates`). Boosted trees
score each candidate on its format and context, and it is selected if its calibrated probability
meets the threshold for its kind. Standard-format spans that pass validation are always selected.

The trees are compiled to SQL, so a corpus is scanned once, in the JVM, without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    expr,
    inline,
    lit,
    pmod,
    struct,
)

from linesift.errors import InvalidInputError
from linesift.functions.generators import evaluate_once
from linesift.llm.boosting import BoostedTrees, fit_calibration, fit_trees, sigmoid
from linesift.llm.corpus import doc_id, sanitize_text
from linesift.llm.pii_candidates import (
    FEATURES,
    HINTS,
    KINDS,
    candidates,
    let,
    prefix_scan,
)

_KIND_NAMES = f"array{KINDS}"


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with linear log-odds calibration and a probability threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    offset: float
    thresholds: tuple[float, ...]

    def probability(self, features: str) -> str:
        """Build SQL for the calibrated probability from a feature array SQL expression."""
        margin = self.trees.as_sql(
            [f"{features}[{index}]" for index in range(len(FEATURES))]
        )
        return f"1 / (1 + exp(-(({margin}) * {self.slope!r}D + {self.offset!r}D)))"


def _with_hints(texts: DataFrame) -> DataFrame:
    hints = struct(*[expr(predicate).alias(name) for name, predicate in HINTS.items()])
    return texts.select("*", inline(array(hints)))


def _threshold(
    probs: np.ndarray, counts: np.ndarray, positives: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold >= 0.5 that meets the target held-out precision, else 1.0."""
    for threshold in np.unique(np.append(probs[probs > 0.5], 0.5)):
        if (
            positives[probs >= threshold].sum()
            >= precision * counts[probs >= threshold].sum()
        ):
            return float(threshold)
    return 1.0


def fit_span_model(
    labelled: DataFrame, precision: float = 0.98, max_candidates: int = 100_000
) -> SpanModel:
    """Train a span classifier on rows of text and `spans`, an array of (kind, start, end).

    A candidate is positive if it matches a labelled span, and is excluded if it is only part of
    one. At most `max_candidates` are sampled, by text hash. A quarter of the texts is held out to
    calibrate the probabilities and to tune each kind's threshold for the target precision.
    """
    texts = labelled.select(sanitize_text(), coalesce("spans", array()).alias("truth"))
    exact_match = f"t.kind = {_KIND_NAMES}[kind] AND t.start = start AND t.end = `end`"
    candidates_df = _with_hints(texts).selectExpr(
        "xxhash64(text) draw", "truth", f"inline({candidates()})"
    )
    candidates_df = candidates_df.selectExpr(
        "draw",
        "features",
        f"exists(truth, t -> {exact_match}) AS correct",
        "exists(truth, t -> t.start <= start AND `end` <= t.end "
        "AND `end` - start < t.end - t.start) AS partial",
    )
    sample = (
        candidates_df.filter("NOT partial")
        .orderBy("draw", "features")
        .limit(max_candidates)
    )
    groups = sample.groupBy("features", pmod("draw", lit(4)) == 0)
    groups = sorted(groups.agg(count("*"), count_if("correct")).collect())
    if len({held_out for _, held_out, _, _ in groups}) < 2:
        raise InvalidInputError(
            "too few labelled texts with candidates to train and calibrate"
        )

    features, held_out, counts, positives = map(np.array, zip(*groups))
    trees = fit_trees(features[~held_out], counts[~held_out], positives[~held_out])
    features, counts, positives = (
        features[held_out],
        counts[held_out],
        positives[held_out],
    )
    margins = trees.margins(features)
    slope, offset = fit_calibration(margins, counts, positives)
    probs = sigmoid(margins * slope + offset)
    kinds = features[:, list(FEATURES).index("kind")]
    thresholds = tuple(
        _threshold(probs[mask], counts[mask], positives[mask], precision)
        for mask in (kinds == kind for kind in range(len(KINDS)))
    )
    return SpanModel(trees, slope, offset, thresholds)


def _selected_spans_sql(model: SpanModel) -> str:
    """Build SQL selecting `certain` spans and model-accepted spans not nested in a selected one."""
    scored = (
        f"transform({candidates()}, c -> named_struct('start', c.start, 'shortness', -c.end, "
        f"'added', NOT c.certain, 'doubt', 1 - {model.probability('c.features')}, 'kind', c.kind))"
    )
    thresholds = (
        f"array({', '.join(f'{threshold!r}D' for threshold in model.thresholds)})"
    )
    accepted = f"sort_array(filter({scored}, s -> NOT s.added OR 1 - s.doubt >= {thresholds}[s.kind]))"
    outermost = let(
        "reach",
        prefix_scan("transform(accepted, s -> -s.shortness)", "greatest"),
        "filter(accepted, (s, i) -> NOT s.added OR i = 0 OR -s.shortness > reach[i - 1])",
    )
    sorted_spans = (
        f"sort_array(transform({let('accepted', accepted, outermost)}, s -> "
        "struct(s.kind AS kind, s.start AS start, -s.shortness AS stop, s AS scored)))"
    )
    return (
        f"transform({sorted_spans}, o -> named_struct('kind', {_KIND_NAMES}[o.kind], 'start', o.start, "
        "'end', o.stop, 'certain', NOT o.scored.added, 'probability', 1 - o.scored.doubt))"
    )


def _redacted_text() -> Column:
    """Replace spans with placeholders, slicing the text as UTF-32 for constant-time indexing."""

    def substring_sql(start: str, end: str) -> str:
        byte_slice = f"substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))"
        return f"decode(concat(X'0000FEFF', {byte_slice}), 'UTF-32')"

    redacted_segment = (
        f"concat({substring_sql('reach[i]', 's.start')}, '[', upper(s.kind), ']')"
    )
    body = (
        f"array_join(transform(ordered, (s, i) -> IF(s.start < reach[i], '', {redacted_segment})), '') || "
        + substring_sql("array_max(reach)", "length(text)")
    )
    running_max_end = prefix_scan(
        "concat(array(0), transform(ordered, s -> -s.shortness))", "greatest"
    )
    sort_keys = "transform(spans, s -> struct(s.start AS start, -s.end AS shortness, s.kind AS kind))"
    body = let(
        "ordered", f"sort_array({sort_keys})", let("reach", running_max_end, body)
    )
    body = let("wide", "encode(text, 'UTF-32')", body)
    return expr(f"IF(size(spans) = 0, text, {body})")


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Detect PII, returning doc_id, `spans` and the `redacted` text for each input row.

    Each span has a kind, start and end offsets in code points, and a probability. It is `certain`
    if it is in the standard format and valid. Spans are sorted by kind in `KINDS` order, then by
    position. Model-accepted spans with the same offsets are deduplicated by highest probability,
    then first kind. Spans may overlap; redaction replaces each group of overlapping spans with one
    placeholder such as [EMAIL].

    Null or empty text has no spans and is redacted to an empty string. Document ids are preserved,
    even if null or duplicated.
    """
    texts = _with_hints(documents.select(doc_id(), sanitize_text()))
    spans = evaluate_once(expr(_selected_spans_sql(model))).alias("spans")
    detections = texts.select("doc_id", "text", spans)
    return detections.select("doc_id", "spans", _redacted_text().alias("redacted"))

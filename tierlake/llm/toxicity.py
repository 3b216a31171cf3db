"""A toxicity classifier: boosted trees over dense features, with isotonic calibration.

The lexicon is a short English seed list plus words learnt from the labels, in any language. To
avoid target leakage, each training row's features use a lexicon learnt from the other folds, and
the calibration is fitted on out-of-fold margins.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial, reduce
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count_if,
    desc,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tierlake.llm.columns import evaluate_once, apply_text_udf, encode_utf8
from tierlake.llm.labelled import sample_labelled_docs, collect_training_arrays
from tierlake.llm.toxicity_features import (
    WEAK,
    ToxicityFeatures,
    tokenize_words,
    toxicity_features,
)
from tierlake.llm.trees import Tree, fit_boosted_trees, sigmoid
from tierlake.sources.scratch import materialize

# Common English insults and profanity.
INSULTS = tuple(
    "arsehole asshole bastard bitch cretin dickhead dimwit dipshit douchebag dumbass fuck fucker"
    " fucking halfwit idiot idiots imbecile jackass jerk loser losers moron morons motherfucker"
    " scum scumbag shithead slut stupid twat wanker whore".split()
)

_FOLDS = 5
_SEED_CONFIDENCE = 0.9


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted lexicon, tree ensemble, and the knots of the calibration curve."""

    lexicon: dict[bytes, float]
    trees: list[Tree]
    margins: list[float]
    chances: list[float]

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null is scored as empty text."""

        def predict_margin(features: Column) -> Column:
            feature_cols = [features[i] for i in range(len(ToxicityFeatures._fields))]
            return reduce(
                add, (tree.column(feature_cols) for tree in self.trees), lit(0.0)
            )

        features = apply_text_udf(
            partial(toxicity_features, lexicon=self.lexicon), "array<double>", text
        )
        return evaluate_once(evaluate_once(features, predict_margin), self._calibrated)

    def _calibrated(self, margin: Column) -> Column:
        """Interpolate linearly between the calibration knots, clamping outside their range."""
        xs = lit(np.array(self.margins))
        ys = lit(np.array(self.chances))

        def interpolate(insertion_idx: Column) -> Column:
            low = greatest(insertion_idx - 1, lit(0))
            high = least(insertion_idx, size(xs) - 1)
            fraction = coalesce(
                try_divide(margin - xs[low], xs[high] - xs[low]), lit(0.0)
            )
            return least(ys[low] + fraction * (ys[high] - ys[low]), ys[high])

        return evaluate_once(
            size(F.filter(xs, lambda knot: knot <= margin)), interpolate
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    sample_rows: int = 20_000,
    seed_words: Iterable[str] = INSULTS,
    learnt_words: int = 1000,
    trees: int = 30,
    depth: int = 3,
) -> ToxicityModel:
    """Fit a model on at most `sample_rows` of the documents that `labels` marks as 1 or 0.

    The lexicon contains `seed_words` and up to `learnt_words` others. Rows with a null id or label
    are excluded, and duplicate texts count once. With only one class, or no labels, every text
    gets the same score. Only `doc_id`, `text` and the label column are read.
    """
    sample = sample_labelled_docs(docs, labels, label, sample_rows).distinct()
    fold = pmod(xxhash64("text"), lit(_FOLDS))
    sample = materialize(sample.withColumn("fold", fold), "toxicity-sample")
    seed_lexicon = dict.fromkeys(
        (word.lower().encode() for word in seed_words), _SEED_CONFIDENCE
    )
    lexicons = [
        learnt | seed_lexicon for learnt in _learn_lexicons(sample, learnt_words)
    ]

    def extract_oof_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        rows = zip(texts, folds.to_pylist(), strict=True)
        features = [
            toxicity_features(text.as_py(), lexicons[fold]) for text, fold in rows
        ]
        return pa.array(features, pa.list_(pa.float64()))

    features = arrow_udf(extract_oof_features, "array<double>")(
        encode_utf8("text"), "fold"
    )
    x, y, folds = collect_training_arrays(
        sample, features, len(ToxicityFeatures._fields), "label", "fold"
    )
    fit = partial(fit_boosted_trees, count=trees, depth=depth, feature_share=0.7)
    ensemble = fit(x, y)
    if len(ensemble) == 1:
        return ToxicityModel(
            lexicons[_FOLDS], ensemble, [0.0], [float(sigmoid(ensemble[0].value))]
        )
    oof_margins = np.zeros(len(y))
    for held_out in (folds == fold_id for fold_id in range(_FOLDS)):
        oof_margins[held_out] = sum(
            tree.predict(x[held_out]) for tree in fit(x[~held_out], y[~held_out])
        )
    return ToxicityModel(lexicons[_FOLDS], ensemble, *isotonic_knots(oof_margins, y))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows of `docs` whose text scores below `threshold`, unchanged."""
    return docs.filter(model.score("text") < threshold)


def isotonic_knots(
    margins: np.ndarray, y: np.ndarray
) -> tuple[list[float], list[float]]:
    """Fit a non-decreasing curve to `y` with the pool adjacent violators algorithm (PAVA).

    A pool containing both labels gives one knot at its mean margin rather than a flat segment,
    which preserves the ranking of the few rows where the classes overlap (centred isotonic
    regression, Oron and Flournoy, 2017).
    """
    values, inverse = np.unique(margins, return_inverse=True)
    pools: list[_IsotonicPool] = []
    for value, n_positive, n_rows in zip(
        values, np.bincount(inverse, y), np.bincount(inverse), strict=True
    ):
        pool = _IsotonicPool(value, value, n_positive, n_rows, value * n_rows)
        while pools and pools[-1].ones * pool.rows >= pool.ones * pools[-1].rows:
            previous = pools.pop()
            pool = _IsotonicPool(
                previous.first, pool.last, *map(add, previous[2:], pool[2:])
            )
        pools.append(pool)
    knots = {
        float(margin): float(pool.ones / pool.rows)
        for pool in pools
        for margin in (
            [pool.margin_sum / pool.rows] if 0 < pool.ones < pool.rows else pool[:2]
        )
    }
    return list(knots), list(knots.values())


class _IsotonicPool(NamedTuple):
    first: float
    last: float
    ones: float
    rows: float
    margin_sum: float


def _learn_lexicons(sample: DataFrame, max_words: int) -> list[dict[bytes, float]]:
    """Learn the highest-confidence words with each fold held out in turn, then from all folds."""
    words = apply_text_udf(
        lambda text: list(set(tokenize_words(text))), "array<binary>", "text"
    )
    oof_counts = [
        struct(
            count_if((col("fold") != fold) & (col("label") == 1)).alias("toxic"),
            count_if(col("fold") != fold).alias("texts"),
        )
        for fold in range(_FOLDS + 1)
    ]
    # Lower bound of the Wilson score interval (z = 2) for the fraction of toxic texts.
    confidence = expr(
        "(toxic + 2 - 2 * sqrt(toxic * (1 - toxic / texts) + 1)) / (texts + 4)"
    )
    rank_window = Window.partitionBy("left_out").orderBy(desc("surety"), "word")
    ranked = (
        sample.select("fold", "label", explode_outer(words).alias("word"))
        .groupBy("word")
        .agg(array(*oof_counts).alias("counts"))
        .select("word", posexplode("counts").alias("left_out", "count"))
        .select("word", "left_out", "count.*")
        .withColumn("surety", when(col("toxic") > 0, confidence))
        .filter(col("word").isNotNull() & (col("surety") >= WEAK))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= max_words)
    )
    lexicons: list[dict[bytes, float]] = [{} for _ in range(_FOLDS + 1)]
    for row in ranked.collect():
        lexicons[row.left_out][bytes(row.word)] = row.surety
    return lexicons

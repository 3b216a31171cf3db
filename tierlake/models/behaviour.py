"""Predict a user's future tier state from their history: churn risk and next month's tier.

Each historical month end is a training example, labelled with the subsequent state. Features are
coarsely bucketed, so the examples aggregate to a few thousand weighted rows regardless of the
number of users, and training iterations never rescan the events.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    first,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    struct,
    to_date,
    when,
)

from tierlake.analytics.timeline import (
    MONTH,
    each_month,
    build_month_end_spans,
    user_window,
)
from tierlake.functions.dates import month_end, month_number, month_number_expr
from tierlake.functions.pricing import (
    LIST_PRICES,
    UNPAID_TIER,
    Prices,
    is_paid,
    tier_state,
)
from tierlake.schema import DATE, LANDED_AT, TIER, USER_ID
from tierlake.sources.literals import create_literal_df
from tierlake.sources.scratch import materialize

STATE = "tier_state"

_OUTCOME = "outcome"
_FEATURES = (
    STATE,
    "previous_state",
    "age",
    "time_in_state",
    "silence",
    "changes",
    "lapses",
)


@dataclass(frozen=True)
class Examples:
    """Labelled historical examples (`past`) and current features for inference (`present`)."""

    past: DataFrame
    present: DataFrame


def month_end_examples(
    events: DataFrame, as_of: date, months_ahead: int, prices: Prices = LIST_PRICES
) -> Examples:
    """Build point-in-time features for each user and month end, from first event to `as_of`.

    A single old event can expand to hundreds of month ends, so all window functions run on the
    spans between events. The exploded monthly rows are aggregated directly, without a sort.
    """
    as_of_month = month_number(as_of)
    known_events = events.filter((to_date(LANDED_AT) <= as_of) & (col(DATE) <= as_of))
    window, month = user_window(MONTH), col(MONTH)
    lagged_state = lag(STATE).over(window)
    state_changed = isnotnull("left_state")
    # Each span covers at least one month, so the outcome is at most `months_ahead` spans ahead.
    lead_spans = {
        f"span_plus_{offset}": lead(struct(MONTH, STATE), offset).over(window)
        for offset in range(1, months_ahead + 1)
    }
    spans = (
        build_month_end_spans(
            known_events,
            range(month_number(date.min), as_of_month + 1),
            first_date=(F.min, col(DATE)),
            lapsed=(F.max, ~is_paid(TIER, prices)),
        )
        .withColumn(STATE, tier_state(TIER, prices))
        .withColumn("left_state", when(lagged_state != col(STATE), lagged_state))
        .withColumns(
            {
                "previous_state": last("left_state", ignorenulls=True).over(window),
                "joined": month_number_expr(first("first_date").over(window)),
                "entered": F.max(when(state_changed, month)).over(window),
                "changes": _bucketize(
                    count_if(state_changed).over(window), [1, 2, 4, 7]
                ),
                "lapses": _bucketize(count_if("lapsed").over(window), [1, 2, 4]),
                **lead_spans,
            }
        )
    )
    target_month = month + months_ahead
    candidate_states = [
        when(col(span)[MONTH] <= target_month, col(span)[STATE]) for span in lead_spans
    ]
    examples = each_month(spans).withColumns(
        {
            "age": _bucketize(month - col("joined"), [1, 3, 6, 12]),
            "time_in_state": _bucketize(
                month - coalesce("entered", "joined"), [1, 3, 6, 12]
            ),
            "silence": _bucketize(
                datediff(month_end(month), DATE), [16, 32, 46, 92, 183]
            ),
            _OUTCOME: when(
                target_month <= as_of_month,
                coalesce(*reversed(candidate_states), STATE),
            ),
        }
    )
    # Only the current month needs user IDs. Earlier months aggregate by features and outcome alone.
    grouped = examples.groupBy(
        when(month == as_of_month, col(USER_ID)).alias(USER_ID), *_FEATURES, _OUTCOME
    )
    weighted_examples = materialize(grouped.agg(count("*").alias("weight")), "examples")
    return Examples(
        past=weighted_examples.filter(isnotnull(_OUTCOME)).drop(USER_ID),
        present=weighted_examples.filter(isnotnull(USER_ID)).select(
            USER_ID, *_FEATURES
        ),
    )


def fit_state_model(
    past: DataFrame, model_path: str, prices: Prices = LIST_PRICES
) -> None:
    """Fit a multinomial logistic regression to predict the outcome, and save it to a new path."""
    states = _states(prices)
    # Add-one smoothing keeps every transition probability positive, even with little or no history.
    pseudo_counts = [(state, outcome, 1) for state in states for outcome in states]
    schema = f"{STATE} string, {_OUTCOME} string, weight long"
    prior = create_literal_df(past.sparkSession, pseudo_counts, schema)
    examples = past.unionByName(prior, allowMissingColumns=True)
    label = array_position(lit(states), col(_OUTCOME)) - 1
    # Bucketed features bound the row count, so each iteration needs few tasks after rebalancing.
    training_df = (
        _with_interaction_terms(examples).withColumn("label", label).hint("rebalance")
    )
    hasher = FeatureHasher(
        numFeatures=2048, inputCols=_term_names(), outputCol="features"
    )
    classifier = LogisticRegression(
        family="multinomial", weightCol="weight", regParam=1e-3, maxIter=25, tol=1e-4
    )
    Pipeline(stages=[hasher, classifier]).fit(training_df).save(model_path)


def predict_states(
    present: DataFrame, model_path: str, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Return each user's current state and the saved model's `<state>_chance` probabilities."""
    probabilities = vector_to_array(col("probability"))
    return (
        PipelineModel.load(model_path)
        .transform(_with_interaction_terms(present))
        .select(
            USER_ID,
            STATE,
            *(
                probabilities[i].alias(_probability_column_name(state))
                for i, state in enumerate(_states(prices))
            ),
        )
    )


def next_states(
    events: DataFrame,
    as_of: date,
    models_path: str,
    months_ahead: int = 1,
    prices: Prices = LIST_PRICES,
) -> DataFrame:
    """Train on the month ends before `as_of`, save the model, and score every user."""
    examples = month_end_examples(events, as_of, months_ahead, prices)
    model_path = f"{models_path}/{as_of}-plus-{months_ahead}-months-{uuid4().hex}"
    fit_state_model(examples.past, model_path, prices)
    return predict_states(examples.present, model_path, prices)


def churn_risks(
    events: DataFrame,
    as_of: date,
    models_path: str,
    months_ahead: int = 3,
    prices: Prices = LIST_PRICES,
) -> DataFrame:
    """Return the probability that each user paying on `as_of` is unpaid `months_ahead` months later."""
    return (
        next_states(events, as_of, models_path, months_ahead, prices)
        .filter(col(STATE) != UNPAID_TIER)
        .select(
            USER_ID,
            col(STATE).alias(TIER),
            col(_probability_column_name(UNPAID_TIER)).alias("churn_chance"),
        )
    )


def _with_interaction_terms(examples: DataFrame) -> DataFrame:
    """Cross each feature with the state, since effects vary (e.g. inactivity on Basic vs. unpaid)."""
    terms = (concat_ws(":", STATE, feature) for feature in _FEATURES)
    return examples.withColumns(dict(zip(_term_names(), terms)))


def _term_names() -> list[str]:
    return [f"{feature}_term" for feature in _FEATURES]


def _bucketize(value: Column, bounds: Sequence[int]) -> Column:
    return sum((value >= bound).cast("int") for bound in bounds)


def _states(prices: Prices) -> list[str]:
    return [*prices, UNPAID_TIER]


def _probability_column_name(state: str) -> str:
    return f"{state.lower()}_chance"

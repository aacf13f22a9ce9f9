"""Point-in-time history features applied to user event data."""

from pyspark.sql import DataFrame

from formcast.functions.numbers import finite_or_null, zero_if_negligible
from formcast.operators.frames import extend
from formcast.operators.history import FeatureSet, with_history_features
from formcast.operators.timeline import RunningStats, Timeline

USER_EVENTS = Timeline(entity=("user_id",), time="ts", tiebreak=("event_id", "value"))


def build_event_history(events: DataFrame, n: int = 5) -> DataFrame:
    """Return each distinct event's sequence number, time gap, lag and rolling statistics.

    The rolling statistics cover the user's previous ``n`` events.
    """
    prior_events = RunningStats("events")
    features = FeatureSet(
        windows=[
            {
                "_previous_ts": USER_EVENTS.lag("ts"),
                "_previous": USER_EVENTS.lag("value"),
                "_mean": USER_EVENTS.trailing_mean("value", n),
                "_slope": USER_EVENTS.trailing_slope("value", n),
                "_std": USER_EVENTS.trailing_std("value", n),
            }
        ],
        running=[prior_events],
        derived={
            "seq": f"{prior_events.count} + 1",
            "event_id": "event_id",
            "gap_seconds": "double(CAST(ts - _previous_ts AS DECIMAL(18, 6)))",
            "prev_value": "_previous",
            f"value_last_{n}": "_mean",
            "value_trend": zero_if_negligible("_slope"),
            "value_volatility": zero_if_negligible("_std"),
        },
    )
    clean_events = extend(
        events.filter("user_id IS NOT NULL"), {"value": finite_or_null("value")}
    )
    return with_history_features(clean_events, USER_EVENTS, features).selectExpr(
        "user_id", *features.columns
    )

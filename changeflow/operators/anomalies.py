"""Score each user's daily activity for anomalies against that user's baseline.

Baselines are leave-one-out: the scored day is excluded so that a large incident cannot mask
itself. Users with little history are smoothed toward the global baseline. Events are first
aggregated by user, day and hour, so a window holds at most 24 rows per user and day.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count_if,
    greatest,
    lit,
    sqrt,
    struct,
    to_date,
    try_divide,
    when,
)

from changeflow.functions.predicates import all_not_null
from changeflow.operators.logs import deduplicate_log
from changeflow.sources.scratch import materialize

USER_DAY_KEY = ["username", "activity_date"]

# Weight of the global prior, in events for the hourly distribution and in days for the counts.
PRIOR_EVENTS = 10
PRIOR_DAYS = 1
# Keeps the surprisal variance positive for a user who is equally active at all hours.
MIN_SURPRISAL_VARIANCE = 0.5


def score_user_days(
    log: DataFrame, signals: Mapping[str, Column], threshold: float
) -> DataFrame:
    """Return one row per user and active day, with z-scores above the user's baseline.

    `hours_score` measures how unusual the hours of the day's events are. Each signal is an event
    predicate, and yields a daily count, `usual_<signal>` and `<signal>_score`. `score` is the
    maximum score, `reason` names it, and `unusual` flags whether it reaches `threshold`.
    """
    hourly = materialize(_count_by_hour(log, signals))
    sums = [F.sum(name).alias(name) for name in ["events", *signals]]
    means = [avg(name).alias(name) for name in ["events", *signals]]
    global_means = hourly.groupBy(*USER_DAY_KEY).agg(*sums).agg(*means).first()
    daily = (
        _with_surprisal(hourly)
        .groupBy(*USER_DAY_KEY)
        .agg(
            *sums,
            F.sum(col("events") * col("surprise")).alias("surprise"),
            F.sum(col("events") * col("surprise") ** 2).alias("squared_surprise"),
            F.count("*").alias("active_hours"),
        )
    )

    baselines, scores = [], {"hours": _hours_score()}
    for name in signals:
        mean, scores[name] = _count_score(col(name), global_means[name] or 0.0)
        baselines.append(F.round(mean, 2).alias(f"usual_{name}"))
    rounded = [
        F.round(greatest(z, lit(0.0)), 2).alias(f"{n}_score") for n, z in scores.items()
    ]
    named_scores = [
        struct(col(f"{n}_score").alias("z"), lit(n).alias("name")) for n in scores
    ]
    top_score = array_max(array(*named_scores))
    return daily.select(
        *USER_DAY_KEY, "events", *signals, *baselines, *rounded
    ).withColumns(
        {
            "score": top_score["z"],
            "reason": when(top_score["z"] > 0, top_score["name"]),
            "unusual": top_score["z"] >= threshold,
        }
    )


def _count_by_hour(log: DataFrame, signals: Mapping[str, Column]) -> DataFrame:
    events = deduplicate_log(
        log.filter(all_not_null("actor")),
        col("actor").alias("username"),
        to_date("ts").alias("activity_date"),
        F.hour("ts").alias("hour"),
        *(condition.alias(name) for name, condition in signals.items()),
    )
    counts = [
        F.count("*").alias("events"),
        *(count_if(name).alias(name) for name in signals),
    ]
    return events.groupBy(*USER_DAY_KEY, "hour").agg(*counts)


def _with_surprisal(hourly: DataFrame) -> DataFrame:
    """Add each hour's negative log-probability, estimated from the user's other days."""
    events = col("events")
    by_hour = dict(hourly.groupBy("hour").agg(F.sum(events)).take(24))
    hour_priors = [
        by_hour.get(hour, 0) / max(sum(by_hour.values()), 1) for hour in range(24)
    ]

    def sum_user_events(*columns: str) -> Column:
        return F.sum(events).over(Window.partitionBy("username", *columns))

    hour_count = (
        sum_user_events("hour") - events + PRIOR_EVENTS * lit(hour_priors)[col("hour")]
    )
    total_count = sum_user_events() - sum_user_events("activity_date") + PRIOR_EVENTS
    return hourly.repartition("username").withColumn(
        "surprise", -F.log(hour_count / total_count)
    )


def _hours_score() -> Column:
    """Return the z-score of the day's mean surprisal, counting each active hour as one sample."""
    events = col("events")
    mean = try_divide(
        _sum_over_other_days(col("surprise")), _sum_over_other_days(events)
    )
    mean_square = try_divide(
        _sum_over_other_days(col("squared_surprise")), _sum_over_other_days(events)
    )
    variance = greatest(mean_square - mean**2, lit(MIN_SURPRISAL_VARIANCE))
    return (col("surprise") / events - mean) / sqrt(variance / col("active_hours"))


def _count_score(count: Column, global_mean: float) -> tuple[Column, Column]:
    """Return a count's baseline and z-score, using at least the Poisson variance."""
    days = _sum_over_other_days(lit(1)) + PRIOR_DAYS
    mean = (_sum_over_other_days(count) + PRIOR_DAYS * global_mean) / days
    mean_square = (_sum_over_other_days(count**2) + PRIOR_DAYS * global_mean**2) / days
    return mean, (count - mean) / sqrt(greatest(mean_square - mean**2, mean, lit(1.0)))


def _sum_over_other_days(value: Column) -> Column:
    return F.sum(value).over(Window.partitionBy("username")) - value

"""Test the error bounds of approximate aggregates and the predictions of trained models."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, when

from changeflow.operators.estimates import heavy_hitters
from changeflow.operators.oplog import SCHEMA_EVENTS
from changeflow.plans import books, operations, operations_sql
from changeflow.sources.output import Output
from tests.support.datasets import Dataset, assert_rows, sample_folder


@pytest.fixture
def larger():
    """Return a dataset large enough that sketch results are no longer exact."""
    return Dataset(sample_folder("sf0.1"))


@pytest.fixture(params=["messy", "larger"])
def data(request):
    return request.getfixturevalue(request.param)


def test_daily_and_weekly_user_counts_are_within_error_bounds(spark, data):
    users = defaultdict(set)
    for row in data.rows("ops_log"):
        if row.event == "LOGON" and row.actor is not None:
            users[row.ts.date()].add(row.actor)

    estimates = operations.approx_daily_users(spark, data.path).collect()
    assert sorted(row.activity_date for row in estimates) == sorted(users)
    for day, daily_estimate, weekly_estimate in estimates:
        weekly_users = set().union(
            *(users.get(day - timedelta(days), ()) for days in range(7))
        )
        assert daily_estimate == pytest.approx(len(users[day]), rel=0.03, abs=1)
        assert weekly_estimate == pytest.approx(len(weekly_users), rel=0.03, abs=1)


def test_session_percentiles_are_within_error_bounds(spark, data):
    durations = defaultdict(list)
    for session in data.sql(operations_sql.SESSIONS).to_pylist():
        if session["logoff_time"]:
            durations[session["logoff_time"].date()].append(session["duration_minutes"])

    estimates = operations.approx_session_percentiles(spark, data.path).collect()
    assert sorted(row.logoff_date for row in estimates) == sorted(durations)
    for day, count, *quantiles in estimates:
        ranked = dict(enumerate(sorted(durations[day]), start=1))
        assert count == len(ranked) and quantiles == sorted(quantiles)
        for prob, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in {
                v
                for rank, v in ranked.items()
                if abs(rank - prob * count) <= count / 100 + 1
            }


def test_busiest_object_counts_are_within_error_bounds(spark, data):
    events = [
        row for row in data.rows("ops_log") if None not in (row.obj_owner, row.obj_name)
    ]
    exact = Counter(
        (row.obj_owner, row.obj_name) for row in events if row.event in SCHEMA_EVENTS
    )
    rows = operations.approx_busiest_objects(spark, data.path).collect()
    estimates = {(owner, name): requests for owner, name, requests in rows}

    assert estimates and len(estimates) == len(rows)
    assert {
        key for key, count in exact.items() if count >= 0.005 * exact.total()
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert exact[key] >= 0.004 * exact.total()
        assert abs(estimate - exact[key]) <= 0.001 * exact.total()


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    key = when(row_id % 100 < 6, -1).when(row_id % 100 < 10, -2).otherwise(row_id)
    df = spark.range(200_000, numPartitions=4).select(key.alias("key"))
    [(hot_key, count)] = heavy_hitters(df, ["key"], share=0.05).collect()
    assert hot_key == -1 and count == pytest.approx(12_000, abs=0.08 * 10_000)


@pytest.mark.parametrize(
    "query",
    [
        operations.approx_daily_users,
        operations.approx_session_percentiles,
        operations.approx_busiest_objects,
        operations.unusual_access_scores,
        books.predict_book_genre,
    ],
)
def test_empty_input_returns_no_estimates(spark, make_dataset, query):
    assert query(spark, make_dataset().path).collect() == []


@pytest.mark.parametrize("size", [1_400, 30_000])
def test_genre_holdout_accuracy_exceeds_majority_class_baseline(
    spark, larger, make_dataset, tmp_path, size
):
    catalog = make_dataset(books=larger.arrow("books")[:size].to_pylist())
    predictions = books.predict_book_genre(spark, catalog.path, str(tmp_path)).collect()
    train_counts = Counter(book.genre for book in predictions if book.split == "train")
    holdout = [book for book in predictions if book.split == "test"]
    correct = sum(book.genre == book.predicted_genre for book in holdout)
    baseline_correct = sum(
        book.genre == train_counts.most_common(1)[0][0] for book in holdout
    )

    assert len(predictions) == size
    assert {book.predicted_genre for book in predictions} <= set(train_counts)
    assert (correct - baseline_correct) / len(holdout) > 0.25
    report = Output(spark, tmp_path).read("accuracy")
    assert_rows(report, [(len(holdout), correct, correct / len(holdout))])


def test_predictions_depend_only_on_text_and_training_set(spark, messy, make_dataset):
    rows = messy.arrow("books").to_pylist()
    relabelled = [
        {**row, "genre": "Poetry"} if row["_id"] % 5 == 0 else row for row in rows
    ]
    predictions, relabelled_predictions = (
        dict(
            books.predict_book_genre(spark, data.path)
            .select("_id", "predicted_genre")
            .collect()
        )
        for data in (messy, make_dataset(books=relabelled))
    )
    assert predictions == relabelled_predictions
    texts = {
        (row["title"] or "", row["author"] or "", predictions[row["_id"]])
        for row in rows
    }
    assert len(texts) == len({text[:2] for text in texts})


@pytest.mark.parametrize(("genre", "prediction"), [(None, None), ("Travel", "Travel")])
def test_handles_zero_or_one_training_genre(spark, make_dataset, genre, prediction):
    catalog = make_dataset(
        books=[{"_id": 1, "genre": genre}, {"_id": 5, "genre": "Poetry"}]
    )
    predictions = books.predict_book_genre(spark, catalog.path)
    assert_rows(
        predictions.select("_id", "predicted_genre"), [(1, prediction), (5, prediction)]
    )


@pytest.mark.parametrize("sizes", [[10] * 60, [2_970, 30]], ids=["many", "rare"])
def test_every_separable_genre_is_predicted(spark, make_dataset, sizes):
    genres = [f"genre{n}" for n, size in enumerate(sizes) for _ in range(size)]
    rows = [
        {
            "_id": key,
            "genre": genre,
            "title": f"Tale {genre} part{key % 7}",
            "author": f"pen{key}",
        }
        for key, genre in enumerate(genres)
    ]
    predictions = books.predict_book_genre(spark, make_dataset(books=rows).path)
    assert_rows(predictions.select("_id", "predicted_genre"), enumerate(genres))


def test_flags_only_injected_anomalies(spark, make_dataset):
    # One month of synthetic activity: daytime users, a night-shift user, a user with frequent
    # failed logins and a developer who regularly runs DDL.
    rng, events = random.Random(3), []

    def add_events(actor, day, hours, event, count):
        for _ in range(count):
            ts = datetime(2025, 3, day, rng.choice(hours), rng.randrange(60))
            events.append(
                {
                    "seq": len(events),
                    "ts": ts,
                    "actor": actor,
                    "event": event,
                    "error_code": 1017,
                }
            )

    office_hours = range(9, 17)
    night_hours = range(0, 5)
    for day in range(1, 31):
        for actor in ("ANA", "BO", "CY", "TYPIST", "DEVELOPER"):
            add_events(actor, day, office_hours, "LOGON", rng.randint(4, 8))
        add_events("OWL", day, night_hours, "LOGON", rng.randint(4, 8))
        add_events("TYPIST", day, office_hours, "SERVERERROR", rng.randint(10, 16))
        add_events("DEVELOPER", day, office_hours, "ALTER", rng.randint(10, 16))
    add_events("ANA", 10, night_hours, "LOGON", 6)
    add_events("BO", 15, office_hours, "SERVERERROR", 12)
    add_events("CY", 20, office_hours, "DROP", 12)
    add_events("NEWCOMER", 30, office_hours, "LOGON", 1)
    add_events(None, 30, night_hours, "SERVERERROR", 50)

    scores = operations.unusual_access_scores(
        spark, make_dataset(ops_log=events * 2).path
    ).collect()
    assert len(scores) == 6 * 30 + 1 and all(math.isfinite(day.score) for day in scores)
    assert {
        (day.username, day.activity_date, day.reason) for day in scores if day.unusual
    } == {
        ("ANA", date(2025, 3, 10), "hours"),
        ("BO", date(2025, 3, 15), "failed_logins"),
        ("CY", date(2025, 3, 20), "ddl_requests"),
    }

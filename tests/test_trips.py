"""Trips of a review stream: late rows, merging trips and a stop midway; the reviews are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from basketminer.sources.tables import REVIEWS_SCHEMA
from basketminer.streaming import streams as S
from basketminer.streaming.trips import ReviewTrips

START = dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc)


def hours(n: float) -> dt.datetime:
    return START + dt.timedelta(hours=n)


#: Batches of (review, user, business, written at, arrived at), in hours.
ARRIVALS = [
    [("a", "u", "x", 0, 1), ("b", "u", "y", 12, 13), ("c", "v", "x", 0, 14), ("l", "u", "z", -40, 14)],
    # Joins the two trips of u; a is delivered again; d comes exactly six hours after c.
    [("m", "u", "z", 6, 20), ("a", "u", "x", 0, 21), ("d", "v", "y", 6, 22), (None, None, "x", 6, 22)],
    [("e", "v", "z", 200, 201), ("f", "u", "x", 100, 202)],
    [("g", "v", "x", 203, 204), ("h", "v", "w", 206.5, 207), ("i", "v", "q", 213, 214)],
]
TRIPS = {
    ("u", 0, 12, 3, ("x", "y", "z")), ("v", 0, 6, 2, ("x", "y")),
    ("v", 200, 206.5, 3, ("w", "x", "z")), ("v", 213, 213, 1, ("q",)),
}


@pytest.mark.parametrize("stopped_at", [None, "late", "trips", "open", "clock"])
def test_each_trip_comes_once(spark, tmp_path, monkeypatch, stopped_at):
    for n, batch in enumerate(ARRIVALS):
        rows = [(r or "none", u, b, 5, 0, hours(t), hours(i), "") for r, u, b, t, i in batch]
        if n == 0:
            # Late by more than two days: not counted.
            rows[-1] = ("l", "u", "z", 5, 0, hours(-40), hours(14), "")
        spark.createDataFrame(rows, REVIEWS_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/in/n={n}")
    job = ReviewTrips(spark, f"{tmp_path}/tables")

    def run():
        job.run(S.review_stream(spark, f"{tmp_path}/in"), f"{tmp_path}/checkpoint").awaitTermination()

    if stopped_at:
        write = S._write_batch

        def fail(df, table, batch_id):
            if batch_id == 2 and table.endswith(stopped_at):
                raise RuntimeError("stopped by the test")
            write(df, table, batch_id)

        with monkeypatch.context() as m, pytest.raises(StreamingQueryException):
            m.setattr(S, "_write_batch", fail)
            run()
    run()
    found = [(r.user_id, r.trip_start, r.trip_end, r.n_reviews, tuple(r.businesses)) for r in job.result().collect()]
    since = lambda t: (t.astimezone(dt.timezone.utc) - START).total_seconds() / 3600
    assert sorted((u, since(a), since(b), n, items) for u, a, b, n, items in found) == sorted(TRIPS)
    assert sorted(r.review_id for r in job.late().collect()) == ["f", "l"]


def test_a_batch_is_dealt_to_tasks_once(spark, tmp_path, monkeypatch):
    rows = [(r, u, b, 5, 0, hours(t), hours(i), "") for r, u, b, t, i in ARRIVALS[2]]
    spark.createDataFrame(rows, REVIEWS_SCHEMA).write.parquet(f"{tmp_path}/in/n=0")
    plans, write = {}, S._write_batch

    def keep_plan(df, table, batch_id):
        plans[table.rsplit("/", 1)[1]] = df._jdf.queryExecution().executedPlan().toString()
        write(df, table, batch_id)

    monkeypatch.setattr(S, "_write_batch", keep_plan)
    ReviewTrips(spark, f"{tmp_path}/tables").run(S.review_stream(spark, f"{tmp_path}/in"), f"{tmp_path}/checkpoint").awaitTermination()
    marked = plans["trips"].split("InMemoryRelation", 1)[1]
    assert marked.count("Exchange ") == 1 and "Join" not in plans["open"]

"""Streaming jobs on small made-up arrivals: dedup by first delivery, daily pairs, lateness, files once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from basketminer.sources import published
from basketminer.sources.published import read_published
from basketminer.streaming import streams as S
from basketminer.sources.tables import REVIEW_LINES_SCHEMA, REVIEWS_SCHEMA

UTC = dt.timezone.utc


def ts(day, hour=12):
    return dt.datetime(2020, 1, day, hour, tzinfo=UTC)


def write_arrivals(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, REVIEWS_SCHEMA).coalesce(1).write.parquet(f"{folder}/arrival={i:03d}")


def review(rid, user, biz, review_day, ingest_day, ingest_hour=13):
    return (rid, user, biz, 5, 0, ts(review_day), ts(ingest_day, ingest_hour), "made-up review text")


def test_first_delivery_wins_across_batches(spark, tmp_path):
    src = str(tmp_path / "src")
    write_arrivals(
        spark,
        src,
        [
            [review("r1", "u1", "b1", 1, 1), review("r1", "u1", "b1", 1, 1, 14), review("r2", None, "b2", 1, 1)],
            [review("r1", "u1", "b9", 1, 3), review("r2", "u2", "b2", 1, 3), review("r3", "u3", "b3", 2, 3)],
        ],
    )
    out = str(tmp_path / "out")
    S.run_review_pairs(S.review_stream(spark, src), f"{out}/t", f"{out}/c").awaitTermination()
    got = sorted((r["review_id"], r["business_id"]) for r in S.read_table(spark, f"{out}/t", S.REVIEW_PAIR_SCHEMA).collect())
    assert got == [("r1", "b1"), ("r3", "b3")]


def test_daily_pairs_close_days_and_divert_late_rows(spark, tmp_path):
    src = str(tmp_path / "src")
    write_arrivals(
        spark,
        src,
        [
            [review("a", "u1", "x", 1, 1), review("b", "u1", "y", 1, 1), review("c", "u2", "x", 1, 1), review("d", "u2", "y", 1, 1)],
            [review("e", "u3", "x", 1, 5), review("f", "u3", "y", 1, 5), review("g", "u1", "x", 5, 5)],
        ],
    )
    job = S.DailyPairSupport(spark, str(tmp_path / "tables"), min_support=2)
    job.run(S.review_stream(spark, src), str(tmp_path / "c")).awaitTermination()
    job.close_remaining()
    got = [(r["day"], r["business_a"], r["business_b"], r["support"]) for r in job.result().collect()]
    assert got == [(dt.date(2020, 1, 1), "x", "y", 2)]
    late = sorted(r["review_id"] for r in job.late().collect())
    assert late == ["e", "f"]
    hours = {r["review_id"]: r["lateness_hours"] for r in job.late().collect()}
    assert hours["e"] == 24 * 3 + 13


def test_each_file_ingested_once(spark, tmp_path):
    src = str(tmp_path / "src")
    # Made-up exported files.
    files = {"one.csv": ["user_id,business_id", "u1,b1", "u2"], "two.csv": ["user_id,business_id\r", "u3,b3\r"]}
    line_id = 0
    for i, (name, values) in enumerate(files.items()):
        rows = []
        for n, v in enumerate(values, start=1):
            line_id += 1
            rows.append((line_id, name, n, v))
        spark.createDataFrame(rows, REVIEW_LINES_SCHEMA).coalesce(1).write.parquet(f"{src}/file={i:03d}")
    out = str(tmp_path / "out")
    for _ in range(2):
        S.run_line_ingest(S.line_stream(spark, src), f"{out}/t", f"{out}/s", f"{out}/c").awaitTermination()
    pairs = sorted((r["user_id"], r["business_id"]) for r in spark.read.parquet(f"{out}/t").collect())
    assert pairs == [("u1", "b1"), ("u3", "b3")]
    skipped = {r["file_name"]: r["n_skipped"] for r in spark.read.parquet(f"{out}/s").collect()}
    assert skipped == {"one.csv": 1, "two.csv": 0}


def test_many_small_files_share_a_batch(spark, tmp_path):
    # Made up for the test: 40 exported files of one line each.
    lines = spark.range(40).selectExpr("id", "'f' || id", "1", "'u' || id || ',b'").toDF(*REVIEW_LINES_SCHEMA.names)
    lines.withColumn("line_no", lines.line_no.cast("int")).repartition(40, "line_id").write.partitionBy("file_name").parquet(f"{tmp_path}/in")
    S.run_line_ingest(S.line_stream(spark, f"{tmp_path}/in"), f"{tmp_path}/t", f"{tmp_path}/s", f"{tmp_path}/c").awaitTermination()
    got = spark.read.parquet(f"{tmp_path}/t")
    assert (got.count(), got.select("batch_id").distinct().count()) == (40, 1)


def test_first_deliveries_are_found_without_python_state(spark, tmp_path):
    write_arrivals(spark, str(tmp_path / "in"), [[review("r1", "u1", "b1", 1, 1)]])
    q = S.run_review_pairs(S.review_stream(spark, str(tmp_path / "in")), str(tmp_path / "t"), str(tmp_path / "c"))
    q.awaitTermination()
    assert [o["operatorName"] for o in q.lastProgress["stateOperators"]] == ["stateStoreSave"]


def test_frequent_sets_read_the_pairs_only(spark, tmp_path, capsys):
    write_arrivals(spark, str(tmp_path / "in"), [[review("r1", "u1", "b1", 1, 1), review("r2", None, "b1", 1, 1)]])
    q = S.run_frequent_itemsets(S.review_stream(spark, str(tmp_path / "in")), str(tmp_path / "t"), str(tmp_path / "c"), 1)
    q.awaitTermination()
    q.explain()
    assert "ReadSchema: struct<user_id:string,business_id:string>" in capsys.readouterr().out


def daily(spark, src, out):
    job = S.DailyPairSupport(spark, f"{out}/t", min_support=1)
    job.run(S.review_stream(spark, src), f"{out}/c").awaitTermination()
    return job


def closed_days(spark, out):
    job = S.DailyPairSupport(spark, f"{out}/t", min_support=1)
    job.close_remaining()
    return job.result().unionByName(job.late(), allowMissingColumns=True)


#: How to run each job over arrived files, and how to read its result.
JOBS = {
    "review pairs": (
        lambda spark, src, out: S.run_review_pairs(S.review_stream(spark, src), f"{out}/t", f"{out}/c").awaitTermination(),
        lambda spark, out: S.read_table(spark, f"{out}/t", S.REVIEW_PAIR_SCHEMA),
    ),
    "user baskets": (
        lambda spark, src, out: S.run_user_baskets(S.review_stream(spark, src), f"{out}/t", f"{out}/c").awaitTermination(),
        lambda spark, out: read_published(spark, f"{out}/t", S.BASKET_SCHEMA),
    ),
    "item support": (
        lambda spark, src, out: S.run_item_support(S.review_stream(spark, src), f"{out}/t", f"{out}/c").awaitTermination(),
        lambda spark, out: read_published(spark, f"{out}/t", S.ITEM_SUPPORT_SCHEMA),
    ),
    "daily pairs": (daily, closed_days),
    "frequent itemsets": (
        lambda spark, src, out: S.run_frequent_itemsets(S.review_stream(spark, src), f"{out}/t", f"{out}/c", 2).awaitTermination(),
        lambda spark, out: read_published(spark, f"{out}/t/result", S.ITEMSET_SCHEMA),
    ),
}


def stop_at(call: int, function):
    """``function``, which does its work and then fails at the given call, counted from 1."""
    calls = []

    def stopping(*args):
        function(*args)
        calls.append(1)
        if len(calls) == call:
            raise RuntimeError("stopped by the test")

    return stopping


@pytest.mark.parametrize("name", JOBS)
def test_stopped_job_goes_on_without_loss_or_repeats(spark, tmp_path, monkeypatch, name):
    run, result = JOBS[name]
    src = str(tmp_path / "src")
    users = [[review(f"{d}{u}{b}", u, b, d, d) for u in ("u1", "u2") for b in ("x", f"y{d}", "z")] for d in (1, 5, 9)]
    users[2] += [review("1u1x", "u1", "x", 1, 9), review("late", "u3", "x", 1, 9)]
    write_arrivals(spark, src, users)
    run(spark, src, str(tmp_path / "whole"))
    want = sorted(map(str, result(spark, str(tmp_path / "whole")).collect()))
    out = str(tmp_path / "stopped")
    with monkeypatch.context() as m, pytest.raises(StreamingQueryException):
        # The daily job writes several tables for each batch.
        m.setattr(S, "_write_batch", stop_at(6 if name == "daily pairs" else 2, S._write_batch))
        m.setattr(published, "_mark", stop_at(2, published._mark))
        run(spark, src, out)
    run(spark, src, out)
    assert want and sorted(map(str, result(spark, out).collect())) == want


def test_published_table_stays_whole_while_an_update_runs(spark, tmp_path, monkeypatch):
    path, schema = str(tmp_path / "t"), "id bigint"
    assert read_published(spark, path, schema).count() == 0

    def stop(*_):
        raise KeyboardInterrupt

    for n in (1, 2, 3):
        with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
            m.setattr(published, "_mark", stop)
            published.publish(spark.range(100), path)
        assert read_published(spark, path, schema).count() == n - 1
        opened = read_published(spark, path, schema)
        published.publish(spark.range(n), path)
        assert opened.count() == n - 1
        assert read_published(spark, path, schema).count() == n

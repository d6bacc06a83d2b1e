"""Streaming jobs give the batch result, also when stopped and restarted.

Each test lands made-up input files in a folder, runs the stream over the
first files, stops it, lands the rest and restarts it from the same
checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from smsguard.modeling.persist import load_pipeline, write_linear_model
from smsguard.modeling.scoring import score
from smsguard.operators.dedup import distinct_inbox
from smsguard.streaming import inbox as inbox_stream
from smsguard.streaming import unscored, uploads, verdicts

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def _land(spark, rows, schema, folder, name):
    """Add one file holding ``rows`` to the landing folder."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _model(spark, tmp_path):
    path = str(tmp_path / "model")
    weights = [((i * 37) % 101 - 50) / 1024 for i in range(3000)]
    write_linear_model(spark, path, weights, -1 / 2048)
    return load_pipeline(spark, path)


def _inbox_rows():
    # Made-up inbox traffic: msg 2 is re-delivered later, msg 3 twice within one file,
    # msg 5 arrives more than a day after it was sent.
    def r(i, sent_h, arr_h, body):
        return (i, f"+1555{i:04d}", T0 + dt.timedelta(hours=sent_h), T0 + dt.timedelta(hours=arr_h), body)
    first = [r(1, 0, 0.1, "Free PRIZE call now"), r(2, 1, 1.2, "see you at noon"),
             r(3, 2, 2.5, None), r(3, 2, 2.1, None)]
    second = [r(2, 1, 5.0, "see you at noon"), r(4, 6, 6.5, "WIN  cash "), r(5, 3, 30.0, "late one")]
    third = [r(6, 31, 31.5, "été über"), r(4, 6, 9.0, "WIN  cash ")]
    return [first, second, third]


def test_inbox_scoring_survives_restart(spark, tmp_path):
    model = _model(spark, tmp_path)
    land, table, ckpt = str(tmp_path / "land"), str(tmp_path / "scored"), str(tmp_path / "ckpt")
    files = _inbox_rows()
    _land(spark, files[0], inbox_stream.INBOX_SCHEMA, land, "f0")
    inbox_stream.score_inbox_stream(inbox_stream.inbox_stream(spark, land), model, table, ckpt).awaitTermination()
    for k in (1, 2):
        _land(spark, files[k], inbox_stream.INBOX_SCHEMA, land, f"f{k}")
    inbox_stream.score_inbox_stream(inbox_stream.inbox_stream(spark, land), model, table, ckpt).awaitTermination()
    got = sorted(spark.read.parquet(table).collect())
    everything = spark.createDataFrame([r for f in files for r in f], inbox_stream.INBOX_SCHEMA)
    want = sorted(score(model, distinct_inbox(everything), "body",
                        ["msg_id", "sender", "sent_at", "arrived_at"])
                  .select("msg_id", "sender", "sent_at", "arrived_at", "p1", "prediction").collect())
    assert got == want
    assert len(got) == 6


def test_hourly_spam_counts_survive_restart(spark, tmp_path):
    model = _model(spark, tmp_path)
    land = str(tmp_path / "land")
    counts, late, ckpt = str(tmp_path / "counts"), str(tmp_path / "late"), str(tmp_path / "ckpt")
    files = _inbox_rows()
    _land(spark, files[0], inbox_stream.INBOX_SCHEMA, land, "f0")
    inbox_stream.hourly_spam_stream(inbox_stream.inbox_stream(spark, land), model, counts, late, ckpt).awaitTermination()
    for k in (1, 2):
        _land(spark, files[k], inbox_stream.INBOX_SCHEMA, land, f"f{k}")
    inbox_stream.hourly_spam_stream(inbox_stream.inbox_stream(spark, land), model, counts, late, ckpt).awaitTermination()
    everything = spark.createDataFrame([r for f in files for r in f], inbox_stream.INBOX_SCHEMA)
    firsts = distinct_inbox(everything)
    on_time = firsts.where(F.col("arrived_at") <= F.col("sent_at") + F.expr("INTERVAL 24 HOURS"))
    scored = score(model, on_time, "body", ["sent_at"])
    want = sorted(scored.groupBy(F.date_trunc("hour", "sent_at").alias("hour"))
                  .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == 1).alias("n_spam"))
                  .collect())
    assert sorted(inbox_stream.hourly_counts(spark, counts).collect()) == want
    assert [r.msg_id for r in spark.read.parquet(late).collect()] == [5]


def test_verdict_counts_survive_restart(spark, tmp_path):
    labels = spark.createDataFrame([(1, 0.0), (2, 1.0), (3, 1.0), (4, 0.0)], "msg_id bigint, label double")
    def v(i, msg, scorer, hours, pred):
        return (i, msg, scorer, T0 + dt.timedelta(hours=hours), [0.5, 0.5], pred)
    # Made-up verdict log; message 9 has no label, verdict 7 has no prediction.
    files = [[v(1, 1, "a", 1, 0.0), v(2, 2, "a", 2, 1.0), v(3, 9, "a", 3, 1.0)],
             [v(4, 3, "b", 23.5, 0.0), v(5, 4, "b", 25, 1.0)],
             [v(6, 2, "b", 26, 1.0), v(7, 1, "a", 27, None)]]
    land, counts, ckpt = str(tmp_path / "land"), str(tmp_path / "counts"), str(tmp_path / "ckpt")
    _land(spark, files[0], verdicts.VERDICT_SCHEMA, land, "f0")
    verdicts.verdict_counts_stream(verdicts.verdict_stream(spark, land), labels, counts, ckpt).awaitTermination()
    for k in (1, 2):
        _land(spark, files[k], verdicts.VERDICT_SCHEMA, land, f"f{k}")
    verdicts.verdict_counts_stream(verdicts.verdict_stream(spark, land), labels, counts, ckpt).awaitTermination()
    got = {(r.scorer, str(r.day)): (r.tn, r.fp, r.fn, r.tp) for r in verdicts.daily_counts(spark, counts).collect()}
    assert got == {("a", "2026-03-01"): (1, 0, 0, 1), ("b", "2026-03-01"): (0, 0, 1, 0),
                   ("b", "2026-03-02"): (0, 1, 0, 1)}


def test_unscored_messages_are_reported_once_across_restarts(spark, tmp_path):
    # Made-up traffic; minutes after T0. Message 3 is judged too late, 4 exactly in time,
    # 5 only without a prediction, 6 before it was received, 7 comes in two days late and
    # was judged in time, 8 comes in as late and was never judged, 1 is delivered twice.
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    m = lambda i, minutes: (i, f"s{i}", at(minutes))
    v = lambda i, minutes, prediction=1.0: (i, at(minutes), prediction)
    steps = [([m(1, 0), m(2, 0), m(3, 5)], [v(2, 10), v(7, 30)]),
             ([m(4, 10), m(5, 10), m(1, 0)], [v(3, 66), v(4, 70), v(5, 71, None), v(6, 75)]),
             ([m(6, 80), m(9, 2000)], [v(None, 1000, None)]),
             ([m(7, 20), m(8, 20), m(1, 0)], [v(None, 2880, None), v(9, 2881)])]
    land, table, ckpt = tmp_path / "land", str(tmp_path / "unscored"), str(tmp_path / "ckpt")
    reported = []
    for messages, scored in steps:
        _land(spark, messages, unscored.MESSAGE_SCHEMA, str(land / "m"), "m")
        _land(spark, scored, unscored.VERDICT_SCHEMA, str(land / "v"), "v")
        for _ in range(2):
            unscored.report_unscored(
                unscored.rows_landing(spark, str(land / "m"), unscored.MESSAGE_SCHEMA),
                unscored.rows_landing(spark, str(land / "v"), unscored.VERDICT_SCHEMA),
                table, ckpt).awaitTermination()
        reported.append(sorted(r.msg_id for r in spark.read.schema(unscored.MESSAGE_SCHEMA).parquet(table).collect()))
    assert reported[-1] == [1, 3, 5, 8, 9]
    assert reported[0] == [] and reported[2] == [1, 3, 5]


def test_small_uploads_share_a_batch(spark, tmp_path):
    land, kept = str(tmp_path / "land"), str(tmp_path / "kept")
    for i in range(4):  # made-up uploads of one line
        _land(spark, [(i, f"u{i}.csv", 1, f"text {i},0")], uploads.LINE_SCHEMA, land, f"u{i}")
    uploads.ingest_stream(uploads.upload_stream(spark, land), kept, str(tmp_path / "quar"),
                          str(tmp_path / "ckpt")).awaitTermination()
    assert sorted(r.line_id for r in uploads.kept_rows(spark, kept).collect()) == [0, 1, 2, 3]
    assert [p.name for p in (tmp_path / "kept").iterdir()] == ["batch_id=0"]


def test_inbox_state_is_native_and_keeps_the_earliest(spark, tmp_path):
    # Made-up deliveries: each message three times in one file, the earliest in the middle.
    land = str(tmp_path / "land")
    rows = [(i, "s", T0, T0 + dt.timedelta(minutes=m), f"{m}") for m in (9, 1, 5) for i in range(50)]
    _land(spark, rows, inbox_stream.INBOX_SCHEMA, land, "f0")
    query = (inbox_stream.first_arrivals(inbox_stream.inbox_stream(spark, land)).writeStream.format("parquet")
             .option("path", str(tmp_path / "out")).option("checkpointLocation", str(tmp_path / "ckpt"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert [s.operatorName for s in query.lastProgress.stateOperators] == ["dedupe"]
    got = spark.read.parquet(str(tmp_path / "out")).collect()
    assert sorted((r.msg_id, r.body) for r in got) == [(i, "1") for i in range(50)]


def test_unscored_messages_share_states(spark, tmp_path):
    land = tmp_path / "land"  # made-up messages, never judged
    (spark.range(5000).selectExpr("id AS msg_id", "'s' AS sender", "TIMESTAMP '2026-03-01' AS received_at")
     .write.parquet(str(land / "m")))
    _land(spark, [(None, T0 + dt.timedelta(hours=2), None)], unscored.VERDICT_SCHEMA, str(land / "v"), "v")
    query = unscored.report_unscored(
        unscored.rows_landing(spark, str(land / "m"), unscored.MESSAGE_SCHEMA, 100),
        unscored.rows_landing(spark, str(land / "v"), unscored.VERDICT_SCHEMA),
        str(tmp_path / "out"), str(tmp_path / "ckpt"))
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal <= unscored.GROUPS
    assert spark.read.parquet(str(tmp_path / "out")).distinct().count() == 5000

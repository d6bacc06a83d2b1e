"""Generic operators on small tables built here, with odd rows."""

from __future__ import annotations


from smsguard.modeling.persist import load_pipeline, write_linear_model
from smsguard.modeling.scoring import parity, score
from smsguard.operators.dedup import distinct_inbox, label_quarantine
from smsguard.operators.evaluation import (confusion_cells, confusion_counts_by, evaluation_rows,
                                          rates_by_class)
from smsguard.operators.running import running_totals
from smsguard.operators.split import keyed_split
from smsguard.sources.inline import inline_messages


def test_confusion_operators(spark):
    pairs = spark.createDataFrame(
        [("a", 0.0, 0.0), ("a", 1.0, 0.0), ("a", 1.0, 1.0), ("b", 0.0, 0.0)],
        "g string, prediction double, label double")
    counts = confusion_counts_by(pairs, "g")
    cells = {(r.g, r.label, r.prediction): r.n for r in confusion_cells(counts, "g").collect()}
    assert cells[("a", 0.0, 1.0)] == 1 and cells[("b", 1.0, 1.0)] == 0 and len(cells) == 8
    per_class = {(r.g, r.label): (r.precision, r.recall) for r in rates_by_class(counts, "g").collect()}
    assert per_class[("a", 1.0)] == (0.5, 1.0)
    assert per_class[("b", 1.0)] == (None, None)
    row = {r.g: r for r in evaluation_rows(counts, "g").collect()}["b"]
    assert (row.area_under_roc, row.area_under_pr) == (0.0, 0.0)


def test_running_totals_with_ties_and_a_hot_group(spark):
    # One group holds most rows; many ties in the ordering column.
    rows = [("hot", float(i % 37), 1) for i in range(3000)] + [("cold", 1.0, 2), ("cold", 0.5, 3)]
    df = spark.createDataFrame(rows, "g string, x double, v long")
    got = {(r.g, r.x): r.v_cum for r in running_totals(df, ["g"], "x", ["v"], descending=True).collect()}
    for (g, x), total in got.items():
        assert total == sum(v for gg, xx, v in rows if gg == g and xx >= x)
    asc = {(r.g, r.x): r.v_cum for r in running_totals(df, ["g"], "x", ["v"], blocks=3).collect()}
    for (g, x), total in asc.items():
        assert total == sum(v for gg, xx, v in rows if gg == g and xx <= x)


def test_keyed_split_is_a_function_of_the_key(spark):
    df = spark.range(1000).withColumnRenamed("id", "msg_id")
    a = {r.msg_id: r.split for r in keyed_split(df).collect()}
    b = {r.msg_id: r.split for r in keyed_split(df.repartition(7)).collect()}
    assert a == b
    assert 0.7 < sum(1 for s in a.values() if s == "train") / 1000 < 0.9


def test_inbox_and_label_dedup(spark):
    import datetime as dt
    t = dt.datetime(2026, 3, 1)
    # Made-up deliveries: message 1 arrives twice, the later copy first in the table.
    inbox = spark.createDataFrame(
        [(1, "s", t, t + dt.timedelta(hours=2), "hi"), (1, "s", t, t + dt.timedelta(hours=1), "hi"),
         (2, "s", t, t, None)], "msg_id long, sender string, sent_at timestamp, arrived_at timestamp, body string")
    got = {r.msg_id: r.arrived_at for r in distinct_inbox(inbox).collect()}
    assert got == {1: t + dt.timedelta(hours=1), 2: t}
    messages = spark.createDataFrame(
        [(1, None, 0), (2, "x", None), (3, "x", 2), (4, "", 1), (4, "", 1)],
        "msg_id long, body string, label int")
    assert {r.msg_id: r.reason for r in label_quarantine(messages).collect()} == {
        1: "null_body", 2: "null_label", 3: "bad_label"}


def test_parity_of_identical_and_different_models(spark, tmp_path):
    weights = [((i * 37) % 101 - 50) / 1024 for i in range(3000)]
    write_linear_model(spark, str(tmp_path / "a"), weights, -1 / 2048)
    write_linear_model(spark, str(tmp_path / "b"), weights, -1 / 2048, spark_version="2.4.3")
    a, b = load_pipeline(spark, str(tmp_path / "a")), load_pipeline(spark, str(tmp_path / "b"))
    # Made-up demo texts, one listed twice and one missing.
    texts = inline_messages(spark, ["Free  PRIZE! free", "you a to", None, "Free  PRIZE! free"])
    same = parity(a, a, texts, "message").first()
    assert (same.n, same.n_disagree, same.max_prob_diff) == (4, 0, 0.0)
    other = parity(a, b, texts, "message").first()
    assert other.n == 4 and other.max_prob_diff > 0
    scored = score(a, texts, "message", ["pos"]).collect()
    assert scored[0].p1 == scored[3].p1
    assert all(abs(r.p0 + r.p1 - 1) < 1e-12 for r in scored)

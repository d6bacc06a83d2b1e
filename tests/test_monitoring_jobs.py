"""Intervals, rolling areas and change points against plain versions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from smsguard.plans import monitoring_jobs as mo
from smsguard.plans.verdict_reports import evaluation_report, scorer_agreement
from tests.conftest import assert_matches_sql, data_dir


def test_intervals_equal_a_plain_bootstrap(spark, sf001):
    rows = {(r.scorer, r.metric): r for r in mo.metric_confidence_intervals(spark, sf001).collect()}
    reports = evaluation_report(spark, sf001).collect()
    assert len(rows) == 6 * len(reports)
    rng = np.random.default_rng(5)
    for report in reports:
        cells = np.repeat(np.arange(4), [report.tn, report.fp, report.fn, report.tp])
        drawn = np.array([np.bincount(rng.choice(cells, len(cells)), minlength=4) for _ in range(1500)])
        for metric, values in (("recall_1", drawn[:, 3] / (drawn[:, 2] + drawn[:, 3])),
                               ("precision_1", drawn[:, 3] / (drawn[:, 1] + drawn[:, 3]))):
            r = rows[report.scorer, metric]
            assert r.value == report[metric] and r.low <= r.value <= r.high
            assert 0.01 < (values <= r.low).mean() and (values < r.low).mean() < 0.04
            assert 0.01 < (values >= r.high).mean() and (values > r.high).mean() < 0.04


def test_a_metric_without_value_has_no_interval(spark):
    counts = spark.createDataFrame([("a", 5, 0, 0, 0)], "scorer string, tn long, fp long, fn long, tp long")
    drawn = mo.resampled_counts(counts, 50).collect()
    assert len(drawn) == 50 and {tuple(r) for r in drawn} == {("a", 5, 0, 0, 0)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rolling_areas_match_sql(spark, scale):
    assert_matches_sql(mo.rolling_score_areas(spark, data_dir(scale)), data_dir(scale), mo.ROLLING_SCORE_AREAS_SQL)


def test_summaries_from_several_runs_add_up(spark, sf001, tmp_path):
    verdicts, messages = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("verdicts", "messages"))
    for k in (2, 0, 1):  # later verdicts first
        mo.add_score_summaries(verdicts.where(F.col("verdict_id") % 3 == k), messages, str(tmp_path / "parts"))
    mo.add_score_summaries(verdicts, messages, str(tmp_path / "whole"))
    for days in (1, 28):
        parts, whole = (sorted(map(tuple, mo.rolling_areas(spark.read.parquet(str(tmp_path / t)), days).collect()))
                        for t in ("parts", "whole"))
        assert [r[:4] for r in parts] == [r[:4] for r in whole]
        assert np.allclose([r[4:] for r in parts], [r[4:] for r in whole], rtol=1e-9)


def test_change_points_are_found_and_steady_agreement_has_none():
    rng = np.random.default_rng(2)
    n = np.full(90, 200)
    steady = rng.binomial(n, 0.05)
    assert mo.constant_periods(n, steady) == [(0, 89)]
    changed = np.r_[steady[:40], rng.binomial(n[:50], 0.2)]
    assert mo.constant_periods(n, changed) == [(0, 39), (40, 89)]
    assert mo.constant_periods(n[:1], n[:1]) == [(0, 0)]
    assert mo.constant_periods(n, n) == mo.constant_periods(n, 0 * n) == [(0, 89)]


def test_periods_cover_all_common_messages(spark, sf001):
    rows = mo.scorer_agreement_periods(spark, sf001).collect()
    total = {}
    for r in rows:
        n, k = total.get((r.scorer_a, r.scorer_b), (0, 0))
        total[r.scorer_a, r.scorer_b] = n + r.n_common, k + r.n_disagree
    assert total == {(r.scorer_a, r.scorer_b): (r.n_common, r.n_disagree) for r in scorer_agreement(spark, sf001).collect()}
    # A made-up log: the later verdict decides the day, the first one of a scorer counts.
    at = lambda day, hour: dt.datetime(2026, 3, day, hour)
    log = [(1, 7, "a", at(1, 23), 1.0), (2, 7, "b", at(2, 1), 0.0), (3, 7, "b", at(5, 1), 1.0), (4, 8, "b", at(1, 1), None)]
    days = mo.daily_disagreement(spark.createDataFrame(
        log, "verdict_id long, msg_id long, scorer string, scored_at timestamp, prediction double"))
    assert [tuple(r) for r in days.collect()] == [("a", "b", dt.date(2026, 3, 2), 1, 1)]

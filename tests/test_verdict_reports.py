"""Scorer reports from the verdict log, checked against their reference SQL."""

import pyarrow.parquet as pq
import pytest

from smsguard.plans import verdict_reports as vr
from tests.conftest import assert_matches_sql

CASES = [
    (vr.confusion_matrix, vr.CONFUSION_MATRIX_SQL),
    (vr.evaluation_report, vr.EVALUATION_REPORT_SQL),
    (vr.precision_by_label, vr.PRECISION_BY_LABEL_SQL),
    (vr.recall_by_label, vr.RECALL_BY_LABEL_SQL),
    (vr.area_under_pr, vr.AREA_UNDER_PR_SQL),
    (vr.area_under_roc, vr.AREA_UNDER_ROC_SQL),
    (vr.daily_scorer_metrics, vr.DAILY_SCORER_METRICS_SQL),
    (vr.sender_error_rates, vr.SENDER_ERROR_RATES_SQL),
    (vr.scorer_agreement, vr.SCORER_AGREEMENT_SQL),
    (vr.calibration_by_decile, vr.CALIBRATION_BY_DECILE_SQL),
    (vr.threshold_sweep, vr.THRESHOLD_SWEEP_SQL),
    (vr.roc_curve, vr.ROC_CURVE_SQL),
    (vr.pr_curve, vr.PR_CURVE_SQL),
    (vr.score_roc_area, vr.SCORE_ROC_AREA_SQL),
    (vr.score_pr_area, vr.SCORE_PR_AREA_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


@pytest.mark.parametrize("report", [vr.roc_curve, vr.pr_curve, vr.score_roc_area, vr.score_pr_area])
def test_curves_of_an_empty_log_have_no_rows(spark, sf0001, tmp_path, report):
    for name in ("verdicts", "messages"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        (table.where("false") if name == "verdicts" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    assert report(spark, str(tmp_path)).count() == 0


def test_quantiles_lie_near_their_rank(spark, sf001):
    values = {}
    for r in pq.read_table(f"{sf001}/verdicts.parquet").to_pylist():
        if r["probability"] is not None:
            values.setdefault(r["scorer"], []).append(r["probability"][1])
    got = vr.score_quantiles(spark, sf001).collect()
    assert len(got) == 9 * len(values)
    for r in got:
        of = values[r.scorer]
        below, upto = (sum(map(test, of)) for test in (lambda s: s < r.value, lambda s: s <= r.value))
        assert r.value in of
        assert below - 0.01 * len(of) <= r.q * len(of) <= upto + 0.01 * len(of)

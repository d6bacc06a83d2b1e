"""Label-noise, campaign and delivery audits."""

from __future__ import annotations

import collections
import datetime as dt

import pyarrow.parquet as pq
import pytest

from smsguard.plans import audit_jobs as aj
from tests.conftest import assert_matches_sql, data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


@pytest.mark.parametrize("job,sql", [(aj.conflicting_labels, aj.CONFLICTING_LABELS_SQL),
                                     (aj.campaign_texts, aj.CAMPAIGN_TEXTS_SQL)])
def test_matches_sql(spark, root, job, sql):
    assert_matches_sql(job(spark, root), root, sql)


def test_delivery_delays(spark, root):
    rows = pq.read_table(f"{root}/inbox.parquet").to_pylist()
    per = collections.defaultdict(list)
    for r in rows:
        per[r["msg_id"]].append(r)
    days = collections.defaultdict(list)
    for msg, rs in per.items():
        sent = min(r["sent_at"] for r in rs)
        arrived = min(r["arrived_at"] for r in rs)
        days[sent.astimezone(dt.timezone.utc).date()].append(((arrived - sent).total_seconds(), len(rs)))
    got = {r.day: r for r in aj.inbox_delivery_delays(spark, root).collect()}
    assert set(got) == set(days)
    for day, items in days.items():
        r = got[day]
        delays = sorted(d for d, _ in items)
        n = len(delays)
        assert r.n_messages == n
        assert r.n_redelivered == sum(1 for _, k in items if k > 1)
        assert r.n_late == sum(1 for d in delays if d > 86400)
        for q, v in ((0.5, r.delay_p50_s), (0.9, r.delay_p90_s), (0.99, r.delay_p99_s)):
            rank = sum(1 for d in delays if d <= v)
            assert abs(rank - q * n) <= max(1, 0.01 * n) + 1


@pytest.mark.parametrize("job,sql", [(aj.scorer_score_drift, aj.SCORER_SCORE_DRIFT_SQL),
                                     (aj.sender_spam_share, aj.SENDER_SPAM_SHARE_SQL)])
def test_monitoring_matches_sql(spark, root, job, sql):
    assert_matches_sql(job(spark, root), root, sql)


def test_drift_is_zero_in_the_first_week(spark, root):
    rows = aj.scorer_score_drift(spark, root).collect()
    first = {}
    for r in rows:
        if r.scorer not in first or r.week < first[r.scorer].week:
            first[r.scorer] = r
    assert all(abs(r.psi) < 1e-12 for r in first.values())
    assert all(r.psi >= -1e-12 for r in rows)
    assert all(r.week.weekday() == 0 for r in rows)


def test_distinct_senders_are_close_to_the_exact_count(spark, root):
    days = collections.defaultdict(set)
    for r in pq.read_table(f"{root}/inbox.parquet").to_pylist():
        senders = days[r["sent_at"].astimezone(dt.timezone.utc).date()]
        if r["sender"] is not None:
            senders.add(r["sender"])
    got = {r.day: r.senders for r in aj.approx_distinct_senders_by_day(spark, root).collect()}
    assert set(got) == set(days)
    assert all(abs(got[day] - len(senders)) <= 0.05 * len(senders) for day, senders in days.items())

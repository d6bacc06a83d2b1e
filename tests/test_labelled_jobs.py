"""The clean labelled table, its quarantine and the splits."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest

from smsguard.plans import labelled_jobs as lj
from smsguard.plans import model_jobs as mj
from tests.conftest import assert_matches_sql, data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


@pytest.mark.parametrize("job,sql", [
    (lj.clean_labelled_messages, lj.CLEAN_LABELLED_MESSAGES_SQL),
    (lj.label_quarantine, lj.LABEL_QUARANTINE_SQL),
    (mj.label_cast, lj.LABEL_CAST_SQL),
    (lj.keyed_split_job, lj.KEYED_SPLIT_SQL),
    (lj.split_class_balance, lj.SPLIT_CLASS_BALANCE_SQL),
    (lj.duplicate_text_leakage, lj.DUPLICATE_TEXT_LEAKAGE_SQL),
])
def test_matches_sql(spark, root, job, sql):
    assert_matches_sql(job(spark, root), root, sql)


def test_clean_and_quarantine_cover_every_message(spark, root):
    ids = {r["msg_id"] for r in pq.read_table(f"{root}/messages.parquet").to_pylist()}
    clean = [r.msg_id for r in lj.clean_labelled_messages(spark, root).collect()]
    bad = [r.msg_id for r in lj.label_quarantine(spark, root).collect()]
    assert len(clean) + len(bad) == len(ids)
    assert set(clean) | set(bad) == ids


def test_random_split_laws(spark, root):
    rows = lj.train_test_split(spark, root).collect()
    ids = [r.msg_id for r in rows]
    assert len(ids) == len(set(ids))
    n = len(rows)
    test = [r for r in rows if r.split == "test"]
    train = [r for r in rows if r.split == "train"]
    assert abs(len(test) / n - 0.2) <= 3 / math.sqrt(n)
    share = sum(r.label for r in rows) / n
    for side in (train, test):
        assert abs(sum(r.label for r in side) / len(side) - share) <= 4 / math.sqrt(len(side))

"""A session on a standalone cluster makes room for the programs it starts."""

from __future__ import annotations

from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from smsguard.modeling.programs import _room_for


def _session():
    context = Mock()
    context.getExecutorIds.return_value = Mock(size=lambda: 3)
    return SimpleNamespace(sparkContext=SimpleNamespace(_jsc=SimpleNamespace(sc=lambda: context))), context


def test_executors_are_handed_over_and_asked_back():
    spark, context = _session()
    with pytest.raises(RuntimeError), _room_for(spark, {"spark.master": "spark://host:7077"}):
        context.killExecutors.assert_called_once_with(context.getExecutorIds.return_value)
        context.requestExecutors.assert_not_called()
        raise RuntimeError("the program failed")
    context.requestExecutors.assert_called_once_with(3)


@pytest.mark.parametrize("settings", [
    {"spark.master": "local[8]"}, {"spark.master": "yarn"},
    {"spark.master": "spark://host:7077", "spark.dynamicAllocation.enabled": "true"}])
def test_executors_stay_where_a_program_gets_its_own(settings):
    spark, context = _session()
    with _room_for(spark, settings):
        pass
    context.killExecutors.assert_not_called()
    context.requestExecutors.assert_not_called()

"""Test that retraining on a new delivery does not repeat expensive steps."""

from unittest.mock import Mock

from starcast.functions import json_values
from starcast.models.trees import TreeSettings
from starcast.plans.prediction import queries


def test_delivery_is_parsed_once(spark, awkward_dir, monkeypatch):
    parse_spy = Mock(wraps=json_values.parse_object)
    monkeypatch.setattr(json_values, "parse_object", parse_spy)
    monkeypatch.setattr(queries, "SHORT_TREES", TreeSettings(tree_count=1, max_depth=1))
    current, candidate = queries.retrain_and_promote_model(spark, awkward_dir).collect()
    assert current.mu != candidate.mu
    assert parse_spy.call_count == 1

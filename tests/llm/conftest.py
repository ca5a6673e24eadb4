"""Fixtures for the corpus tests."""

import pytest

from postlens.operators.joins import lookup_join


@pytest.fixture
def without_broadcasts(configure, monkeypatch):
    """Force every lookup to use a salted join, as if the table were too large to broadcast."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(lookup_join, "__defaults__", ("inner", -1, 50))

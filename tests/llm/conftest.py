"""Fixture that exercises the large-corpus code paths with small inputs."""

import pytest


@pytest.fixture
def as_if_large(many_tasks, settings, monkeypatch):
    """Return the session with size-based broadcasts disabled and salting for keys with more than three rows."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("kerbline.operators.salting.BROADCAST_ROWS", -1)
    monkeypatch.setattr("kerbline.operators.salting.ROWS_PER_SALT", 3)
    return many_tasks

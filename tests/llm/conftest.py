"""Spark session fixtures for the corpus tests."""

import pytest


@pytest.fixture
def large_table_session(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session

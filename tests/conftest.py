"""Shared fixtures: one local Spark session and scratch folders."""

from __future__ import annotations

import tempfile

import pytest

from marquee.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", checkpoint_dir=scratch, shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path_factory):
    """A fresh folder for tables a test writes."""
    return str(tmp_path_factory.mktemp("tables"))

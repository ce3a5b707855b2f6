"""The Spark session of the other tests."""

from __future__ import annotations

import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))


@pytest.fixture(scope="session")
def spark():
    from skillscope.session import build_session

    session = build_session(master="local[4]", shuffle_partitions=4, app_name="skillscope-tests")
    session.sparkContext.setLogLevel("ERROR")
    return session

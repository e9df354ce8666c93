"""Shared fixtures: one local Spark session and the test tables folder."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from revrec.session import build_session

    scratch = tempfile.mkdtemp(prefix="revrec-tests-")
    session = build_session("local[*]", shuffle_partitions=8,
                            checkpoint_dir=os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return str(data_root / "odd")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="revrec-case-")

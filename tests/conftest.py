"""Shared fixtures: one local Spark session and the table folders.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets is named by the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parents[1]


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir: Path) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Python workers import the package, and stub scorers defined in tests, from the checkout.
    os.environ["PYTHONPATH"] = os.pathsep.join(
        [str(REPO), str(REPO / "tests"),
         *[p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]]
    )
    if str(REPO) not in sys.path:
        sys.path.insert(0, str(REPO))
    from ledgerline.session import build_session

    session = build_session(
        app_name="ledgerline-tests",
        master="local[*]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)

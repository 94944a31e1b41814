"""Shared fixtures: one local Spark session and the table folders."""

from __future__ import annotations

import os

import pytest
from support import data_root, make_spark


@pytest.fixture(scope="session")
def spark():
    yield make_spark()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")

"""Fixture for the smallest input dataset, used in comparisons with brute-force implementations."""

from __future__ import annotations

import pytest

from tests.conftest import tables_folder


@pytest.fixture(scope="session")
def small_tables() -> str:
    return tables_folder("sf0.001")

"""Fixtures for the corpus tests: the data directory and join strategies."""

import pytest

from tests.support import get_data_dir


@pytest.fixture(scope="session")
def corpus():
    return get_data_dir("sf0.01")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    """Run a test with broadcast joins, then with the shuffle joins used for large tables."""
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcast")

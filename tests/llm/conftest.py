import os

import pytest


@pytest.fixture(scope="session")
def large_tables(sample_tables) -> str:
    return os.path.join(sample_tables, "sf0.1")

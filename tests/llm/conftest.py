"""The larger table folder, for accuracies that need enough labelled documents."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def sf_large() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")

"""Shared model fixtures."""

import pytest

from patchloom.llm.licence_model import fit_licence_model


@pytest.fixture(scope="session")
def licence_model(spark):
    return fit_licence_model(spark)

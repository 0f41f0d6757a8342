"""Fixtures for the corpus tests."""

import pytest

from pricetide.operators import skew
from tests.support import read_dataset_rows


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch, configure):
    """Run a test twice: with the default settings and with broadcast joins disabled."""
    if request.param == "shuffled":
        monkeypatch.setattr(skew, "BROADCAST_ROWS", -1)
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="session")
def corpus(shop_dir):
    """Return the rows of the sample corpus."""
    return read_dataset_rows(shop_dir, "documents")

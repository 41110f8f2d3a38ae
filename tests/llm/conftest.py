"""Fixtures that force small corpora through the code paths used for large ones."""

import pytest
from pyspark.sql import SparkSession

from shoplake.llm import documents


@pytest.fixture
def cluster_like(
    cluster_like: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> SparkSession:
    monkeypatch.setattr(documents, "MAX_BROADCAST_ENTRIES", 0)
    return cluster_like

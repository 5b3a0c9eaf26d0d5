"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest

from firmvalue.llm import lookup


@pytest.fixture
def at_scale(at_scale, monkeypatch):
    """Simulate large-input query plans, including salting of hot keys."""
    monkeypatch.setattr(lookup, "MIN_SLICE_ROWS", 1)

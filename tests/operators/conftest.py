"""Shared fixtures for the operator tests."""

import pytest

from feedloom.operators.dictionary import INLINE_LIMIT


@pytest.fixture(params=[INLINE_LIMIT, 0], ids=["inlined", "joined"])
def inline_limit(request):
    """Run each test twice: with the dictionary inlined in the query, and with the join used for large dictionaries."""
    return request.param

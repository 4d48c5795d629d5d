import pytest


@pytest.fixture
def many_salts(monkeypatch):
    """Lower the hot-key threshold so that small inputs exercise salted joins."""
    monkeypatch.setattr("wheelsdown.llm.skew.ROWS_PER_SALT", 1)

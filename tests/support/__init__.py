"""Shared test helpers. All data they generate is synthetic."""

import pytest

pytest.register_assert_rewrite("tests.support.comparison")

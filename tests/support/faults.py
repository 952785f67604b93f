"""Fault injection that simulates a node failure during a specific table write."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from courtbook.runtime import files


@contextmanager
def stopping_at(table: str, published: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before ``table`` commits, or just after if ``published``."""
    original_touch = files.touch

    def failing_touch(spark, path):
        is_target_table = f"/{table}/" in path
        if published or not is_target_table:
            original_touch(spark, path)
        if is_target_table:
            raise OSError("stopped on purpose")

    with patch.object(files, "touch", failing_touch), pytest.raises(
        Exception, match="on purpose"
    ):
        yield

"""Fixtures for building corpus folders from test data."""

from collections.abc import Callable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame


@pytest.fixture
def corpus(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes the given DataFrames to a new corpus folder."""

    def write_corpus(**tables: DataFrame) -> str:
        folder = tmp_path_factory.mktemp("corpus")
        for name, df in tables.items():
            pq.write_table(df.toArrow(), folder / f"{name}.parquet")
        return str(folder)

    return write_corpus

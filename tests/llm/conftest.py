from collections.abc import Iterator

import pytest

from tests.support import configured


@pytest.fixture(autouse=True, scope="module")
def small_batches(spark) -> Iterator[None]:
    """Lower the Arrow batch size so that tasks receive multiple batches even for small tables."""
    with configured(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
            "spark.sql.shuffle.partitions": "4",
        },
    ):
        yield

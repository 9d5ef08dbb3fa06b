import pyarrow.parquet as pq
import pytest

from tests.conftest import settings


@pytest.fixture(scope="session")
def sample_rows(sample_data) -> list[tuple[int, str]]:
    table = pq.read_table(f"{sample_data}/documents.parquet").sort_by("doc_id")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture
def unmerged_partitions(spark):
    """Disable adaptive coalescing of shuffle partitions to simulate a large corpus."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield

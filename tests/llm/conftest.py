import pytest


@pytest.fixture
def many_tasks(setting):
    """Spread small inputs over many tasks and Arrow batches to simulate a large dataset."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "50")

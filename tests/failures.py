"""Fault injection for failing a job at a specific table write."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from airtraffic.sources.tables import Table

SIMULATED_FAILURE_MESSAGE = "made-up power cut"


@contextmanager
def cut_off_at(table: str, method: str, after_writing: bool = False) -> Iterator[None]:
    """Inject a failure just before or after `method` writes to `table`, and assert that the block raises it."""
    original_write = getattr(Table, method)

    def write_or_fail(self: Table, *args, **kwargs):
        if self.spec.name != table:
            return original_write(self, *args, **kwargs)
        if after_writing:
            original_write(self, *args, **kwargs)
        raise OSError(SIMULATED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=SIMULATED_FAILURE_MESSAGE
    ):
        patch.setattr(Table, method, write_or_fail)
        yield

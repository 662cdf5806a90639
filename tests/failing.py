"""Fault injection helpers that simulate a crash partway through a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest

from skyledger.sources.tables import Table


@contextmanager
def crash_on(method_name: str, path_suffix: str, after: bool = False) -> Iterator[None]:
    """Inject a crash into a ``Table`` method and assert that the block fails with it.

    Only tables whose path ends with ``path_suffix`` are affected. The crash occurs just before the method runs,
    or just after if ``after`` is true.
    """
    original = getattr(Table, method_name)

    def inject_crash(self: Table, *args, **kwargs):
        if not self.path.endswith(path_suffix):
            return original(self, *args, **kwargs)
        if after:
            original(self, *args, **kwargs)
        raise RuntimeError("simulated crash")

    with mock.patch.object(Table, method_name, inject_crash), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield


def list_data_files(directory: str | Path) -> set[str]:
    """Return the part file paths under a directory. File names are unique, so any rewrite changes the result."""
    return {
        str(path) for path in Path(str(directory).removeprefix("file:")).rglob("part-*")
    }

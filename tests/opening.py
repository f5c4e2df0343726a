"""Test helper for tracking which table files a job scans."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock
from urllib.parse import unquote, urlparse

from quoteflow.sources.table import Table


@contextmanager
def opened_files() -> Iterator[set[Path]]:
    """Collect the input files listed for every table read inside the context."""
    original, files = Table._stored, set()

    def record_input_files(*args, **kwargs):
        df = original(*args, **kwargs)
        files.update(Path(unquote(urlparse(uri).path)) for uri in df.inputFiles())
        return df

    with mock.patch.object(Table, "_stored", record_input_files):
        yield files

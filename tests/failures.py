"""Fault injection helpers for failing a job at a chosen point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock


class Stopped(Exception):
    """Simulates a node failure or a killed job."""


@contextmanager
def stopping(
    owner: object, name: str, after: bool = False, on: object = mock.ANY
) -> Iterator[None]:
    """Patch a function to raise :class:`Stopped`. If ``after`` is set, call the original first.

    Calls whose first argument does not equal ``on`` run normally.
    """
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if on != args[0]:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped(name)

    with mock.patch.object(owner, name, inject_failure):
        yield

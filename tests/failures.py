"""Fault injection for failing a job at a chosen call."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

import pytest


@contextmanager
def failing_call(
    monkeypatch: pytest.MonkeyPatch, owner: object, name: str, number: int = 1
) -> Iterator[None]:
    """Patch a function to raise ``ConnectionError`` on call ``number``, and assert that the block raises it."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == number:
            raise ConnectionError
        return original(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(owner, name, fail_on_nth_call)
        yield

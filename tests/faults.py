"""Fault injection for simulating an application crash at a chosen step."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest


class InjectedFailure(Exception):
    """Raised to simulate a crash."""


@contextmanager
def stop_at(
    owner: object, name: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator:
    """Make ``owner.name`` raise if its arguments satisfy ``when``, and assert the block fails."""
    original = getattr(owner, name)

    def maybe_fail(*args, **kwargs):
        if when(*args):
            raise InjectedFailure("staged stop")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="staged stop"
    ):
        patch.setattr(owner, name, maybe_fail)
        yield

"""Fault injection helpers for testing how an interrupted job resumes."""

from contextlib import contextmanager
from itertools import count
from unittest import mock


class SimulatedInterruption(Exception):
    """Raised to deliberately interrupt a job under test."""


@contextmanager
def stop_after(owner, name: str, calls: int = 1):
    """Patch a function to interrupt the job after `calls` completed calls, or on entry if 0."""
    original = getattr(owner, name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        call_number = next(call_counter)
        result = original(*args, **kwargs) if call_number <= calls else None
        if call_number >= calls:
            raise SimulatedInterruption
        return result

    with mock.patch.object(owner, name, wrapper):
        yield

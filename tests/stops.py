"""Helpers for simulating a mid-job crash and checking which files a retry left unchanged."""

from itertools import count
from pathlib import Path
from unittest.mock import patch


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def crash_after_calls(target, name, after=0):
    """Return a context manager that patches `target.name` to raise `SimulatedCrash` after `after` calls."""
    original = getattr(target, name)
    call_counter = count()

    def call_or_crash(*args, **kwargs):
        if next(call_counter) >= after:
            raise SimulatedCrash("stopped on purpose")
        return original(*args, **kwargs)

    return patch.object(target, name, call_or_crash)


def list_data_files(directory):
    """Return the Spark part files under a directory, recursively. Every write generates new file names."""
    return set(Path(directory).rglob("part-*"))

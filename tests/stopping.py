"""Fault injection helpers for interrupting a job at a specific step."""

from __future__ import annotations


class Stop(Exception):
    """Raised to simulate a job failure."""


def inject_failure_once(
    monkeypatch, target, name: str, call: int = 1, after: bool = False
) -> None:
    """Patch a function or method to raise ``Stop`` on call number ``call``, before or ``after`` the original runs."""
    original, calls = getattr(target, name), []

    def wrapper(*args, **kwargs):
        calls.append(name)
        if len(calls) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stop

    monkeypatch.setattr(target, name, wrapper)

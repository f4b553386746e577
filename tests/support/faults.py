"""Fault injection to simulate a node failure at a chosen step of a job."""

from collections.abc import Callable


class InjectedFailure(RuntimeError):
    """A simulated failure raised by ``fail_once``."""


def fail_once(monkeypatch, target, name: str, when: Callable[..., bool]) -> None:
    """Patch a function or method so the first call matching ``when`` raises without running the original."""
    original, failed = getattr(target, name), []

    def failing_wrapper(*args, **kwargs):
        if not failed and when(*args, **kwargs):
            failed.append(True)
            raise InjectedFailure("stopped for the test")
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, failing_wrapper)

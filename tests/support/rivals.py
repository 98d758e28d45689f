"""Simulate concurrent jobs with a deterministic interleaving."""


def inject_concurrent_job(monkeypatch, target, name, concurrent_job):
    """Patch a function so that `concurrent_job` runs to completion just before its first call."""
    original = getattr(target, name)

    def wrapper(*args):
        monkeypatch.setattr(target, name, original)
        concurrent_job()
        return original(*args)

    monkeypatch.setattr(target, name, wrapper)

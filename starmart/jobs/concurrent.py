"""Run independent Spark jobs of one stage at the same time.

Spark accepts jobs from several threads of one application; small, independent
writes (seven staged datasets, three code-list dimensions) then share the
executors instead of leaving most of them idle one job at a time.  A wave
finishes all its jobs and then raises the first failure, so a later wave
never starts after a failed one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

# Most jobs of one wave submitted at once.
MAX_CONCURRENT_JOBS = 8


def run_wave(jobs: Sequence[Callable[[], object]], max_jobs: int = MAX_CONCURRENT_JOBS) -> list[object]:
    """Run the callables concurrently; return their results in order, or raise the first failure."""
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=min(max_jobs, len(jobs))) as pool:
        futures = [pool.submit(job) for job in jobs]
        errors = [f.exception() for f in futures]
    for err in errors:
        if err is not None:
            raise err
    return [f.result() for f in futures]

"""Run parametrized test cases concurrently, since small Spark jobs spend most of their time waiting."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

THREADS = 6


@contextmanager
def started_cases(
    request: pytest.FixtureRequest, work: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``work(name)`` to a thread pool for each selected test using the requesting fixture."""
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    case_names = dict.fromkeys(item.callspec.params["name"] for item in test_items)
    pool = ThreadPoolExecutor(THREADS)
    try:
        yield {name: pool.submit(work, name) for name in case_names}
    finally:
        pool.shutdown(cancel_futures=True)

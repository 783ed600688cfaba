"""Run parametrised test cases concurrently, since Spark's own overhead dominates on small inputs."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_for_selected_tests(
    request: pytest.FixtureRequest, run_case: Callable[[str], object]
) -> dict[str, Future]:
    """Call ``run_case`` with the ``name`` parameter of every selected test that uses the requesting fixture.

    Return the completed futures keyed by name, so each test gets its own result or exception.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_case, name) for name in reversed(names)}

"""Run parametrized test cases concurrently. Small Spark jobs spend most of their time waiting, so this saves minutes."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_selected_cases(
    request: pytest.FixtureRequest, run_case: Callable[[str], object]
) -> dict[str, Future]:
    """Call ``run_case(name)`` for each selected test using the requesting fixture; return completed futures by name."""
    dependent_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    names = sorted(
        {item.callspec.params["name"] for item in dependent_tests}, reverse=True
    )
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_case, name) for name in names}

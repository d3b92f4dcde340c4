import threading

import pytest

from tillhouse.jobs.concurrency import run_in_parallel


def test_runs_concurrently_and_preserves_result_order(spark):
    barrier = threading.Barrier(3, timeout=30)

    def square(number: int) -> int:
        barrier.wait()
        return number**2

    assert list(run_in_parallel(spark, square, [3, 1, 2])) == [9, 1, 4]


def test_yields_earlier_results_before_raising(spark):
    results = run_in_parallel(spark, lambda number: 6 // number, [2, 0, 3])

    assert next(results) == 3
    with pytest.raises(ZeroDivisionError):
        next(results)

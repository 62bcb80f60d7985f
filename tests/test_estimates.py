"""Tests that approximate aggregations stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from rollbook.plans.capacity.reach import approx_distinct_students
from rollbook.plans.traffic.monitoring import (
    approx_heavy_hitters,
    approx_request_delays,
)
from tests.comparison import fetch_sql_rows


@pytest.fixture(params=["large", "messy"])
def folder(request, data_dir, messy):
    return messy if request.param == "messy" else str(data_dir / "sf0.1")


def test_approx_distinct_students_within_error_bounds(spark, folder):
    exact = fetch_sql_rows(
        folder,
        """SELECT department_id, semester_id, count(*), count(DISTINCT student_id)
           FROM enrollment JOIN course USING (course_id)
           WHERE student_id IS NOT NULL AND department_id IS NOT NULL AND semester_id IS NOT NULL
           GROUP BY CUBE (department_id, semester_id)""",
    )
    estimates = {
        row[:3]: row[3] for row in approx_distinct_students(spark, folder).collect()
    }
    assert set(estimates) == {row[:3] for row in exact}
    for *group, student_count in exact:
        assert estimates[tuple(group)] == pytest.approx(student_count, rel=0.05, abs=2)


def test_approx_request_delays_within_error_bounds(spark, folder):
    exact = dict(
        fetch_sql_rows(
            folder,
            """SELECT requested_at::DATE,
                   list_sort(list(epoch_us(received_at) - epoch_us(requested_at)))
               FROM (SELECT DISTINCT * FROM registration_request) GROUP BY ALL""",
        )
    )
    daily_stats = approx_request_delays(spark, folder).collect()
    assert len(daily_stats) == len(exact)
    for day, count, max_delay, *estimates in daily_stats:
        delays = exact[day]
        assert (count, max_delay) == (len(delays), delays[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = bisect_left(delays, estimate) + 1
            max_rank = bisect_right(delays, estimate)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_approx_heavy_hitters_within_error_bounds(spark, folder):
    count_rows = fetch_sql_rows(
        folder,
        """SELECT day, kind, id, (sum(count(*)) OVER (PARTITION BY day, kind))::BIGINT, count(*)
           FROM (SELECT received_at::DATE AS day, unnest(['course', 'student']) AS kind,
                     unnest([course_id, student_id]) AS id FROM registration_request)
           GROUP BY day, kind, id""",
    )
    exact = {row[:4]: row[4] for row in count_rows if row[2] is not None}
    estimates = {
        row[:4]: row[4] for row in approx_heavy_hitters(spark, folder).collect()
    }
    assert (
        set(estimates)
        >= {key for key, count in exact.items() if count * 100 >= key[3]}
        != set()
    )
    for key, estimate in estimates.items():
        assert (
            exact[key] >= 0.005 * key[3]
            and abs(estimate - exact[key]) <= 0.002 * key[3]
        )

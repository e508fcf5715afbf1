"""Test that approximate aggregates stay within their documented error bounds."""

import bisect

import pytest

from almoner.plans import reports
from tests.support.compare import connect_duckdb


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, samples, awkward_dir):
    return str(samples / "sf0.1") if request.param == "large" else awkward_dir


def test_approx_volunteer_reach_is_within_five_percent(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT ngo_id, period, count(*), count(DISTINCT volunteer_id) FROM (
            SELECT *, unnest(['all', coalesce(strftime(event_date, '%Y'), 'undated')]) AS period
            FROM event_volunteers
            JOIN project_events USING (event_id) JOIN projects USING (project_id)
        ) GROUP BY ALL ORDER BY ALL
    """)
    approx_rows = sorted(reports.approx_volunteer_reach(spark, data_dir).collect())
    for row, (*keys_and_count, distinct_count) in zip(
        approx_rows, exact.fetchall(), strict=True
    ):
        assert list(row[:3]) == keys_and_count
        assert abs(row.approx_volunteers - distinct_count) <= max(
            2, 0.05 * distinct_count
        )


def test_approx_quantiles_are_input_values_within_rank_error(spark, data_dir):
    sorted_amounts = connect_duckdb(data_dir).sql("""
        SELECT donor_type, list(amount ORDER BY amount)
        FROM donation JOIN donor USING (donor_id) WHERE amount IS NOT NULL GROUP BY ALL
    """)
    amounts_by_type = dict(sorted_amounts.fetchall())
    rows = reports.approx_gift_quantiles(spark, data_dir).collect()
    assert len(rows) == 5 * len(amounts_by_type)
    for donor_type, percentile, count, amount in rows:
        amounts = amounts_by_type[donor_type]
        rank_lo = bisect.bisect_left(amounts, amount)
        rank_hi = bisect.bisect_right(amounts, amount)
        assert count == len(amounts) and rank_lo < rank_hi
        assert rank_lo <= (percentile / 100 + 0.005) * count + 1
        assert rank_hi >= (percentile / 100 - 0.005) * count - 1

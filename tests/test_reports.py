"""Tests that every named report runs against an empty warehouse."""

import pytest

from playmart import reports


@pytest.mark.parametrize("name", reports.names())
def test_report_runs_on_empty_warehouse(warehouse, name):
    expected_row_count = 7 * 24 if name == "plays_by_weekday_hour" else 0
    assert len(reports.run(warehouse, name).collect()) == expected_row_count

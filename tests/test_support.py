"""Verify that the assertion helpers used by most tests fail on mismatches."""

import math

import pytest

from tests.support.tables import assert_same_rows


@pytest.mark.parametrize(
    "other",
    [
        [{"k": "a", "x": 1.0}],
        [{"k": "a", "x": 1.0}, {"k": "b", "x": None}],
        [{"k": "a", "x": 1.000001}, {"k": "b", "x": math.nan}],
        [{"k": "a", "x": 1.0}, {"k": "B", "x": math.nan}],
        [{"x": 1.0, "k": "a"}, {"x": math.nan, "k": "b"}],
    ],
)
def test_assert_same_rows_fails_on_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_rows([{"k": "a", "x": 1.0}, {"k": "b", "x": math.nan}], other)


def test_on_all_tables_propagates_failure_from_one_data_dir(on_all_tables, data_dirs):
    def fail_on_last_dir(data_dir):
        assert data_dir != data_dirs[-1]

    with pytest.raises(AssertionError):
        on_all_tables(fail_on_last_dir)

"""Check that the shared row comparison helper detects mismatches."""

import pytest

from tests.comparing import assert_same_rows


def test_ignores_row_order_and_floating_point_error():
    assert_same_rows([("a", 0.1 + 0.2), (None, None)], [(None, None), ("a", 0.3)])


@pytest.mark.parametrize(
    "rows",
    [[], [("a", 1.0)] * 2, [("a", 1.000001)], [("a", None)], [("a ", 1.0)], [("a",)]],
)
def test_raises_on_mismatched_rows(rows):
    with pytest.raises(AssertionError):
        assert_same_rows(rows, [("a", 1.0)])

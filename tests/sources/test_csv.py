"""Tests for CSV sources, which yield the same rows whether read from a table row or a file."""

from datetime import date

import pytest

from tests.helpers import assert_rows_equal, make_df
from tillhouse.sources.csv_pieces import get_latest_delivery
from tillhouse.sources.inputs import MissingSourceError

DAY = date(2026, 1, 2)


def test_selects_latest_delivery_as_of_date(spark):
    chunks = [(day, date(2026, 1, day), "a.csv", "") for day in (1, 2, 4)]
    files_df = make_df(
        spark, "csv_files", [*chunks, (9, date(2026, 1, 3), "b.csv", "")]
    )
    assert_rows_equal(
        get_latest_delivery(files_df, "a.csv", date(2026, 1, 3)), [chunks[1]]
    )
    with pytest.raises(MissingSourceError):
        get_latest_delivery(files_df, "b.csv", DAY)

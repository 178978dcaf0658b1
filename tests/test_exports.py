"""Readership exports in several forms; all files are made up for the test."""

from datetime import datetime

import pytest
from lectern.sources.exports import fault


@pytest.mark.parametrize("form, reason", [
    ('[["datetime", "x"], ["readers", "x"], ["TEXT_ID", "x"]]', None),
    ('[["datetime", "x"], ["readers", "x"], ["text_id", "x"], ["Readers", "x"]]', "has readers twice"),
    ("[]", "lacks datetime, readers, text_id"), (None, "no Parquet file")])
def test_faults(form, reason):
    assert fault(form) == reason

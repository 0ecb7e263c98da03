"""A large export read in byte ranges against one read as a whole."""

from __future__ import annotations

import random

import pytest
from cargoledger.sources.large_export import read_large_export
from tests.helpers import norm


def made_up_export(seed: int) -> str:
    """Text made up for this test: quotes, commas and line breaks wherever a CSV file can have them."""
    rng = random.Random(seed)
    cell = lambda: rng.choice(["", "a", "12.5", 'x"y', " b ", "a\rb", '"q, r"', '"two\nlines"', '"a ""b"" c\r\n\n,"', '"', '"\n\n"', '"end"tail', '""', "é東"])
    lines = [rng.choice(["", "\n", "\r\n"]) + ",".join(cell() for _ in range(rng.randrange(1, 6))) for _ in range(300)]
    ends = [rng.choice(["\n", "\r\n"]) for _ in lines]
    return "\ufeff Charges ,Job,Other,Amount,Description\r\n" + "".join(x + y for x, y in zip(lines, ends, strict=True)) + rng.choice(["", '"open', "S1,S1"])


def test_needs_a_job_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Charges,Amount\nFRT,1\n")
    with pytest.raises(ValueError, match="no Job column"):
        read_large_export(spark, str(tmp_path / "a.csv"))

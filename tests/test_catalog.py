"""Every ready-made job in the catalog runs over a small data folder."""

from __future__ import annotations

import pytest

from geofleet.plans.catalog import JOBS


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs(spark, name, sf0001):
    df = JOBS[name](spark, sf0001)
    assert df.count() >= 0 and len(df.columns) > 0

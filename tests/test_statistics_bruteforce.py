"""Jobs without a SQL statement, checked against direct pandas/numpy computations and published values."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from marquee.functions.distributions import chi2_upper, t_two_sided


def test_distribution_tails_match_published_tables():
    assert t_two_sided(2.228, 10) == pytest.approx(0.05, abs=2e-4)
    assert t_two_sided(1.96, 1e7) == pytest.approx(0.05, abs=2e-4)
    assert chi2_upper(5.991, 2) == pytest.approx(0.05, abs=2e-4)
    assert chi2_upper(21.026, 12) == pytest.approx(0.05, abs=2e-4)


def _series(base: str) -> pd.DataFrame:
    w = pd.read_parquet(f"{base}/watch_events.parquet")
    w = w[w["country"].notna() & w["watch_started"].notna()].copy()
    w["day"] = w["watch_started"].dt.tz_convert("UTC").dt.date
    t = w.groupby(["country", "day"])["watch_minutes"].sum(min_count=0).fillna(0.0)
    out = {}
    for c, s in t.groupby(level=0):
        s = s.droplevel(0)
        idx = pd.date_range(min(s.index), max(s.index), freq="D").date
        out[c] = s.reindex(idx, fill_value=0.0).astype(float)
    return out

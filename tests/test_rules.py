"""Rule validation."""

from __future__ import annotations

import pytest

from adsentry.rules import CleaningRules, DetectorRules


def test_defaults():
    rules = DetectorRules()
    assert (rules.window_seconds, rules.ip_event_limit, rules.click_limit) == (600, 10, 15)
    assert (rules.reaction_limit, rules.no_match_sentinel) == (3.0, 10000.0)
    assert CleaningRules().multi_ip_limit == 40


@pytest.mark.parametrize(
    "kwargs",
    [{"window_seconds": 0}, {"no_match_sentinel": 2.0}, {"window_seconds": 86400}],
)
def test_invalid_detector_rules(kwargs):
    with pytest.raises(ValueError):
        DetectorRules(**kwargs)


def test_wide_windows_need_a_larger_sentinel():
    assert DetectorRules(window_seconds=86400, no_match_sentinel=1_000_000.0).window_duration == "86400 seconds"

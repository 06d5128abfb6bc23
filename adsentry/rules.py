"""Thresholds and window widths of the two rule sets.

The streaming detector and the offline cleaner look for the "same" three
patterns with different rules (inclusive versus exclusive limits, a different
window origin, a different third pattern). Both are kept, each in its own
dataclass, and neither is derived from the other.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class DetectorRules:
    """Rules of the windowed fraud detector.

    Windows are tumbling, epoch-aligned, ``[start, end)``.
    """

    window_seconds: int = 600
    # Tolerated disorder of the event-time watermark in streaming jobs.
    watermark_delay: str = "1 second"
    # MANY_EVENTS_FOR_IP when an address has at least this many events.
    ip_event_limit: int = 10
    # MANY_CLICKS when a user has strictly more clicks than this.
    click_limit: int = 15
    # LOW_REACTION_TIME when a user's mean reaction is strictly below this.
    reaction_limit: float = 3.0
    # Reaction time reported for a user window without any matched click.
    no_match_sentinel: float = 10000.0

    def __post_init__(self) -> None:
        if self.window_seconds <= 0:
            raise ValueError("window_seconds must be positive")
        if self.no_match_sentinel <= self.reaction_limit:
            raise ValueError("the no-match sentinel must exceed the reaction limit")
        if self.no_match_sentinel <= self.window_seconds:
            # Matched delays within a window are usually shorter than the
            # window; a sentinel inside that range could pass for a real mean.
            raise ValueError("the no-match sentinel must exceed the window width in seconds")

    @property
    def window_duration(self) -> str:
        return f"{self.window_seconds} seconds"


@dataclass(frozen=True)
class CleaningRules:
    """Rules of the offline three-stage traffic cleaner.

    Buckets are numbered from 1 and start at the capture's first event time.
    """

    bucket_seconds: int = 600
    # Stage one removes an (address, bucket) with at least this many events.
    busy_ip_limit: int = 10
    # Stage two removes users whose mean reaction is at most this in any bucket.
    fast_reaction_limit: float = 3.0
    # Stage three removes a (bucket, user) with at least this many addresses.
    multi_ip_limit: int = 40

    def __post_init__(self) -> None:
        if self.bucket_seconds <= 0:
            raise ValueError("bucket_seconds must be positive")


DETECTOR = DetectorRules()
CLEANING = CleaningRules()

"""Captures that can be handed to others.

Users, addresses and impressions are replaced by keyed digests (HMAC-SHA-256).
Equal values get equal pseudonyms, within a capture and across captures, so
counts, joins and alerts stay the same. There are few enough addresses to try
them all against a plain digest; against a keyed one, that takes the secret.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAMES = ["uid", "ip", "impression_id"]
_BLOCK = 64


def pseudonym(value: Column, secret: str, purpose: str) -> Column:
    """HMAC-SHA-256 of a text as 64 hex digits; null stays null.

    Each ``purpose`` has a key of its own, so a value that stands in two
    columns cannot be followed from one to the other. Keys appear in query
    plans: keep plans and event logs of this job as private as the secret.
    """
    key = hashlib.sha256(f"{purpose}\0{secret}".encode()).digest().ljust(_BLOCK, b"\0")
    pad = lambda byte: F.lit(bytearray(b ^ byte for b in key))
    inner = F.sha2(F.concat(pad(0x36), F.encode(value, "UTF-8")), 256)
    return F.sha2(F.concat(pad(0x5C), F.unhex(inner)), 256)


def with_pseudonyms(activities: DataFrame, secret: str, names: list[str] | None = None) -> DataFrame:
    """``activities`` with pseudonyms in the columns ``names``; all else stays."""
    if not secret:
        raise ValueError("pseudonyms need a secret")
    return activities.withColumns({name: pseudonym(F.col(name), secret, name) for name in names or NAMES})

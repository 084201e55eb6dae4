"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def songplay_key(user_id: Column | str, session_id: Column | str, ts: Column | str) -> Column:
    """Lower-case hex MD5 of the decimal texts of user, session and time, joined
    without separators. Any NULL part makes the key NULL (`concat`, not
    `concat_ws`), and different triples can share a key: user 1 in session 23
    and user 12 in session 3 at the same time give the same text."""
    parts = [F.col(c) if isinstance(c, str) else c for c in (user_id, session_id, ts)]
    return F.md5(F.concat(*[p.cast("string") for p in parts]))

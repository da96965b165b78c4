"""Plain-Python statements of the record and session rules, for checking.

These work row by row on small inputs and serve only to check the
Spark jobs.
"""

from __future__ import annotations

import unicodedata

MIN_MS, MAX_MS = -62_135_596_800_000, 253_402_300_799_999
TRIM = "".join(chr(c) for c in range(0x21))


def parse_value(value: bytes | None):
    """(user_id, ms, url) or the reject reason, following the record format."""
    if value is None:
        return "null_value"
    text = bytes(value).decode("utf-8", "replace")
    fields = text.rstrip(",").split(",")
    if len(fields) != 3:
        return "field_count"
    user, ts, url = (f.strip(TRIM) for f in fields)
    digits = ts
    if digits[:1] in "+-" and digits[:1] != "":
        sign, body = digits[0], digits[1:]
    else:
        sign, body = "", digits
    if not body or not all(ord(c) < 0x10000 and unicodedata.category(c) == "Nd" for c in body):
        return "bad_timestamp"
    value_ms = int(sign + "".join(str(unicodedata.decimal(c)) for c in body))
    if not -(2**63) <= value_ms < 2**63:
        return "bad_timestamp"
    if not MIN_MS <= value_ms <= MAX_MS:
        return "timestamp_range"
    return (user, value_ms, url)


def distinct_records(rows):
    """One row per (topic, partition, offset)."""
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def sessions(events, gap_ms):
    """{(user, start): (end, count)} for (user, ms) events, gap rule inclusive."""
    by_user: dict = {}
    for user, ms in events:
        by_user.setdefault(user, []).append(ms)
    out = {}
    for user, times in by_user.items():
        times.sort()
        start = prev = times[0]
        n = 0
        for t in times:
            if t - prev > gap_ms:
                out[(user, start)] = (prev + gap_ms, n)
                start, n = t, 0
            n += 1
            prev = t
        out[(user, start)] = (prev + gap_ms, n)
    return out

"""Plain-Python models of the pipeline's rules, used as brute-force oracles on small inputs."""

from __future__ import annotations

import json
import math

DECODER = json.JSONDecoder()
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def decode(value: bytes | None):
    """The record object, or None when the value is not one complete JSON object (trailing text ignored)."""
    if value is None or len(value) == 0:
        return None
    text = bytes(value).decode("utf-8", "replace").lstrip()
    try:
        obj, _ = DECODER.raw_decode(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"))


def _int(v):
    if isinstance(v, int) and not isinstance(v, bool) and INT_MIN <= v <= INT_MAX:
        return v
    return None


def _get(obj, path):
    cur = obj
    for p in path.split("."):
        if not isinstance(cur, dict):
            return None
        cur = cur.get(p)
    return cur


def _num(text):
    if text is None:
        return None
    try:
        x = float(text.strip())
    except ValueError:
        return None
    return None if math.isnan(x) else x


def user_id(value):
    obj = decode(value)
    if obj is None:
        return None
    return _text(_get(obj, "login.uuid"))


def silver_row(value):
    """The silver columns a valid record maps to (without the two clocks), or None."""
    obj = decode(value)
    if obj is None or _get(obj, "login.uuid") is None:
        return None
    number, street = _int(_get(obj, "location.street.number")), _text(_get(obj, "location.street.name"))
    return {
        "user_id": _text(_get(obj, "login.uuid")),
        "gender": _text(obj.get("gender")),
        "first_name": _text(_get(obj, "name.first")),
        "last_name": _text(_get(obj, "name.last")),
        "street_info": None if number is None or street is None else f"{number}, {street}",
        "city": _text(_get(obj, "location.city")),
        "state": _text(_get(obj, "location.state")),
        "country": _text(_get(obj, "location.country")),
        "latitude": _num(_text(_get(obj, "location.coordinates.latitude"))),
        "email": _text(obj.get("email")),
        "age": _int(_get(obj, "dob.age")),
        "registered_age": _int(_get(obj, "registered.age")),
        "nationality": _text(obj.get("nat")),
    }


def age_group(age):
    if age is None:
        return "51+"
    if age < 18:
        return "Under 18"
    if age <= 25:
        return "18-25"
    if age <= 35:
        return "26-35"
    if age <= 50:
        return "36-50"
    return "51+"


def fold(rows, state, dims):
    """Apply batches one by one, as the streaming sink does.

    ``rows``: dicts with user_id, batch_id, injection_timestamp, offset, partition and dims.
    ``state``: user_id -> dict with dims and injection_timestamp.
    Returns (final state, {batch_id: {group: count after}} for changed groups, stale list).
    """
    state = {u: dict(v) for u, v in state.items()}
    counts = {}
    for v in state.values():
        g = tuple(v[d] for d in dims)
        counts[g] = counts.get(g, 0) + 1
    changelog, stale = {}, []
    for b in sorted({r["batch_id"] for r in rows}):
        newest = {}
        for r in rows:
            if r["batch_id"] != b:
                continue
            k = (r["injection_timestamp"], r["offset"], r["partition"])
            cur = newest.get(r["user_id"])
            if cur is None or k > (cur["injection_timestamp"], cur["offset"], cur["partition"]):
                newest[r["user_id"]] = r
        before = dict(counts)
        for u, r in newest.items():
            old = state.get(u)
            if old is None or old["injection_timestamp"] is None or r["injection_timestamp"] > old["injection_timestamp"]:
                if old is not None:
                    g = tuple(old[d] for d in dims)
                    counts[g] -= 1
                g = tuple(r[d] for d in dims)
                counts[g] = counts.get(g, 0) + 1
                state[u] = {**{d: r[d] for d in dims}, "injection_timestamp": r["injection_timestamp"]}
            else:
                stale.append((b, u, r["injection_timestamp"], old["injection_timestamp"]))
        changed = {g: c for g, c in counts.items() if before.get(g, 0) != c}
        if changed:
            changelog[b] = changed
    return state, changelog, stale

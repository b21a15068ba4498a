"""Brute-force Python versions of the telemetry rules, for checking the Spark jobs.

Everything here works on plain Python rows read with pyarrow: no Spark, one
record at a time, the slowest obvious way.  The Spark jobs must agree with it.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq

READING_SPEC = (
    ("environmentName", "string"),
    ("deviceName", "string"),
    ("metric", "string"),
    ("value", "number"),
    ("timestamp", "integer"),
)
REQUEST_SPEC = (("environmentName", "string"), ("cid", "string"))


def load(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def _kind_ok(v, kind: str) -> bool:
    if isinstance(v, bool):
        return False
    if kind == "string":
        return isinstance(v, str)
    if kind == "number":
        return isinstance(v, (int, float))
    if kind == "integer":
        return isinstance(v, int) and -(2**63) <= v < 2**63
    raise ValueError(kind)


def parse_object(raw: bytes | None):
    """(reason, object): reason 'empty' / 'not_json', else None with the parsed dict."""
    if raw is None or len(raw) == 0:
        return "empty", None
    try:
        obj = json.loads(raw.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    return None, obj


def check(raw: bytes | None, spec) -> tuple[str | None, dict | None]:
    reason, obj = parse_object(raw)
    return (reason, None) if reason else check_object(obj, spec)


def check_object(obj: dict, spec=READING_SPEC) -> tuple[str | None, dict | None]:
    for name, kind in spec:
        v = obj.get(name)
        if v is None:
            return f"{name}:missing", None
        if not _kind_ok(v, kind):
            return f"{name}:type", None
    return None, obj


def readings(feed: list[dict]) -> list[dict]:
    """Valid readings with partition, offset and recordTime."""
    out = []
    for r in feed:
        reason, obj = check(r["value"], READING_SPEC)
        if reason is None:
            out.append(
                {
                    "partition": r["partition"], "offset": r["offset"], "recordTime": r["timestamp"],
                    "environmentName": obj["environmentName"], "deviceName": obj["deviceName"],
                    "metric": obj["metric"], "value": float(obj["value"]), "timestamp": obj["timestamp"],
                }
            )
    return out


def rejects(feed: list[dict], spec=READING_SPEC) -> list[tuple]:
    out = []
    for r in feed:
        reason, _ = check(r["value"], spec)
        if reason is not None:
            out.append((r["partition"], r["offset"], reason, r["value"]))
    return out


def requests(feed: list[dict]) -> list[dict]:
    out = []
    for r in feed:
        reason, obj = check(r["value"], REQUEST_SPEC)
        if reason is None:
            out.append(
                {
                    "partition": r["partition"], "offset": r["offset"], "requestedAt": r["timestamp"],
                    "environmentName": obj["environmentName"], "cid": obj["cid"],
                }
            )
    return out


def order_key(timestamp, value):
    """Latest-row order: by timestamp, then value with null lowest and NaN highest."""
    if value is None:
        vk = (0, 0.0)
    elif math.isnan(value):
        vk = (2, 0.0)
    else:
        vk = (1, value)
    return (timestamp, vk)


def latest(rows, keys=("environmentName", "deviceName", "metric")) -> dict:
    best: dict = {}
    for r in rows:
        k = tuple(r[c] for c in keys)
        cand = (r["timestamp"], r["value"])
        if k not in best or order_key(*cand) > order_key(*best[k]):
            best[k] = cand
    return best


def reports(reqs: list[dict], rows: list[dict]) -> dict:
    """(partition, offset) -> (cid, env, sorted items) for requests with a non-empty environment."""
    state = latest(rows)
    by_env = defaultdict(list)
    for (env, dev, met), (ts, val) in state.items():
        if dev != "":
            by_env[env].append((env, dev, met, val, ts))
    for env in by_env:
        by_env[env].sort(key=lambda it: (it[1].encode(), it[2].encode()))
    return {
        (q["partition"], q["offset"]): (q["cid"], q["environmentName"], by_env.get(q["environmentName"], []))
        for q in reqs
        if q["environmentName"] != ""
    }


def utc_day(ts: datetime):
    return ts.astimezone(timezone.utc).date()


def neighbour_gaps(rows, keys=("environmentName", "deviceName", "metric"), col="timestamp"):
    groups = defaultdict(set)
    for r in rows:
        groups[tuple(r[k] for k in keys)].add(r[col])
    out = []
    for k, vals in groups.items():
        s = sorted(vals)
        for a, b in zip(s, s[1:]):
            out.append((*k, a, b))
    return out

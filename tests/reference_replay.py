"""A plain-Python replay of the daily runs, written independently of the Spark code, for comparison."""

from __future__ import annotations

import math
import re

import pyarrow.parquet as pq

DISTRICT = re.compile(r"^([A-Z]{1,2}[0-9R][0-9A-Z]?)")


def _micros(ts):
    return None if ts is None else int(ts.timestamp() * 1_000_000) if not hasattr(ts, "value") else ts.value // 1000


def load(folder):
    def rows(name):
        return pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    return rows("target_state"), rows("landing_rows"), rows("station_snapshots")


def flatten(doc):
    out = []
    for c in doc["Connections"] or []:
        c = c or {}
        st = c.get("StatusType") or {}
        ct = c.get("ConnectionType") or {}
        addr = doc["AddressInfo"] or {}
        out.append({
            "ID": doc["ID"], "conn_ID": c.get("ID"), "UUID": doc["UUID"], "UsageCost": doc["UsageCost"],
            "conn_PowerKW": c.get("PowerKW"), "conn_Voltage": c.get("Voltage"), "conn_Amps": c.get("Amps"),
            "conn_ConnectionType_Title": ct.get("Title"), "conn_StatusType_Title": st.get("Title"),
            "conn_StatusType_IsOperational": st.get("IsOperational"),
            "AddressInfo_Title": addr.get("Title"), "AddressInfo_AddressLine1": addr.get("AddressLine1"),
            "AddressInfo_Town": addr.get("Town"), "AddressInfo_Postcode": addr.get("Postcode"),
            "AddressInfo_Latitude": addr.get("Latitude"), "AddressInfo_Longitude": addr.get("Longitude"),
            "UsageType_Title": (doc["UsageType"] or {}).get("Title"),
        })
    return out


def gate(rows):
    if any(r["ID"] is None for r in rows) or any(r["conn_ID"] is None for r in rows):
        return False
    lats = [r["AddressInfo_Latitude"] for r in rows if r["AddressInfo_Latitude"] is not None]
    lons = [r["AddressInfo_Longitude"] for r in rows if r["AddressInfo_Longitude"] is not None]
    if not lats or not lons or not (min(lats) > 50 and max(lats) < 53 and min(lons) > -0.5 and max(lons) < 0.5):
        return False
    ids = [r["conn_ID"] for r in rows if r["conn_ID"] is not None]
    return len(ids) == len(set(ids))


def rnd(x):
    if x is None:
        return None
    return int(math.floor(abs(x) + 0.5)) * (1 if x >= 0 else -1)


def tier(kw):
    if kw is None:
        return "Ultra-Rapid"
    return "Slow" if kw <= 3.7 else "Fast" if kw <= 22 else "Rapid" if kw <= 50 else "Ultra-Rapid"


def business(r):
    pc = r["AddressInfo_Postcode"]
    m = DISTRICT.match(pc) if pc is not None else None
    cost = r["UsageCost"]
    return {
        "station_id": r["ID"], "connection_id": r["conn_ID"], "uuid": r["UUID"],
        "connection_type": r["conn_ConnectionType_Title"], "power_kw": r["conn_PowerKW"],
        "voltage": rnd(r["conn_Voltage"]), "amps": rnd(r["conn_Amps"]), "charger_speed_category": tier(r["conn_PowerKW"]),
        "status": r["conn_StatusType_Title"], "is_operational": r["conn_StatusType_IsOperational"],
        "location_name": r["AddressInfo_Title"], "address": r["AddressInfo_AddressLine1"], "town": r["AddressInfo_Town"],
        "postcode": pc, "postcode_district": m.group(1) if m else None,
        "latitude": r["AddressInfo_Latitude"], "longitude": r["AddressInfo_Longitude"],
        "usage_type": r["UsageType_Title"], "raw_usage_cost": cost,
        "is_free_to_use": cost is not None and ("free" in cost.lower() or cost == "0"),
    }


def merge(state, rows, now):
    inside = [r for r in rows if r["AddressInfo_Latitude"] is not None and r["AddressInfo_Longitude"] is not None
              and 51.2 <= r["AddressInfo_Latitude"] <= 51.7 and -0.5 <= r["AddressInfo_Longitude"] <= 0.3]
    src = {(r["ID"], r["conn_ID"]): business(r) for r in inside}
    out, counts = [], {"inserted": 0, "updated": 0, "deleted": 0, "revived": 0}
    seen = set()
    for t in state:
        key = (t["station_id"], t["connection_id"])
        if None not in key and key in src:
            s = dict(src[key])
            seen.add(key)
            counts["updated"] += 1
            counts["revived"] += int(bool(t["source_deleted_flag"]))
            s["uuid"] = t["uuid"]
            s["status"] = s["status"] if s["status"] is not None else "Unknown"
            out.append({**s, "source_deleted_flag": False, "inserted_at": t["inserted_at"], "updated_at": now})
        else:
            counts["deleted"] += int(not t["source_deleted_flag"])
            out.append({**t, "source_deleted_flag": True, "updated_at": now})
    for key, s in src.items():
        if key not in seen:
            counts["inserted"] += 1
            out.append({**s, "source_deleted_flag": False, "inserted_at": now, "updated_at": now})
    return out, counts


def replay(folder):
    """Final state and per-run (instant, passed, counts) of replaying every load and snapshot."""
    state, landing_rows, docs = load(folder)
    runs = {}
    for r in landing_rows:
        runs.setdefault(("landing", r["insert_datetime"]), []).append(r)
    by_ds = {}
    for d in docs:
        by_ds.setdefault(d["snapshot_ds"], []).append(d)
    for ds, ds_docs in by_ds.items():
        at = min(d["fetched_at"] for d in ds_docs)
        runs[("snapshot", at)] = [row for d in ds_docs for row in flatten(d)]
    log = []
    for (kind, at), rows in sorted(runs.items(), key=lambda kv: kv[0][1]):
        if not gate(rows):
            log.append((at, kind, False, None))
            continue
        nxt, counts = merge(state, rows, at)
        powers = [r["power_kw"] for r in nxt if r["power_kw"] is not None]
        if any(r["station_id"] is None for r in nxt) or not powers or min(powers) < 0:
            log.append((at, kind, False, None))
            continue
        state = nxt
        log.append((at, kind, True, counts))
    return state, log


def replay_states(folder, until=None):
    """Like ``replay`` but also returns (instant, state before, state after) for each passed run."""
    state, landing_rows, docs = load(folder)
    runs = {}
    for r in landing_rows:
        runs.setdefault(("landing", r["insert_datetime"]), []).append(r)
    by_ds = {}
    for d in docs:
        by_ds.setdefault(d["snapshot_ds"], []).append(d)
    for ds_docs in by_ds.values():
        at = min(d["fetched_at"] for d in ds_docs)
        runs[("snapshot", at)] = [row for d in ds_docs for row in flatten(d)]
    steps = []
    for (kind, at), rows in sorted(runs.items(), key=lambda kv: kv[0][1]):
        if until is not None and at > until:
            break
        if not gate(rows):
            continue
        nxt, _ = merge(state, rows, at)
        powers = [r["power_kw"] for r in nxt if r["power_kw"] is not None]
        if any(r["station_id"] is None for r in nxt) or not powers or min(powers) < 0:
            continue
        steps.append((at, state, nxt))
        state = nxt
    return state, steps


def change_rows(steps):
    """(instant, row after, change) by comparing each row with its earlier self,
    paired on (station_id, connection_id, inserted_at)."""
    out = []
    for at, before, after in steps:
        old = {(r["station_id"], r["connection_id"], r["inserted_at"]): r for r in before}
        for r in after:
            prev = old.get((r["station_id"], r["connection_id"], r["inserted_at"]))
            if prev is None:
                out.append((at, r, "insert"))
            elif not prev["source_deleted_flag"] and r["source_deleted_flag"]:
                out.append((at, r, "delete"))
            elif prev["source_deleted_flag"] and not r["source_deleted_flag"]:
                out.append((at, r, "revive"))
            elif not r["source_deleted_flag"] and any(prev[c] != r[c] for c in r if c != "updated_at"):
                out.append((at, r, "update"))
    return out


def change_events(steps):
    """Events as (instant, station_id, connection_id, change)."""
    return [(at, r["station_id"], r["connection_id"], change) for at, r, change in change_rows(steps)]


def _null_low(vals):
    return tuple((0,) if v is None else (1, v) for v in vals)


def version_history(folder, tracked):
    """Versions per key over every run (no gates, no box), from plain rows."""
    _, landing_rows, docs = load(folder)
    runs = {}
    for r in landing_rows:
        runs.setdefault(r["insert_datetime"], []).append(r)
    for d in docs:
        for row in flatten(d):
            runs.setdefault(d["fetched_at"], []).append(row)
    instants = sorted(runs)
    per_key = {}
    for i, at in enumerate(instants):
        seen = {}
        for r in runs[at]:
            if r["ID"] is None or r["conn_ID"] is None:
                continue
            b = business(r)
            vals = tuple(b[c] for c in tracked)
            key = (r["ID"], r["conn_ID"])
            # Rows of one key in one run that disagree: keep the least values, NULL lowest.
            if key not in seen or _null_low(vals) < _null_low(seen[key]):
                seen[key] = vals
        for key, vals in seen.items():
            per_key.setdefault(key, []).append((i, vals))
    out = []
    for key, seq in per_key.items():
        start = 0
        for j in range(1, len(seq) + 1):
            if j == len(seq) or seq[j][0] != seq[j - 1][0] + 1 or seq[j][1] != seq[j - 1][1]:
                last = seq[j - 1][0]
                valid_to = instants[last + 1] if last + 1 < len(instants) else None
                out.append((*key, instants[seq[start][0]], valid_to, *seq[start][1]))
                start = j
    return out

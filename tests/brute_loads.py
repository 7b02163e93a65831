"""A plain-Python restatement of the load rules, record by record, to check the Spark loaders.

It reads the same Parquet files with pandas and applies each rule literally, in
a loop; it is slow and single-machine on purpose, and only used on small tables.
"""

from __future__ import annotations

import ipaddress
import json

import pandas as pd

TARGET = {"US", "DE", "GB", "FR", "NL", "IT", "ES", "CH", "AT", "BE", "SE", "NO", "DK", "FI"}
_MISSING = object()

def valid_ipv4(s: str) -> bool:
    if not s.isascii() or any(c.isspace() for c in s) or "/" in s:
        return False
    try:
        ipaddress.IPv4Address(s)
    except ValueError:
        return False
    return True


def valid_ipv6(s: str) -> bool:
    if not s.isascii() or any(c.isspace() for c in s) or "/" in s or "%" in s:
        return False
    try:
        ipaddress.IPv6Address(s)
    except ValueError:
        return False
    return True


def is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63


def records(api_pages: pd.DataFrame) -> list[dict]:
    best: dict[tuple, tuple] = {}
    for row in api_pages.itertuples(index=False):
        if row.http_status != 200 or row.body is None:
            continue
        try:
            obj = json.loads(row.body)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        data = obj.get("data", [])
        if not isinstance(data, list):
            continue
        key = (row.endpoint, row.skip)
        rank = (row.fetched_at, row.fetch_id)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, data, row.fetch_id)
    out = []
    for (endpoint, skip), (_, data, fetch_id) in best.items():
        for i, rec in enumerate(data):
            rid = rec.get("id") if isinstance(rec, dict) else None
            out.append(
                {"endpoint": endpoint, "seq": skip + i, "fetch_id": fetch_id, "record_id": rid if is_int(rid) else None, "rec": rec}
            )
    return out


def _get(rec, name, default=_MISSING):
    if name not in rec:
        return default
    return rec[name]


def _text(v) -> bool:
    return isinstance(v, str)


# Per key column: counts of keys inserted, updated, unchanged and untouched by the last upsert.
CHANGES: dict[str, dict[str, int]] = {}


def _same(a, b) -> bool:
    missing_a = a is None or (isinstance(a, float) and a != a)
    missing_b = b is None or (isinstance(b, float) and b != b)
    if missing_a or missing_b:
        return missing_a and missing_b
    return a == b


def _upsert(stored: pd.DataFrame, key: str, winners: dict, load_ts) -> pd.DataFrame:
    rows = {r[key]: dict(r) for r in stored.to_dict("records")}
    counts = {"inserted": 0, "updated": 0, "unchanged": 0, "untouched": len(rows)}
    for k, vals in winners.items():
        if k in rows:
            counts["untouched"] -= 1
            changed = any(not _same(rows[k][c], v) for c, v in vals.items())
            counts["updated" if changed else "unchanged"] += 1
            rows[k].update(vals)
        else:
            counts["inserted"] += 1
            rows[k] = {**vals, key: k, "created_at": load_ts, "updated_at": load_ts}
    CHANGES[key] = counts
    return pd.DataFrame(list(rows.values()))[list(stored.columns)]


def _winners(cands: list[tuple[int, object, dict]], highest=True) -> dict:
    best: dict = {}
    for seq, k, vals in cands:
        if k not in best or (seq > best[k][0] if highest else seq < best[k][0]):
            best[k] = (seq, vals)
    return {k: v for k, (_, v) in best.items()}


def load_organizations(recs, stored, load_ts):
    cands, rejects = [], []
    fields = ["website", "city", "country", "region_continent", "address1", "address2", "zipcode", "state", "phone", "email"]
    for r in recs:
        if r["endpoint"] != "org":
            continue
        rec = r["rec"]
        if r["record_id"] is None:
            rejects.append((r["seq"], "no_id"))
            continue
        name = _get(rec, "name")
        if not (_text(name) and len(name) > 2):
            rejects.append((r["seq"], "not_admitted"))
            continue
        vals = {"name": name}
        for f in fields:
            v = _get(rec, f, "")
            vals[f] = v
        cands.append((r["seq"], r["record_id"], vals))
    return _upsert(stored, "org_id", _winners(cands), load_ts), rejects


def load_exchanges(recs, stored, load_ts):
    cands, rejects = [], []
    for r in recs:
        if r["endpoint"] != "ix":
            continue
        rec = r["rec"]
        if r["record_id"] is None:
            rejects.append((r["seq"], "no_id"))
            continue
        name, web, country = _get(rec, "name"), _get(rec, "website"), _get(rec, "country")
        if not (_text(web) and web != "" and country in TARGET and _text(name) and len(name) > 3):
            rejects.append((r["seq"], "not_admitted"))
            continue
        vals = {"name": name, "country": country, "website": web}
        for f in ["city", "region_continent", "tech_email", "policy_email"]:
            vals[f] = _get(rec, f, "")
        cands.append((r["seq"], r["record_id"], vals))
    return _upsert(stored, "ix_id", _winners(cands), load_ts), rejects


def load_facilities(recs, stored, load_ts):
    cands, rejects = [], []
    stored_ids = set(stored["facility_id"])
    for r in recs:
        if r["endpoint"] != "fac":
            continue
        rec = r["rec"]
        if r["record_id"] is None:
            rejects.append((r["seq"], "no_id"))
            continue
        name, country = _get(rec, "name"), _get(rec, "country")
        if not (country in TARGET and _text(name) and len(name) > 3 and "city" in rec):
            rejects.append((r["seq"], "not_admitted"))
            continue
        if r["record_id"] in stored_ids:
            continue
        cands.append((r["seq"], r["record_id"], {"name": name, "city": rec["city"], "country": country, "website": _get(rec, "website", "")}))
    return _upsert(stored, "facility_id", _winners(cands, highest=False), load_ts), rejects


def load_networks(recs, stored, orgs, load_ts):
    cands, rejects = [], []
    org_ids = set(orgs["org_id"].dropna())
    for r in recs:
        if r["endpoint"] != "net":
            continue
        rec = r["rec"]
        if r["record_id"] is None:
            rejects.append((r["seq"], "no_id"))
            continue
        asn, name = _get(rec, "asn"), _get(rec, "name")
        if not (is_int(asn) and asn != 0 and _text(name) and name != ""):
            rejects.append((r["seq"], "not_admitted"))
            continue
        org = _get(rec, "org_id", None)
        vals = {
            "name": name,
            "asn": asn,
            "country": _get(rec, "country", ""),
            "website": _get(rec, "website", ""),
            "org_id": org if is_int(org) and org in org_ids else None,
        }
        cands.append((r["seq"], r["record_id"], {**vals, "__seq": r["seq"]}))
    winners = _winners(cands)
    stored_ids = set(stored["network_id"])
    holders: dict = {}
    for rid, a in zip(stored["network_id"], stored["asn"]):
        holders.setdefault(a, set()).add(rid)
    new_first: dict = {}
    for k, v in winners.items():
        if k not in stored_ids:
            a = v["asn"]
            new_first[a] = min(new_first.get(a, v["__seq"]), v["__seq"])
    accepted = {}
    for k, v in winners.items():
        h = holders.get(v["asn"], set())
        taken = (len(h) > 0 and k not in h) or (v["asn"] in new_first and new_first[v["asn"]] < v["__seq"])
        if taken:
            rejects.append((v["__seq"], "asn_taken"))
        else:
            accepted[k] = {c: x for c, x in v.items() if c != "__seq"}
    return _upsert(stored, "network_id", accepted, load_ts), rejects


def load_lans(recs, stored, exchanges, load_ts):
    cands, rejects = [], []
    ix_ids = set(exchanges["ix_id"].dropna())
    for r in recs:
        if r["endpoint"] != "ixlan":
            continue
        rec = r["rec"]
        if r["record_id"] is None:
            rejects.append((r["seq"], "no_id"))
            continue
        ix, name = _get(rec, "ix_id"), _get(rec, "name")
        if not (is_int(ix) and ix != 0 and _text(name) and len(name) > 2):
            rejects.append((r["seq"], "not_admitted"))
            continue
        if ix not in ix_ids:
            rejects.append((r["seq"], "no_parent"))
            continue
        vals = {"ix_id": ix, "name": name, "descr": _get(rec, "descr", "")}
        for f, d in [("mtu", 0), ("vlan", 0), ("rs_asn", 0), ("dot1q_support", False), ("arp_sponge", False)]:
            vals[f] = _get(rec, f, d)
        cands.append((r["seq"], r["record_id"], vals))
    return _upsert(stored, "ixlan_id", _winners(cands), load_ts), rejects


def load_facility_links(recs, stored, facilities, networks, load_ts):
    rejects, pairs = [], set()
    fac_ids, net_ids = set(facilities["facility_id"]), set(networks["network_id"])
    stored_pairs = set(zip(stored["facility_id"], stored["network_id"]))
    for r in recs:
        if r["endpoint"] != "netfac":
            continue
        rec = r["rec"]
        f, n = _get(rec, "fac_id"), _get(rec, "net_id")
        if not (is_int(f) and f > 0 and is_int(n) and n > 0):
            rejects.append((r["seq"], "not_admitted"))
            continue
        if f not in fac_ids or n not in net_ids:
            rejects.append((r["seq"], "no_parent"))
            continue
        if (f, n) not in stored_pairs:
            pairs.add((f, n))
    return pairs, rejects


def load_connections(recs, stored, networks, lans, load_ts):
    cands, rejects = [], []
    net_ids, lan_ids = set(networks["network_id"]), set(lans["ixlan_id"])
    for r in recs:
        if r["endpoint"] != "netixlan":
            continue
        rec = r["rec"]
        if r["record_id"] is None:
            rejects.append((r["seq"], "no_id"))
            continue
        net, lan = _get(rec, "net_id"), _get(rec, "ixlan_id")
        op = _get(rec, "operational", True)
        speed = _get(rec, "speed", 0)

        def typed(name, check):
            v = _get(rec, name, None)
            return v is None or check(v)

        ok = (
            is_int(net)
            and is_int(lan)
            and op is True
            and is_int(speed)
            and 1000 <= speed <= 2**31 - 1
            and typed("asn", is_int)
            and typed("is_rs_peer", lambda v: isinstance(v, bool))
            and typed("notes", _text)
            and typed("ipaddr4", _text)
            and typed("ipaddr6", _text)
        )
        if not ok:
            rejects.append((r["seq"], "not_admitted"))
            continue
        if net not in net_ids or lan not in lan_ids:
            rejects.append((r["seq"], "no_parent"))
            continue
        a4 = _get(rec, "ipaddr4", None) or None
        a6 = _get(rec, "ipaddr6", None) or None
        if (a4 is not None and not valid_ipv4(a4)) or (a6 is not None and not valid_ipv6(a6)):
            rejects.append((r["seq"], "bad_address"))
            continue
        vals = {
            "net_id": net, "ixlan_id": lan, "ipaddr4": a4, "ipaddr6": a6, "speed": speed,
            "asn": _get(rec, "asn", 0), "is_rs_peer": _get(rec, "is_rs_peer", False),
            "notes": _get(rec, "notes", ""), "operational": op,
        }
        cands.append((r["seq"], r["record_id"], vals))
    return _upsert(stored, "netixlan_id", _winners(cands), load_ts), rejects

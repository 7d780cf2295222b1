"""Plain-Python versions of the feed jobs, used to check the Spark jobs.

They read whole tables into memory, so they are for small test tables only.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pyarrow.parquet as pq


def read_table(path: str) -> list[dict]:
    """Rows of a Parquet table, timestamps as naive UTC datetimes."""
    rows = pq.read_table(path).to_pylist()
    for row in rows:
        for k, v in row.items():
            if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
                row[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return rows


class _Num(str):
    """Marks a bare number, kept as the text it was written with."""


def _first(pairs):
    out = {}
    for k, v in pairs:
        out.setdefault(k, v)
    return out


def _decode(text):
    return json.loads(
        text, parse_float=_Num, parse_int=_Num, object_pairs_hook=_first,
        parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)),
    )


def _plain(v):
    if isinstance(v, _Num):
        return json.loads(v)
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


def _text(v):
    if v is None:
        return None
    if isinstance(v, (dict, list)):
        return json.dumps(_plain(v), separators=(",", ":"), ensure_ascii=False)
    if isinstance(v, str):
        return str(v)
    if v is True:
        return "true"
    if v is False:
        return "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def parse_object(line):
    try:
        obj = _decode(line)
    except (ValueError, TypeError):
        return None
    return obj if isinstance(obj, dict) else None


def raw_records(lines: list[dict]) -> list[dict]:
    out = []
    for row in lines:
        env = parse_object(row["line"])
        if env is None:
            continue
        value = env.get("value")
        if not isinstance(value, list):
            continue
        for i, e in enumerate(value):
            if isinstance(e, dict):
                out.append(
                    {
                        "file_name": row["file_name"],
                        "line_no": row["line_no"],
                        "received_at": row["received_at"],
                        "record_index": i,
                        "source": _text(env.get("source")),
                        "record": {k: _text(v) for k, v in e.items()},
                    }
                )
    return out


BLOCKS = {
    "training": ("endPoint", "trainingObjectId", "learningName"),
    "session": ("endPoint", "sessionObjectId", "sessionName", "trainingFk"),
    "price": ("endPoint", "priceObjectId", "priceAmount", "sessionFk"),
}


def block_rows(records: list[dict]) -> list[dict]:
    out = []
    for r in records:
        ep = r["record"].get("endPoint")
        if ep in BLOCKS:
            row = {"block": ep, "file_name": r["file_name"], "line_no": r["line_no"],
                   "record_index": r["record_index"]}
            for f in BLOCKS[ep]:
                row[f] = r["record"].get(f)
            out.append(row)
    return out


def learning_draft(blocks: list[dict]) -> list[tuple]:
    trainings = [b for b in blocks if b["block"] == "training"]
    sessions: dict = {}
    prices: dict = {}
    for b in blocks:
        if b["block"] == "session" and b["trainingFk"] is not None:
            sessions.setdefault(b["trainingFk"], []).append(b)
        if b["block"] == "price" and b["sessionFk"] is not None:
            prices.setdefault(b["sessionFk"], []).append(b)
    out = []
    for t in trainings:
        ss = sessions.get(t["trainingObjectId"], []) if t["trainingObjectId"] is not None else []
        if not ss:
            out.append((t["learningName"], t["trainingObjectId"], None, None, None, None))
        for s in ss:
            ps = prices.get(s["sessionObjectId"], []) if s["sessionObjectId"] is not None else []
            if not ps:
                out.append((t["learningName"], t["trainingObjectId"], s["sessionObjectId"],
                            s["sessionName"], None, None))
            for p in ps:
                out.append((t["learningName"], t["trainingObjectId"], s["sessionObjectId"],
                            s["sessionName"], p["priceObjectId"], p["priceAmount"]))
    return out


def multiset(rows) -> Counter:
    return Counter(tuple(r) for r in rows)


# ---------------------------------------------------------------- more reports

import datetime as _dt
import re as _re
from decimal import Decimal as _Dec

IDS = {"training": "trainingObjectId", "session": "sessionObjectId", "price": "priceObjectId"}
AMOUNT = _re.compile(r"^-?[0-9]+(\.[0-9]{1,2})?$")
INSTANT = _re.compile(
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"
)


def readable(amount):
    return amount is not None and AMOUNT.match(amount.strip(" ")) is not None


def instant(text):
    if text is None or not INSTANT.match(text):
        return None
    try:
        v = _dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)


def envelope_info(lines):
    out = []
    for row in lines:
        env = parse_object(row["line"])
        out.append((row, env))
    return out


def feed_reconciliation(lines):
    per = {}
    for row, env in envelope_info(lines):
        f = per.setdefault(row["file_name"], Counter())
        f["lines"] += 1
        if env is None:
            f["malformed"] += 1
            continue
        f["envelopes"] += 1
        value = env.get("value")
        if isinstance(value, list):
            for e in value:
                if isinstance(e, dict):
                    f["records"] += 1
                    ep = e.get("endPoint")
                    f[f"to_{ep}" if ep in BLOCKS else "unrouted"] += 1
    cols = ["lines", "envelopes", "malformed", "records", "to_training", "to_session", "to_price", "unrouted"]
    return [(fn, *[c[k] for k in cols]) for fn, c in per.items()]


def quarantine(lines):
    out = []
    for row, env in envelope_info(lines):
        line = row["line"]
        if line.strip(" \t\n\r\x0b\x0c") == "":
            reason = "empty"
        elif env is None:
            reason = "malformed"
        elif env.get("source") is None:
            reason = "no_source"
        elif env.get("value") is None:
            reason = "no_value"
        elif env.get("value") == []:
            reason = "empty_value"
        else:
            continue
        out.append((row["file_name"], row["line_no"], row["received_at"], reason))
    return out


def current_state(records):
    best = {}
    for r in records:
        ep = r["record"].get("endPoint")
        if ep not in BLOCKS:
            continue
        oid = r["record"].get(IDS[ep])
        if oid is None:
            continue
        up = instant(r["record"].get("updatedAt"))
        rank = (up is not None, up or _dt.datetime(1970, 1, 1), r["received_at"], r["file_name"], r["line_no"],
                r["record_index"])
        key = (ep, oid)
        if key not in best or rank > best[key][0]:
            rec = r["record"]
            name = rec.get("learningName") if ep == "training" else rec.get("sessionName") if ep == "session" else None
            parent = rec.get("trainingFk") if ep == "session" else rec.get("sessionFk") if ep == "price" else None
            amount = rec.get("priceAmount") if ep == "price" else None
            best[key] = (rank, (ep, oid, name, parent, amount, up))
    return [v[1] for v in best.values()]


def current_draft(current):
    blocks = []
    for ep, oid, name, parent, amount, _ in current:
        row = {"block": ep}
        if ep == "training":
            row.update(trainingObjectId=oid, learningName=name)
        elif ep == "session":
            row.update(sessionObjectId=oid, sessionName=name, trainingFk=parent)
        else:
            row.update(priceObjectId=oid, priceAmount=amount, sessionFk=parent)
        blocks.append(row)
    return learning_draft(blocks)


def price_totals(draft):
    per = {}
    for formation, fid, sid, _, pid, prix in draft:
        p = per.setdefault(fid, {"sessions": set(), "prices": 0, "total": _Dec("0.00"), "unreadable": 0})
        if sid is not None:
            p["sessions"].add(sid)
        if pid is not None:
            p["prices"] += 1
            if readable(prix):
                p["total"] += _Dec(prix.strip(" "))
            else:
                p["unreadable"] += 1
    return [(fid, len(p["sessions"]), p["prices"], p["total"].quantize(_Dec("0.01")), p["unreadable"])
            for fid, p in per.items()]


def orphans(blocks):
    t_ids = {b["trainingObjectId"] for b in blocks if b["block"] == "training"}
    s_ids = {b["sessionObjectId"] for b in blocks if b["block"] == "session"}
    out = []
    for b in blocks:
        if b["block"] == "session":
            oid, fk, parents = b["sessionObjectId"], b["trainingFk"], t_ids
        elif b["block"] == "price":
            oid, fk, parents = b["priceObjectId"], b["sessionFk"], s_ids
        else:
            continue
        reason = "null_parent" if fk is None else "no_parent" if fk not in parents else None
        if reason:
            out.append((b["block"], b["file_name"], b["line_no"], b["record_index"], oid, fk, reason))
    return out


def fanout(blocks):
    prices = Counter(b["sessionFk"] for b in blocks if b["block"] == "price" and b["sessionFk"] is not None)
    per = {}
    for b in blocks:
        if b["block"] == "training" and b["trainingObjectId"] is not None:
            per.setdefault(b["trainingObjectId"], [0, 0, 0, 0])[0] += 1
    for b in blocks:
        if b["block"] == "session" and b["trainingFk"] in per:
            p = per[b["trainingFk"]]
            pc = prices.get(b["sessionObjectId"], 0) if b["sessionObjectId"] is not None else 0
            p[1] += 1
            p[2] += pc
            p[3] += max(1, pc)
    return [(t, p[0], p[1], p[2], p[0] * (p[3] if p[1] else 1)) for t, p in per.items()]


def late_arrivals(records):
    per = {}
    for r in records:
        ep = r["record"].get("endPoint")
        if ep not in BLOCKS:
            continue
        up = instant(r["record"].get("updatedAt"))
        if up is None:
            continue
        lag = (r["received_at"] - up)
        lag_us = lag.days * 86400 * 10**6 + lag.seconds * 10**6 + lag.microseconds
        key = (ep, r["received_at"].date())
        p = per.setdefault(key, [0, 0, None])
        p[0] += 1
        p[1] += lag_us > 86400 * 10**6
        p[2] = lag_us if p[2] is None else max(p[2], lag_us)
    return [(b, d, n, late, mx // 10**6) for (b, d), (n, late, mx) in per.items()]


# ---------------------------------------------------------------- flat feed

FLAT_TAGS = {"trainingBase": "training", "training_base": "training", "training_session": "session",
             "training_price": "price"}
FLAT_ID = {"training": "objectId", "session": "sessionObjectId", "price": "priceObjectId"}


def flat_records(lines):
    out = []
    for row in lines:
        obj = parse_object(row["line"])
        if obj is None:
            continue
        out.append({**row, "record": {k: _text(v) for k, v in obj.items()}})
    return out


def flat_canonical(records):
    out = []
    for r in records:
        rec = r["record"]
        block = FLAT_TAGS.get(rec.get("endPoint"))
        if block is None:
            continue
        name = rec.get("learningName") if block == "training" else rec.get("sessionName") if block == "session" else None
        if block == "session":
            parent = rec.get("trainFk")
        elif block == "price":
            parent = rec.get("tSessFk") if "tSessFk" in rec else rec.get("tSessionFk")
        else:
            parent = None
        out.append({
            "file_name": r["file_name"], "line_no": r["line_no"], "received_at": r["received_at"],
            "block": block, "object_id": rec.get(FLAT_ID[block]), "name": name, "parent_fk": parent,
            "amount": rec.get("priceAmount") if block == "price" else None, "updatedAt": rec.get("updatedAt"),
        })
    return out


def flat_quarantine(lines):
    out = []
    for row in lines:
        line = row["line"]
        if line.strip(" \t\n\r\x0b\x0c") == "":
            out.append((row["file_name"], row["line_no"], "empty"))
            continue
        try:
            obj = _decode(line)
        except (ValueError, TypeError):
            out.append((row["file_name"], row["line_no"], "malformed"))
            continue
        if not isinstance(obj, dict):
            out.append((row["file_name"], row["line_no"], "not_object"))
            continue
        tag = _text(obj.get("endPoint"))
        if tag is None:
            reason = "no_tag"
        elif tag not in FLAT_TAGS:
            reason = "unknown_tag"
        elif obj.get(FLAT_ID[FLAT_TAGS[tag]]) is None:
            reason = "no_id"
        else:
            continue
        out.append((row["file_name"], row["line_no"], reason))
    return out


def canonical_blocks(rows):
    """Canonical rows as learning-draft blocks."""
    out = []
    for r in rows:
        b = {"block": r["block"]}
        if r["block"] == "training":
            b.update(trainingObjectId=r["object_id"], learningName=r["name"])
        elif r["block"] == "session":
            b.update(sessionObjectId=r["object_id"], sessionName=r["name"], trainingFk=r["parent_fk"])
        else:
            b.update(priceObjectId=r["object_id"], priceAmount=r["amount"], sessionFk=r["parent_fk"])
        out.append(b)
    return out


def nested_canonical(blocks):
    out = []
    for b in blocks:
        blk = b["block"]
        out.append({
            "feed": "nested", "file_name": b["file_name"], "line_no": b["line_no"],
            "record_index": b["record_index"], "block": blk, "object_id": b[IDS[blk]],
            "name": b.get("learningName") if blk == "training" else b.get("sessionName") if blk == "session" else None,
            "parent_fk": b.get("trainingFk") if blk == "session" else b.get("sessionFk") if blk == "price" else None,
            "amount": b.get("priceAmount") if blk == "price" else None,
        })
    return out


def flat_current(rows):
    best = {}
    for r in rows:
        if r["object_id"] is None:
            continue
        up = instant(r["updatedAt"])
        rank = (up is not None, up or _dt.datetime(1970, 1, 1), r["received_at"], r["file_name"], r["line_no"])
        key = (r["block"], r["object_id"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, (r["block"], r["object_id"], r["name"], r["parent_fk"], r["amount"], up))
    return [v[1] for v in best.values()]


def schema_drift(records):
    per = {}
    for r in records:
        ep = r["record"].get("endPoint")
        if ep not in BLOCKS:
            continue
        for k, v in r["record"].items():
            if k in BLOCKS[ep]:
                continue
            p = per.setdefault((ep, k), [0, None])
            p[0] += 1
            if v is not None and (p[1] is None or v.encode("utf-8") < p[1].encode("utf-8")):
                p[1] = v
    return [(b, k, n, ex) for (b, k), (n, ex) in per.items()]


def attribute_view(blocks):
    out = []
    for b in blocks:
        blk = b["block"]
        oid = b[IDS[blk]]
        if oid is None:
            continue
        for f in BLOCKS[blk]:
            if f in ("endPoint", IDS[blk]) or b.get(f) is None:
                continue
            out.append((b["file_name"], b["line_no"], b["record_index"], oid, blk, f, b[f]))
    return out


def attribute_profile(blocks):
    per = {}
    for b in blocks:
        for f in BLOCKS[b["block"]]:
            p = per.setdefault((b["block"], f), [0, 0, set(), None])
            p[0] += 1
            v = b.get(f)
            if v is not None:
                p[1] += 1
                p[2].add(v)
                p[3] = len(v) if p[3] is None else max(p[3], len(v))
    return [(b, f, n, filled, len(d), mx) for (b, f), (n, filled, d, mx) in per.items()]


def duplicates(blocks):
    per = {}
    for b in blocks:
        oid = b[IDS[b["block"]]]
        if oid is None:
            continue
        p = per.setdefault((b["block"], oid), [0, set()])
        p[0] += 1
        p[1].add(tuple(b.get(f) for f in BLOCKS[b["block"]]))
    return [(blk, oid, n, len(v)) for (blk, oid), (n, v) in per.items() if n >= 2]


def hot_keys(blocks, share=0.01):
    out = []
    for child, fk in (("session", "trainingFk"), ("price", "sessionFk")):
        rows = [b for b in blocks if b["block"] == child]
        counts = Counter(b[fk] for b in rows if b[fk] is not None)
        for k, n in counts.items():
            if n / len(rows) >= share:
                out.append((f"{child}.{fk}", k, n, n / len(rows)))
    return out


def childless(blocks):
    fks = {b["trainingFk"] for b in blocks if b["block"] == "session" and b["trainingFk"] is not None}
    return [(b["file_name"], b["line_no"], b["record_index"], b["trainingObjectId"], b["learningName"])
            for b in blocks if b["block"] == "training" and b["trainingObjectId"] not in fks]


def typed_prices(blocks):
    out = []
    for b in blocks:
        if b["block"] != "price":
            continue
        ok = readable(b["priceAmount"])
        amount = _Dec(b["priceAmount"].strip(" ")).quantize(_Dec("0.01")) if ok else None
        out.append((b["file_name"], b["line_no"], b["record_index"], b["priceObjectId"], b["priceAmount"],
                    b["sessionFk"], amount, ok))
    return out


def late_versions(records):
    rows = []
    for r in records:
        ep = r["record"].get("endPoint")
        if ep not in BLOCKS:
            continue
        oid = r["record"].get(IDS[ep])
        up = instant(r["record"].get("updatedAt"))
        if oid is None or up is None:
            continue
        rows.append((ep, oid, r["file_name"], r["line_no"], r["record_index"], up, r["received_at"]))
    by_obj = {}
    for row in rows:
        by_obj.setdefault((row[0], row[1]), []).append(row)
    out = []
    for group in by_obj.values():
        for row in group:
            earlier = [o[5] for o in group if o[6] < row[6]]
            newest = max(earlier) if earlier else None
            if newest is not None and newest > row[5]:
                out.append((*row, newest))
    return out


def controls(draft):
    out = []
    for row in draft:
        failed = []
        if row[2] is None:
            failed.append("has_session")
        if row[4] is None:
            failed.append("has_price")
        if row[4] is not None and not readable(row[5]):
            failed.append("amount_readable")
        out.append((*row, tuple(failed), not failed))
    return out

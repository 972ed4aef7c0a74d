"""Message-level jobs against a plain-Python reading of the same rules.

Each record is decoded with the standard `json` module (number tokens kept as their text) and the
rules are applied row by row, independently of the Spark column expressions. The comparison runs
over the small odd tables (nulls, copies, placeholders, broken JSON) and the smallest scale.
"""

from __future__ import annotations

import hashlib
import json
import math
import os
import re
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest

from linepulse.plans import messages
from linepulse.sources.messages import numbers_as_text

NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}.*)?$")
TOKENS = {"", "none", "null", "nan", "0", "n/a", "unknown", "unk"}
STATES = {"Closed": 0, "StandBy": 1, "Running": 2, "Setup": 3, "Stopped": 5, "Manipulation": 6,
          "Malfunction": 7, "Loading": 8}
EPOCH = datetime(1970, 1, 1)


class Num(str):
    """A JSON number token."""


def decode(value):
    if value is None or not value.lstrip().startswith("{"):
        return None
    try:
        obj = json.loads(value, parse_float=Num, parse_int=Num, parse_constant=Num)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def number(t):
    if t is None:
        return None
    t = t.strip()
    if not NUMBER.match(t):
        return None
    x = float(t)
    return x if math.isfinite(x) else None


def iso(t):
    if t is None or not ISO.match(t.strip()):
        return None
    try:
        d = datetime.fromisoformat(t.strip().replace("Z", "+00:00"))
    except ValueError:
        return None
    if d.tzinfo is not None:
        d = d.astimezone(timezone.utc).replace(tzinfo=None)
    return d


def event_time(v):
    t = text(v)
    x = number(t)
    if x is not None:
        if x > 1e12:
            return EPOCH + timedelta(milliseconds=int(x))
        if x > 1e9:
            return EPOCH + timedelta(microseconds=round(x * 1e6))
        return None
    return iso(t)


def message_time(v):
    t = text(v)
    x = number(t)
    if x is not None:
        return EPOCH + (timedelta(milliseconds=int(x)) if x > 1e11 else timedelta(microseconds=round(x * 1e6)))
    return iso(t)


def is_token(v):
    t = text(v)
    if t is None:
        return True
    return all(p.strip() in TOKENS for p in t.strip().lower().split("|"))


def clean(v):
    return None if is_token(v) else text(v).strip()


def nonempty(v):
    t = text(v)
    return t.strip() if t is not None and t.strip() != "" else None


def as_int(v):
    x = number(text(v))
    return int(x) if x is not None and x == math.floor(x) and abs(x) < 2**31 else None


def plain(v):
    t = text(v)
    if t is None:
        return "None"
    x = number(t)
    return str(int(x)) if x is not None and x == math.floor(x) else t.strip()


def items(d, name):
    v = d.get(name)
    return v if isinstance(v, list) else []


def first_out(d):
    outs = items(d, "outVals")
    return outs[0] if outs and isinstance(outs[0], dict) else {}


def customer(rec, d):
    for v in (rec["msg_key"], d.get("customer"), d.get("cust"), first_out(d).get("cust")):
        if not is_token(v):
            return text(v).strip()
    return "UNKNOWN_CUSTOMER"


def ingest_customer(rec, d):
    for v in (rec["msg_key"], d.get("customer"), d.get("cust"), first_out(d).get("cust")):
        if nonempty(v) is not None:
            return nonempty(v)
    return None


def product(d):
    for p in items(d, "prodList"):
        if isinstance(p, dict) and nonempty(p.get("stNo")) is not None:
            return p
    return None


def out_times(d):
    return [t for t in (event_time(o.get("measDt")) for o in items(d, "outVals") if isinstance(o, dict)) if t]


def rejection(rec, d):
    if d is None:
        return "unparsable"
    if ingest_customer(rec, d) is None:
        return "no_customer"
    if not (items(d, "outVals") or items(d, "inVars") or items(d, "prodList")):
        return "no_lists"
    if "plId" in d and d["plId"] is None:
        return "null_plant"
    if message_time(d.get("crDt")) is None:
        return "no_date"
    return None


def valid(rec, d):
    return (d is not None and ingest_customer(rec, d) is not None
            and bool(items(d, "outVals") or items(d, "inVars") or items(d, "prodList"))
            and not ("plId" in d and d["plId"] is None))


def records(base: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(base, "machine_messages.parquet"))


def distinct(base: str) -> list[dict]:
    df = records(base).drop_duplicates(["topic_partition", "topic_offset"])
    out = []
    for rec in df.to_dict("records"):
        rec["d"] = decode(rec["msg_value"])
        out.append(rec)
    return out


def objects(base: str) -> list[dict]:
    return [r for r in distinct(base) if r["d"] is not None]


def key(r):
    return int(r["topic_partition"]), int(r["topic_offset"])


def utc(ts):
    ts = pd.Timestamp(ts)
    return ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts


# ---- the rules, one function per job --------------------------------------------------------

def expect_event_time(base):
    out = []
    for r in objects(base):
        meas = out_times(r["d"])
        cr = event_time(r["d"].get("crDt"))
        t, src = (max(meas), "measDt") if meas else (cr, "crDt") if cr else (None, "none")
        out.append((*key(r), t, src))
    return out


def expect_state_code(base):
    out = []
    for r in objects(base):
        st = text(r["d"].get("mcSt"))
        out.append((*key(r), st, STATES.get(st, -1) if st is not None else -1))
    return out


def expect_identity(base):
    out = []
    for r in objects(base):
        d = r["d"]
        cust = customer(r, d)
        ids = ["" if nonempty(d.get(n)) is None else plain(d.get(n)) for n in ("wcId", "wsId")]
        p = product(d)
        op = text(d.get("opTc"))
        out.append((*key(r), cust, f"{cust}:WC{ids[0]}:WS{ids[1]}", nonempty(p.get("stNo")) if p else None,
                    as_int(d.get("joOpId")), clean(d.get("joRef")), clean(d.get("refNo")),
                    op.strip() if op is not None else None))
    return out


def decimal(raw, is_number):
    if raw is None:
        return None
    if is_number:
        return number(raw)
    return number(raw.strip().replace(",", "."))


def expect_value_parse(base):
    out = []
    for r in objects(base):
        for side, lst, field in (("out", "outVals", "cntRead"), ("in", "inVars", "genReadVal")):
            for i, e in enumerate(items(r["d"], lst)):
                v = e.get(field) if isinstance(e, dict) else None
                raw = text(v)
                val = decimal(raw, isinstance(v, Num))
                out.append((*key(r), side, i, raw, val, raw is not None and val is None))
    return out


def expect_stable_id(base):
    out = []
    for r in objects(base):
        d = r["d"]
        for i, e in enumerate(items(d, "outVals")):
            e = e if isinstance(e, dict) else {}
            code = nonempty(e.get("unqCd"))
            if code is None:
                parts = [customer(r, d), plain(d.get("wsId")), "out", plain(e.get("eqId")), plain(e.get("measDt"))]
                code = "evt_" + hashlib.sha1("|".join(parts).encode()).hexdigest()
            out.append((*key(r), i, code))
    return out


def expect_corrupt(base):
    return [(*key(r), utc(r["kafka_ts"]), len(r["msg_value"] or ""), r["msg_value"])
            for r in distinct(base) if r["d"] is None]


def expect_quarantine(base):
    out = []
    for r in distinct(base):
        why = rejection(r, r["d"])
        if why:
            out.append((*key(r), utc(r["kafka_ts"]), why, r["msg_value"]))
    return out


def expect_rates(base):
    per = {}
    for rec in records(base).to_dict("records"):
        d = decode(rec["msg_value"])
        ts = utc(rec["kafka_ts"])
        m = ts.floor("min")
        acc = per.setdefault(m, [0, 0, 0, 0])
        acc[0] += 1
        if d is not None:
            acc[1] += 1
            acc[2] += len(items(d, "outVals")) + len(items(d, "inVars"))
            t = message_time(d.get("crDt"))
            if t is not None and t < ts - timedelta(seconds=60):
                acc[3] += 1
    return [(m, *v) for m, v in per.items()]


def expect_production(base):
    groups = {}
    for r in objects(base):
        d = r["d"]
        p = product(d)
        t = message_time(d.get("crDt"))
        q = number(text(p.get("qty"))) if p else None
        if p is None or q is None or t is None or q < 0:
            continue
        g = groups.setdefault((as_int(d.get("wsId")), nonempty(p.get("stNo"))), [])
        g.append((q, t))
    return [(ws, st, sum(q for q, _ in v), len(v), sum(q for q, _ in v) / len(v), min(t for _, t in v),
             max(t for _, t in v)) for (ws, st), v in groups.items()]


def expect_id_coverage(base):
    groups = {}
    for r in objects(base):
        d = r["d"]
        g = groups.setdefault((customer(r, d), as_int(d.get("wsId"))), [])
        g.append((clean(d.get("refNo")) is not None, clean(d.get("joRef")) is not None,
                  clean(d.get("joOpId")) is not None))
    return [(c, ws, len(v), *[sum(x[i] for x in v) / len(v) for i in range(3)]) for (c, ws), v in groups.items()]


def expect_sessions(base, gap=900):
    groups = {}
    for r in objects(base):
        d = r["d"]
        meas = out_times(d)
        t = max(meas) if meas else event_time(d.get("crDt"))
        ws = as_int(d.get("wsId"))
        if ws is None or t is None:
            continue
        groups.setdefault((customer(r, d), ws), []).append((utc(r["kafka_ts"]), *key(r), t))
    out = []
    for (_, ws), v in groups.items():
        v.sort(key=lambda x: x[:3])
        top, no, start = None, -1, None
        for ts, p, o, t in v:
            if top is None or t > top + timedelta(seconds=gap):
                no, start = no + 1, t
            top = t if top is None else max(top, t)
            out.append((p, o, ws, no, start))
    return out


def expect_segments(base):
    groups = {}
    for r in objects(base):
        d = r["d"]
        meas = out_times(d)
        t = max(meas) if meas else event_time(d.get("crDt"))
        ws = as_int(d.get("wsId"))
        if ws is None or t is None:
            continue
        for strategy, field in (("REFNO", "refNo"), ("JOREF", "joRef"), ("JOOP", "joOpId")):
            ident = clean(d.get(field))
            if ident is not None:
                groups.setdefault((customer(r, d), ws, strategy), []).append((utc(r["kafka_ts"]), *key(r), t, ident))
    out = []
    for (_, ws, strategy), v in groups.items():
        v.sort(key=lambda x: x[:3])
        segs = []
        for *_, t, ident in v:
            if segs and segs[-1][0] == ident:
                segs[-1][1] += 1
            else:
                segs.append([ident, 1, t])
        for no, (ident, n, start) in enumerate(segs, 1):
            nxt = segs[no][2] if no < len(segs) else None
            out.append((ws, strategy, no, ident, n, start, (nxt - start).total_seconds() if nxt else None))
    return out


def expect_gates(base, deny=(3,)):
    out = []
    for r in distinct(base):
        d = r["d"]
        if not valid(r, d):
            continue
        st = text(d.get("prSt"))
        reason = ("denied_plant" if as_int(d.get("plId")) in deny
                  else "not_production" if st is None or st.strip().upper() != "PRODUCTION" else None)
        out.append((*key(r), as_int(d.get("wsId")), reason is None, reason))
    return out


def folders():
    base = os.environ["TEST_DATA_DIR"]
    return [os.path.join(base, "odd"), os.path.join(base, "sf0.001")]


def test_number_tokens_keep_their_text(spark):
    """Made-up messages: numbers in strings stay, and broken messages stay broken."""
    cases = {
        '{"a":1.0000,"b":[-2e+3, 0 ],"c":"x: 5, \\" 7,"}': '{"a":"1.0000","b":["-2e+3", "0" ],"c":"x: 5, \\" 7,"}',
        '{"a":01}': '{"a":01}', '{"a":1': '{"a":1', '{"a": -x, "b":2}': '{"a": -x, "b":"2"}', "": "",
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.n for r in df.select("t", numbers_as_text(df.t).alias("n")).collect()}
    assert got == cases

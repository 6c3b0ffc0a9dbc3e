"""A deliberately naive, single-process replay of the daily load job, used to
check the Spark implementation: every file is normalised row by row in
Python, and loads are applied one after another to an in-memory current
state, mutating history rows in place.  Only for small test data."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import regex

REQUIRED = ["id_cliente", "date", "product", "type", "fund", "amount", "description", "commercial_name"]
DATA = ["client_id", "date", "product", "type", "fund", "amount", "description", "commercial_name"]
KEY = ["client_id", "date", "product", "fund", "type"]

_EDGE = regex.compile(r"^\p{Zs}+|\p{Zs}+$")
_RUN = regex.compile(r"[ \t\n\r\f]+")


def clean(x):
    if x is None:
        return None
    y = _RUN.sub(" ", _EDGE.sub("", x))
    return y or None


def parse_date(x):
    c = clean(x)
    if c is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", c)
    if m:
        y, mo, d = int(m[1]), int(m[2]), int(m[3])
    else:
        m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", c)
        if not m:
            return None
        d, mo, y = int(m[1]), int(m[2]), int(m[3])
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def money(x):
    if x is None:
        return None
    return Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def normalise(row, aliases):
    t = clean(row["type"])
    f = clean(row["fund"])
    return (clean(row["id_cliente"]), parse_date(row["date"]), clean(row["product"]),
            aliases.get(t.lower()) if t else None, f.lower() if f else None, money(row["amount"]),
            clean(row["description"]), clean(row["commercial_name"]))


def read(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def replay(folder):
    """Return (attempts, history, current) of the load job over ``folder``.

    Row identities are (normalised tuple, copy number)."""
    aliases = {r["alias"]: r["canonical"] for r in read(folder, "type_alias")}
    rules = sorted(read(folder, "quality_rule"), key=lambda r: r["rule_order"])
    landing = read(folder, "landing_file")
    raw_by_file = defaultdict(list)
    for r in read(folder, "snapshot_movement"):
        raw_by_file[r["file_name"]].append(r)

    def content(f):
        return Counter(tuple(r[c] for c in REQUIRED) for r in raw_by_file[f])

    def staged(f):
        declared = set(next(x for x in landing if x["file_name"] == f)["declared_columns"])
        rows = []
        seen = Counter()
        for r in raw_by_file[f]:
            r = {c: (r[c] if c in declared else None) for c in REQUIRED}
            n = normalise(r, aliases)
            seen[n] += 1
            rows.append((n, seen[n]))
        return rows

    def snap_date(f):
        ds = [n[1] for n, _ in staged(f) if n[1] is not None]
        return max(ds) if ds else None

    loaded = []          # contents of successful loads
    last = None
    load_id = 0
    attempts = []
    current = {}         # identity -> valid_from
    history = []         # dicts
    for t in sorted({x["landed_at"] for x in landing}):
        visible = [x for x in landing if x["landed_at"] <= t and (x["removed_at"] is None or x["removed_at"] > t)]
        visible.sort(key=lambda x: (x["landed_at"], x["file_name"]))
        pending = []
        for x in visible:
            c = content(x["file_name"])
            if any(c == l for l in loaded) or any(c == content(p["file_name"]) for p in pending):
                continue
            pending.append(x)
        pending.sort(key=lambda x: (snap_date(x["file_name"]) is None, snap_date(x["file_name"]) or dt.date.min,
                                    x["file_name"]))
        for x in pending:
            load_id += 1
            f = x["file_name"]
            s = snap_date(f)
            if any(c not in x["declared_columns"] for c in REQUIRED):
                attempts.append((load_id, f, s, "FAILED", ["required_columns"]))
                break
            rows = staged(f)
            failed = []
            for rule in rules:
                if rule["scope"] == "file":
                    if rule["check_kind"] == "not_empty":
                        bad = len(rows) == 0
                    else:
                        bad = last is not None and (s is None or s <= last)
                    if bad and rule["severity"] == "ERROR":
                        failed.append(rule["rule_name"])
                elif rows and rule["severity"] == "ERROR":
                    i = DATA.index(rule["column_name"])
                    if any(n[i] is None for n, _ in rows):
                        failed.append(rule["rule_name"])
            if failed:
                attempts.append((load_id, f, s, "FAILED", sorted(failed)))
                break
            snap = {ident for ident in rows}
            appeared = [i for i in rows if i not in current]
            vanished = [i for i in current if i not in snap]
            by_key = defaultdict(lambda: ([], []))
            for i in vanished:
                by_key[tuple(i[0][DATA.index(k)] for k in KEY)][0].append(i)
            for i in appeared:
                by_key[tuple(i[0][DATA.index(k)] for k in KEY)][1].append(i)
            partner = {}
            for key, (old, new) in by_key.items():
                if None not in key and len(old) == 1 and len(new) == 1:
                    partner[new[0]] = old[0]
                    partner[old[0]] = new[0]
            for h in history:
                if h["valid_to"] is None and (
                        (h["operation"] != "DELETE" and h["id"] in vanished)
                        or (h["operation"] == "DELETE" and h["id"] in appeared)):
                    h["valid_to"] = s
            for i in appeared:
                op = "UPDATE" if i in partner else "INSERT"
                history.append({"id": i, "prev": partner.get(i), "operation": op, "valid_from": s,
                                "valid_to": None, "load_id": load_id})
            for i in vanished:
                if i not in partner:
                    history.append({"id": i, "prev": None, "operation": "DELETE", "valid_from": s,
                                    "valid_to": None, "load_id": load_id})
            for i in vanished:
                del current[i]
            for i in appeared:
                current[i] = s
            pairs = sum(1 for i in appeared if i in partner)
            attempts.append((load_id, f, s, "SUCCESS", [], len(rows), len(appeared) - pairs, pairs,
                             len(vanished) - pairs, len(rows) - len(appeared)))
            loaded.append(content(f))
            last = s
    return attempts, history, current

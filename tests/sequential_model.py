"""Plain one-command-at-a-time models used as brute-force references in tests.

These follow the written rules directly: commands are applied strictly in
``seq`` order to in-memory dictionaries. They are only fit for the small test
tables; the library computes the same results set-at-a-time on Spark.
"""

from __future__ import annotations

import datetime as dt

WS = "\t\n\x0b\f\r \u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000\ufeff"
ACTIVE = ("queued", "printing")


def js_trim(s):
    return "" if s is None else s.strip(WS)


def utf16_prefix(s: str, n: int) -> str:
    units = s.encode("utf-16-le")
    if len(units) <= 2 * n:
        return s
    return units[: 2 * n].decode("utf-16-le", errors="replace")


def reason_of(r):
    return utf16_prefix(js_trim(r), 500)


def team_ok(cmd_team, stored):
    t = js_trim(cmd_team)
    return t != "" and stored is not None and t.lower() == stored.lower()


def replay(commands, bookings, cnc, slots, printers):
    """Final (kind, id) -> (status, printer_id, reject_reason, completed_at, collected_at), and applied completions."""
    seen = set()
    cmds = []
    for c in sorted(commands, key=lambda c: c["seq"]):
        if c["seq"] in seen:
            continue
        seen.add(c["seq"])
        cmds.append(c)
    P = {p["id"]: dict(p) for p in printers}
    B = {b["id"]: dict(b) for b in bookings}
    C = {c["id"]: dict(c) for c in cnc}
    S = {s["id"]: dict(s) for s in slots}
    completions = {}
    collections = {}
    for c in cmds:
        kind, action, i = c["kind"], c["action"], c["id"]
        if kind == "printer":
            pid = c["printer_id"]
            if pid not in P:
                continue
            if action == "available":
                P[pid]["status"] = "available"
            elif action == "maintenance":
                r = reason_of(c["reason"])
                if r == "":
                    continue
                P[pid]["status"] = "maintenance"
                for b in B.values():
                    if b["printer_id"] == pid and b["status"] in ACTIVE:
                        b["status"] = "rejected"
                        b["reject_reason"] = r
        elif kind == "print":
            b = B.get(i)
            if b is None:
                continue
            if action == "assign":
                pid = c["printer_id"]
                if pid is not None and pid > 0 and pid in P and P[pid]["status"] != "maintenance" and b["status"] in ACTIVE:
                    b["printer_id"] = pid
            elif action == "start":
                pid = b["printer_id"]
                if b["status"] == "queued" and pid is not None and pid in P and P[pid]["status"] != "maintenance":
                    b["status"] = "printing"
            elif action == "complete":
                if b["status"] in ACTIVE:
                    b["status"] = "completed"
                    b["completed_at"] = c["ts"]
                    completions[("print", i)] = (c["seq"], c["ts"])
            elif action == "reject":
                r = reason_of(c["reason"])
                if r != "" and b["status"] in ACTIVE:
                    b["status"] = "rejected"
                    b["reject_reason"] = r
            elif action == "collect":
                if b["status"] == "completed" and b["collected_at"] is None:
                    b["collected_at"] = c["ts"]
                    collections.setdefault(("print", i), []).append(c["ts"])
            elif action == "cancel":
                if b["status"] == "queued" and team_ok(c["team"], b["team"]):
                    del B[i]
        elif kind == "cnc":
            j = C.get(i)
            if j is None:
                continue
            if action == "complete" and j["status"] == "queued":
                j["status"] = "completed"
                j["completed_at"] = c["ts"]
                completions[("cnc", i)] = (c["seq"], c["ts"])
            elif action == "reject" and j["status"] == "queued" and reason_of(c["reason"]) != "":
                j["status"] = "rejected"
                j["reject_reason"] = reason_of(c["reason"])
            elif action == "collect" and j["status"] == "completed":
                j["status"] = "collected"
                j["collected_at"] = c["ts"]
                collections.setdefault(("cnc", i), []).append(c["ts"])
        elif kind == "slot":
            s = S.get(i)
            if s is None:
                continue
            if action == "complete" and s["status"] == "booked":
                s["status"] = "completed"
            elif action == "admin_cancel" and s["status"] == "booked":
                s["status"] = "cancelled"
            elif action == "cancel" and s["status"] == "booked" and team_ok(c["team"], s["team"]):
                s["status"] = "cancelled"
            elif action == "delete" and s["file_path"] is None:
                del S[i]
    final = {}
    for b in B.values():
        final[("print", b["id"])] = (b["status"], b["printer_id"], b["reject_reason"], b["completed_at"], b["collected_at"])
    for j in C.values():
        final[("cnc", j["id"])] = (j["status"], None, j["reject_reason"], j["completed_at"], j["collected_at"])
    for s in S.values():
        final[("slot", s["id"])] = (s["status"], None, None, None, None)
    return final, completions, collections


def overdue(completions, collections, as_of: dt.datetime):
    out = set()
    for key, (seq, ts) in completions.items():
        due = ts + dt.timedelta(hours=48)
        if due > as_of:
            continue
        if any(t <= due for t in collections.get(key, [])):
            continue
        out.add((key[0], key[1], ts, due, seq))
    return out

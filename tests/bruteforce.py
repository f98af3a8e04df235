"""Straightforward single-process versions of the save-log jobs, used as test oracles.

These read the Parquet files with pyarrow and apply the rules literally: decide
each request, then apply the accepted ones one by one in log order. They share
no code with the library.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import pyarrow.parquet as pq

MODES = {"overwrite", "append", "overwrite_partitions"}
NAME = re.compile(r"[A-Za-z0-9_]+")
SIMPLE = {"integer": "int", "long": "bigint", "short": "smallint", "byte": "tinyint"}


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def canonical(t):
    if isinstance(t, str):
        return t
    kind = t["type"]
    if kind == "struct":
        return ("struct", tuple(sorted((f["name"], canonical(f["type"])) for f in t["fields"])))
    if kind == "array":
        return ("array", canonical(t["elementType"]))
    if kind == "map":
        return ("map", canonical(t["keyType"]), canonical(t["valueType"]))
    return json.dumps(t, sort_keys=True)


def simple(t) -> str:
    if isinstance(t, str):
        return SIMPLE.get(t, t)
    kind = t["type"]
    if kind == "struct":
        return "struct<" + ",".join(f"{f['name']}:{simple(f['type'])}" for f in t["fields"]) + ">"
    if kind == "array":
        return f"array<{simple(t['elementType'])}>"
    return f"map<{simple(t['keyType'])},{simple(t['valueType'])}>"


def field_diffs(stored: list, incoming: list, prefix: str = "") -> list[tuple]:
    out = []
    s_by = {f["name"]: f for f in stored}
    i_by = {f["name"]: f for f in incoming}
    for name, sf in s_by.items():
        path = prefix + name
        inf = i_by.get(name)
        if inf is None:
            out.append((path, "missing", simple(sf["type"]), None))
        elif isinstance(sf["type"], dict) and sf["type"]["type"] == "struct" and isinstance(inf["type"], dict) \
                and inf["type"]["type"] == "struct":
            out.extend(field_diffs(sf["type"]["fields"], inf["type"]["fields"], path + "."))
        elif canonical(sf["type"]) != canonical(inf["type"]):
            out.append((path, "type", simple(sf["type"]), simple(inf["type"])))
    for name, inf in i_by.items():
        if name not in s_by:
            out.append((prefix + name, "extra", None, simple(inf["type"])))
    return out


@dataclass
class Decision:
    request: dict
    table_id: int | None
    reason: str | None


@dataclass
class Log:
    dbs: list
    defs: list
    runs: list
    requests: list
    landed: list
    files: list
    defs_by_id: dict = field(default_factory=dict)


def read_log(folder: str) -> Log:
    log = Log(*(load(folder, n) for n in ("warehouse_dbs", "table_defs", "job_runs", "save_requests",
                                           "landed_rows", "storage_files")))
    log.defs_by_id = {d["table_id"]: d for d in log.defs}
    return log


def decide(log: Log) -> dict[int, Decision]:
    first = {}
    for r in log.requests:
        first.setdefault(r["request_id"], r)
    dbs = {d["db_name"].lower(): d for d in log.dbs}
    targets = {(d["db_name"].lower(), d["table_name"].lower()): d for d in log.defs}
    out = {}
    for rid, r in first.items():
        target = targets.get((r["db_name"].lower(), r["table_name"].lower()))
        mode, fmt = r["write_mode"], r["write_format"]
        db = dbs.get(r["db_name"].lower())
        if not (NAME.fullmatch(r["db_name"]) and NAME.fullmatch(r["table_name"])):
            reason = "bad_name"
        elif mode is not None and mode not in MODES:
            reason = "bad_mode"
        elif fmt is not None and fmt != "parquet":
            reason = "bad_format"
        elif r["num_files"] is not None and r["num_files"] < 1:
            reason = "bad_file_count"
        elif db is None or (db["dropped_ts"] is not None and db["dropped_ts"] <= r["requested_ts"]):
            reason = "no_database"
        elif target is None:
            reason = "no_table"
        elif canonical(json.loads(r["incoming_schema_json"])) != canonical(json.loads(target["schema_json"])):
            reason = "schema_mismatch"
        elif r["partition_cols"] is not None and list(r["partition_cols"]) != list(target["partition_cols"]):
            reason = "partition_mismatch"
        elif mode == "overwrite_partitions" and not target["partition_cols"]:
            reason = "unpartitioned_target"
        else:
            reason = None
        out[rid] = Decision(r, target["table_id"] if target else None, reason)
    return out


def stored(row: dict, parts: list) -> dict:
    row = dict(row)
    for c in parts:
        if row.get(c) == "":
            row[c] = None
    return row


def pkey(row: dict, parts: list) -> tuple:
    return tuple(row[c] for c in parts)


def accepted_in_order(decisions: dict[int, Decision]) -> list[Decision]:
    accepted = [v for v in decisions.values() if v.reason is None]
    return sorted(accepted, key=lambda v: (v.request["requested_ts"], v.request["request_id"]))


class Replayer:
    """Applies accepted requests one at a time and remembers what each overwrite removed."""

    def __init__(self, log: Log, decisions: dict[int, Decision]):
        self.log = log
        self.rows_by_request = defaultdict(list)
        for row in log.landed:
            self.rows_by_request[row["request_id"]].append(row)
        self.pending = accepted_in_order(decisions)
        self.position = 0
        self.state = defaultdict(list)
        self.last = {}
        self.losses = {}

    def apply_until(self, instant=None) -> None:
        while self.position < len(self.pending):
            v = self.pending[self.position]
            if instant is not None and v.request["requested_ts"] > instant:
                return
            self.position += 1
            tid = v.table_id
            parts = list(self.log.defs_by_id[tid]["partition_cols"])
            mode = v.request["write_mode"] or "overwrite"
            new = [stored(r, parts) for r in self.rows_by_request[v.request["request_id"]]]
            before = self.state[tid]
            if mode == "append":
                self.state[tid] = before + new
            elif mode == "overwrite":
                self.losses[v.request["request_id"]] = (tid, len(before), len(new))
                self.state[tid] = new
            else:
                keys = {pkey(r, parts) for r in new}
                kept = [r for r in before if pkey(r, parts) not in keys]
                self.losses[v.request["request_id"]] = (tid, len(before) - len(kept), len(new))
                self.state[tid] = kept + new
            self.last[tid] = v.request["request_id"]


REPLAY_FIELDS = ("request_id", "row_seq", "entity_key", "business_date", "region_code", "amount")


def final_rows(replayer: Replayer) -> Counter:
    out = Counter()
    for tid, rows in replayer.state.items():
        for r in rows:
            out[(tid,) + tuple(r[c] for c in REPLAY_FIELDS)] += 1
    return out

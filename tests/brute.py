"""Plain-Python models of the content checks, for comparison with the Spark jobs.

They read the small test tables whole on the driver, so they are only for tests.
"""

from __future__ import annotations

import csv
import io
import statistics
from collections import Counter, defaultdict

BOM = "﻿"


def _fields(text: str) -> list[list[str]]:
    out = []
    for fields in csv.reader(io.StringIO(text, newline=""), strict=False):
        # An empty or white-space-only line is not a record.
        if not fields or (len(fields) == 1 and (fields[0] == "" or fields[0].isspace())):
            continue
        out.append(fields)
    return out


class Model:
    """The tables of one folder, with data files, headers, records and manifests worked out."""

    def __init__(self, spark, base):
        def read(name):
            return spark.read.parquet(f"{base}/{name}.parquet").collect()

        self.feeds = {r["subjob_id"]: r.asDict() for r in read("feed_config")}
        objects = read("landing_objects")
        lines = defaultdict(list)
        for r in read("object_lines"):
            lines[r["object_key"]].append((r["line_no"], r["line"]))
        self.listed = defaultdict(list)
        by_folder = defaultdict(list)
        for o in objects:
            key = o["object_key"]
            if "/" in key:
                folder, name = key.rsplit("/", 1)
                if name:
                    by_folder[folder].append((name, o.asDict()))
        for sid, f in self.feeds.items():
            self.listed[sid] = by_folder.get(f["source_folder"], [])
        self.data = {}
        self.triggers = {}
        for sid, f in self.feeds.items():
            for name, o in self.listed[sid]:
                if name.endswith(f["trigger_extension"]):
                    self.triggers.setdefault(sid, []).append((name, o))
                elif name.endswith(f["source_extension"]):
                    ordered = [t for _, t in sorted(lines.get(o["object_key"], []))]
                    self.data[(sid, name)] = (o, ordered)

    def header(self, key):
        _, ordered = self.data[key]
        if not ordered:
            return None, None
        raw = ordered[0]
        line = raw[:-1] if raw.endswith("\r") else raw
        line = line[1:] if line.startswith(BOM) else line
        parsed = next(csv.reader(io.StringIO(line, newline=""), strict=False), [])
        return "|".join(parsed), raw

    def records(self, key):
        _, ordered = self.data[key]
        cleaned = [t[:-1] if t.endswith("\r") else t for t in ordered]
        return _fields("\n".join(cleaned[1:])) if len(cleaned) > 1 else []

    def row_cnt(self, key):
        return len(self.records(key))

    def manifest(self, sid):
        if sid not in self.triggers:
            return None
        name, obj = max(self.triggers[sid], key=lambda t: t[0])
        return name, obj

    def check_headers(self):
        out = Counter()
        for sid in self.feeds:
            keys = [k for k in self.data if k[0] == sid]
            if not keys:
                out[(sid, None, None, False)] += 1
            for key in keys:
                header, _ = self.header(key)
                out[(sid, key[1], header, header is not None and header == self.feeds[sid]["headers"])] += 1
        return out

    def header_variants(self):
        groups = defaultdict(list)
        for key in self.data:
            header, raw = self.header(key)
            groups[(key[0], header)].append((key[1], raw))
        out = Counter()
        for (sid, header), files in groups.items():
            first = min(files)[1] if header is not None else None
            out[(sid, header, len(files), header is not None and header == self.feeds[sid]["headers"], first)] += 1
        return out

    def duplicate_records(self):
        out = Counter()
        for key in self.data:
            seen = defaultdict(list)
            for no, fields in enumerate(self.records(key), start=1):
                seen[tuple(fields)].append(no)
            for nos in seen.values():
                if len(nos) > 1:
                    out[(key[0], key[1], min(nos), len(nos))] += 1
        return out

    def ragged_records(self):
        out = Counter()
        for key in self.data:
            expected = len(self.feeds[key[0]]["headers"].split("|"))
            for no, fields in enumerate(self.records(key), start=1):
                if len(fields) != expected:
                    out[(key[0], key[1], no, len(fields), expected)] += 1
        return out

    def record_volume_by_feed(self):
        out = Counter()
        for sid in self.feeds:
            keys = [k for k in self.data if k[0] == sid]
            counts = [self.row_cnt(k) for k in keys]
            size = sum(self.data[k][0]["size_bytes"] for k in keys)
            out[(sid, len(keys), sum(counts), size, sum(1 for c in counts if c == 0))] += 1
        return out

    def record_count_outliers(self, k=5.0):
        out = Counter()
        for sid in self.feeds:
            keys = [key for key in self.data if key[0] == sid]
            if len(keys) < 5:
                continue
            counts = {key: self.row_cnt(key) for key in keys}
            med = float(statistics.median(counts.values()))
            mad = float(statistics.median(abs(c - med) for c in counts.values()))
            for key, c in counts.items():
                dev = abs(c - med)
                if (mad > 0 and dev > k * mad) or (mad == 0 and c != med):
                    out[(sid, key[1], c, med, mad, round(dev / mad, 9) if mad > 0 else None)] += 1
        return out


def manifest_entries(model: Model, spark, base):
    """Each feed's manifest entries: {(sid, file_name): declared_cnt}, from the last trigger by name."""
    import re

    lines = {}
    for r in spark.read.parquet(f"{base}/object_lines.parquet").collect():
        lines.setdefault(r["object_key"], []).append((r["line_no"], r["line"]))
    out = {}
    for sid in model.feeds:
        found = model.manifest(sid)
        if found is None:
            continue
        _, obj = found
        for _, raw in sorted(lines.get(obj["object_key"], [])):
            text = raw[:-1] if raw.endswith("\r") else raw
            if text.strip() == "" or text.isspace():
                continue
            parts = text.split("|")
            count = parts[1].strip(" ") if len(parts) > 1 else None
            value = int(count) if count is not None and re.fullmatch(r"[+-]?[0-9]+", count) else None
            out[(sid, parts[0])] = value
    return out


def reconcile_counts(model: Model, spark, base):
    entries = manifest_entries(model, spark, base)
    out = Counter()
    for sid in model.feeds:
        keys = [k for k in model.data if k[0] == sid]
        if not keys:
            out[(sid, None, False, "NO_DATA_FILES", None, None)] += 1
        elif model.manifest(sid) is None:
            out[(sid, None, False, "NO_MANIFEST", None, None)] += 1
        else:
            for key in keys:
                cnt = model.row_cnt(key)
                if key not in entries:
                    reason, declared = "NOT_IN_MANIFEST", None
                else:
                    declared = entries[key]
                    reason = "BAD_MANIFEST_COUNT" if declared is None else ("COUNT_OK" if declared == cnt else "COUNT_MISMATCH")
                out[(sid, key[1], reason == "COUNT_OK", reason, declared, cnt)] += 1
    return out


def duplicate_deliveries(model: Model):
    groups = defaultdict(list)
    for (sid, name), (obj, ordered) in model.data.items():
        if obj["size_bytes"] > 0:
            groups[(sid, tuple(ordered))].append(name)
    out = Counter()
    for (sid, _), names in groups.items():
        if len(names) >= 2:
            for name in names:
                out[(sid, name, min(names), len(names))] += 1
    return out

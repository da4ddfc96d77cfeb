"""A plain-Python parser of landed responses, used as an independent check of
the Spark parser: json and csv from the standard library, one file at a time."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import re

DAILY_MEASURES = ["tempmax", "tempmin", "temp", "feelslike", "dew", "humidity", "precip", "precipprob",
                  "windgust", "windspeed", "winddir", "pressure", "cloudcover", "visibility",
                  "solarradiation", "uvindex", "snow", "snowdepth"]
ALIASES = {"tempmin": "temp_min", "tempmax": "temp_max", "windspeed": "wind_speed",
           "solarradiation": "solar_radiation", "cloudcover": "cloud"}


def parse_date(text):
    if text is None:
        return None
    t = str(text).strip()
    for pat, fmt in ((r"^\d{4}-\d{2}-\d{2}$", "%Y-%m-%d"), (r"^\d{4}/\d{2}/\d{2}$", "%Y/%m/%d")):
        if re.match(pat, t):
            try:
                return dt.datetime.strptime(t, fmt).date()
            except ValueError:
                return None
    return None


def parse_clock(day, text):
    if day is None or text is None or not re.match(r"^\d{2}:\d{2}:\d{2}$", str(text).strip()):
        return None
    try:
        t = dt.datetime.strptime(str(text).strip(), "%H:%M:%S").time()
    except ValueError:
        return None
    return dt.datetime.combine(day, t)


def num(v):
    if v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    try:
        return float(str(v).strip()) if str(v).strip() else None
    except ValueError:
        return None


def daily_rows(files):
    out = []
    for f in files:
        if f["kind"] != "daily" or f["http_status"] != 200:
            continue
        base = {"file_id": f["file_id"], "station_id": f["station_id"], "landed_at": f["landed_at"]}
        if f["format"] == "json":
            try:
                days = json.loads(f["body"]).get("days") or []
            except ValueError:
                continue
            recs = []
            for d in days:
                r = {m: num(d.get(m)) for m in DAILY_MEASURES}
                r["pressure"] = num(d.get("pressure")) if d.get("pressure") is not None else num(d.get("sealevelpressure"))
                r.update(raw=d.get("datetime"), sunrise=d.get("sunrise"), sunset=d.get("sunset"),
                         conditions=d.get("conditions"), icon=d.get("icon"), source=d.get("source"))
                recs.append(r)
        else:
            lines = [ln for ln in f["body"].splitlines()]
            header = [h.strip() for h in lines[0].split(",")]
            recs = []
            for row in csv.reader(io.StringIO("\n".join(ln for ln in lines[1:] if ln.strip()))):
                vals = {h: (v if v != "" else None) for h, v in zip(header, row)}

                def get(name):
                    if name in header:
                        return vals.get(name)
                    return vals.get(ALIASES.get(name, ""), None)
                r = {m: num(get(m)) for m in DAILY_MEASURES}
                r["pressure"] = num(get("pressure")) if get("pressure") is not None else num(get("sealevelpressure"))
                r.update(raw=get("datetime"), sunrise=get("sunrise"), sunset=get("sunset"),
                         conditions=get("conditions"), icon=get("icon"), source=get("source"))
                recs.append(r)
        for r in recs:
            day = parse_date(r.pop("raw"))
            if day is None:
                continue
            r["sunrise"] = parse_clock(day, r["sunrise"])
            r["sunset"] = parse_clock(day, r["sunset"])
            out.append({**base, "datetime": day, **r})
    return out


def hourly_rows(files):
    out = []
    for f in files:
        if f["kind"] != "hourly" or f["http_status"] != 200:
            continue
        base = {"file_id": f["file_id"], "station_id": f["station_id"], "landed_at": f["landed_at"]}
        recs = []
        if f["format"] == "json":
            try:
                days = json.loads(f["body"]).get("days") or []
            except ValueError:
                continue
            for d in days:
                day = parse_date(d.get("datetime"))
                for h in d.get("hours") or []:
                    recs.append((parse_clock(day, h.get("datetime")), h))
        else:
            lines = f["body"].splitlines()
            header = [h.strip() for h in lines[0].split(",")]
            for row in csv.reader(io.StringIO("\n".join(ln for ln in lines[1:] if ln.strip()))):
                vals = {h: (v if v != "" else None) for h, v in zip(header, row)}
                raw = (vals.get("datetime") or "").strip()
                parts = raw.split("T")
                ts = parse_clock(parse_date(parts[0]), parts[1]) if len(parts) == 2 else None
                recs.append((ts, vals))
        for ts, h in recs:
            if ts is None:
                continue
            r = {m: num(h.get(m)) for m in ["temp", "humidity", "precip", "windspeed", "cloudcover"]}
            r["pressure"] = num(h.get("pressure")) if h.get("pressure") is not None else num(h.get("sealevelpressure"))
            out.append({**base, "datetime": ts, **r, "conditions": h.get("conditions")})
    return out

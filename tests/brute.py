"""Plain-Python statements of the record, span and merge rules.

Written independently of the Spark code (standard ``json`` parsing, string
methods instead of the library's regular expressions), so the Spark results
can be compared with it row by row on small tables.
"""

from __future__ import annotations

import json
import re
import urllib.parse
from collections import defaultdict

INT64 = (-(2**63), 2**63 - 1)
INT32 = (-(2**31), 2**31 - 1)


class _Bad(Exception):
    pass


def _no_constants(name):
    raise _Bad(name)


def loads(text):
    """Strict JSON; duplicate keys keep the last value."""
    return json.loads(text, object_pairs_hook=dict, parse_constant=_no_constants)


def integer(v, bounds=INT64):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        n = v
    elif isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        n = int(v)
    else:
        return None
    return n if bounds[0] <= n <= bounds[1] else None


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def java_split(s, sep):
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def url_parts(u):
    """(host, path) of a usable URL, else None."""
    t = u
    while t and ord(t[0]) <= 32:
        t = t[1:]
    while t and ord(t[-1]) <= 32:
        t = t[:-1]
    i = t.find("://")
    if i < 0 or t[:i].lower() not in ("http", "https", "ftp", "file"):
        return None
    rest = t[i + 3:]
    end = len(rest)
    for c in "/?#":
        j = rest.find(c)
        if j >= 0:
            end = min(end, j)
    auth, tail = rest[:end], rest[end:]
    if "@" in auth:
        auth = auth[auth.index("@") + 1:]
    if ":" in auth:
        host, port = auth.split(":", 1)
        if not all(c in "0123456789" for c in port):
            return None
    else:
        host = auth
    path = tail
    for c in "?#":
        j = path.find(c)
        if j >= 0:
            path = path[:j]
    return host, path


def decode(raw):
    if re.search(r"%(?![0-9A-Fa-f]{2})", raw):
        return None
    return urllib.parse.unquote_plus(raw, encoding="utf-8", errors="replace")


def query_pairs(u):
    q = u.split("?", 1)[1] if "?" in u else ""
    q = q.split("#", 1)[0]
    out = []
    for piece in q.split("&"):
        kv = java_split(piece, "=")
        if len(kv) == 2:
            out.append((kv[0], kv[1], decode(kv[1])))
    return out


def url_ids(u, single, plural):
    last = {}
    for name, _, value in query_pairs(u):
        last[name] = value
    ids = []
    if last.get(single) is not None:
        ids.append(last[single])
    if last.get(plural) is not None:
        ids.extend(java_split(last[plural], ","))
    return ids


def unwrap(value):
    """(wrapped, elements) of an accepted value, else (reason, None)."""
    if value is None or value == "":
        return "no_value", None
    if value[0] == "[":
        try:
            doc = loads(value)
        except (ValueError, _Bad):
            return "not_json", None
        return False, doc
    if value[0] == "{":
        try:
            doc = loads(value)
        except (ValueError, _Bad):
            return "not_json", None
        msg = doc.get("message")
        if not isinstance(msg, list):
            return "no_array", None
        return True, msg
    return "not_json", None


def tags_of(e):
    tags = e.get("binaryAnnotations")
    return tags if isinstance(tags, list) else None


def values(tags, key):
    return [text(t.get("value")) for t in tags if isinstance(t, dict) and t.get("key") == key]


def span_facts(e, pos):
    """Facts about one element, as the span views define them."""
    f = {"pos": pos, "is_object": isinstance(e, dict)}
    if not f["is_object"]:
        f.update(bad_summary=True, bad_detail=True, defect="not_object")
        return f
    tags = tags_of(e)
    f["traceId"] = text(e.get("traceId"))
    f["id"] = text(e.get("id"))
    f["parentId"] = text(e.get("parentId"))
    f["timestamp"] = integer(e.get("timestamp"))
    f["duration"] = integer(e.get("duration"))
    f["n_tags"] = len(tags) if tags is not None else None
    service = None
    if tags:
        first = tags[0]
        if isinstance(first, dict) and isinstance(first.get("endpoint"), dict):
            service = text(first["endpoint"].get("serviceName"))
    f["service"] = service
    urls = values(tags, "http.url") if tags is not None else []
    statuses = values(tags, "http.status") if tags is not None else []
    null_tag = tags is not None and any(not isinstance(t, dict) for t in tags)
    bad_url = any(u is None or url_parts(u) is None for u in urls)
    bad_status = any(integer(s, INT32) is None for s in statuses)
    bad_escape = any(u is not None and any(p[2] is None for p in query_pairs(u)) for u in urls)
    no_endpoint = bool(tags) and not (isinstance(tags[0], dict) and isinstance(tags[0].get("endpoint"), dict))
    bad_ts = f["timestamp"] is None or f["timestamp"] < 1000
    checks = [
        ("no_tags", tags is None), ("null_tag", null_tag), ("bad_url", bad_url),
        ("bad_status", bad_status), ("bad_duration", f["duration"] is None),
        ("bad_timestamp", bad_ts), ("no_trace_id", pos == 0 and f["traceId"] is None),
        ("no_endpoint", no_endpoint), ("bad_escape", bad_escape),
    ]
    f["defect"] = next((n for n, c in checks if c), None)
    f["bad_summary"] = (
        tags is None or null_tag or bad_url or bad_status or f["duration"] is None or no_endpoint or bad_escape
        or (pos == 0 and (f["traceId"] is None or f["timestamp"] is None))
    )
    f["bad_detail"] = tags is None or null_tag or bad_url or bad_status or bad_ts
    host = path = ""
    status = 200
    if urls:
        parts = url_parts(urls[-1]) if urls[-1] is not None else None
        host, path = parts if parts else (None, None)
    if statuses:
        status = integer(statuses[-1], INT32)
    if host is None or status is None:
        host = path = status = None
    f.update(host=host, path=path, status=status)
    f["user_ids"] = [i for u in urls if u is not None for i in url_ids(u, "userId", "userIds")]
    f["order_ids"] = [i for u in urls if u is not None for i in url_ids(u, "orderId", "orderIds")]
    return f


def screen(value):
    """(reject_reason, fragment or None) of one record value."""
    wrapped, elements = unwrap(value)
    if elements is None:
        return wrapped, None
    if not elements:
        return "empty", None
    facts = [span_facts(e, i) for i, e in enumerate(elements)]
    if any(f["bad_summary"] for f in facts):
        return "bad_span", None
    if facts[0]["traceId"] == "":
        return "no_trace", None
    services = defaultdict(list)
    for f in facts:
        if f["service"] is not None:
            services[f["service"]].append(f["duration"])
    frag = {
        "traceId": facts[0]["traceId"],
        "timestamp": facts[0]["timestamp"],
        "maxDuration": max(0, max(f["duration"] for f in facts)),
        "spanTotal": len(facts),
        "userIds": sorted({i for f in facts for i in f["user_ids"]}),
        "orderIds": sorted({i for f in facts for i in f["order_ids"]}),
        "serverSpan": {k: (len(v), max(v)) for k, v in services.items()},
    }
    return None, frag


def distinct_records(rows):
    """rows: iterable of dicts with msg_id; copies collapse to one."""
    seen = {}
    for r in rows:
        seen.setdefault(r["msg_id"], r)
    return list(seen.values())


def merge(frags):
    out = {}
    for f in frags:
        t = out.get(f["traceId"])
        if t is None:
            out[f["traceId"]] = {
                "maxDuration": f["maxDuration"], "timestamp": f["timestamp"], "spanTotal": f["spanTotal"],
                "userIds": set(f["userIds"]), "orderIds": set(f["orderIds"]),
                "serverSpan": dict(f["serverSpan"]), "fragments": 1,
            }
            continue
        t["maxDuration"] += f["maxDuration"]
        t["timestamp"] = max(t["timestamp"], f["timestamp"])
        t["spanTotal"] += f["spanTotal"]
        t["userIds"] |= set(f["userIds"])
        t["orderIds"] |= set(f["orderIds"])
        t["fragments"] += 1
        for k, (c, d) in f["serverSpan"].items():
            if k in t["serverSpan"]:
                c0, d0 = t["serverSpan"][k]
                t["serverSpan"][k] = (max(c, c0), max(d, d0))
            else:
                t["serverSpan"][k] = (c, d)
    for t in out.values():
        t["userIds"] = sorted(t["userIds"])
        t["orderIds"] = sorted(t["orderIds"])
    return out

"""Plain-Python rules for feed replies, used to check the Spark jobs."""

import json


def key_text(v):
    if v is None or isinstance(v, (dict, list)):
        return None if v is None else json.dumps(v, separators=(",", ":"))
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else str(v)


def outcome(auth, status, body):
    if auth != 200:
        return "auth_failed", None
    if status == 404:
        return "not_found", None
    if status != 200:
        return "server_error", None
    try:
        doc = json.loads(body)
    except Exception:
        return "invalid_json", None
    if not isinstance(doc, list):
        return "not_array", None
    if not doc:
        return "empty", doc
    for e in doc:
        if not isinstance(e, dict) or e.get("product_id") is None:
            return "missing_key", doc
    return "ok", doc


def unique(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["fetch_id"], r)
    return list(seen.values())


def summary(rows):
    out = []
    for r in unique(rows):
        oc, doc = outcome(r["auth_status"], r["status"], r["body"])
        is_arr = False
        try:
            d = json.loads(r["body"]) if r["body"] is not None else None
            is_arr = isinstance(d, list)
        except Exception:
            d = None
        if is_arr:
            keys = {key_text(e.get("product_id")) if isinstance(e, dict) else None for e in d}
            keys.discard(None)
            out.append((r["fetch_id"], r["request_date"], r["fetched_at"], oc, len(d), len(keys)))
        else:
            out.append((r["fetch_id"], r["request_date"], r["fetched_at"], oc, None, None))
    return out


def number(v):
    try:
        return None if v is None else int(v)
    except (TypeError, ValueError):
        return None


def elements(rows):
    out = []
    for r in unique(rows):
        _, doc = outcome(r["auth_status"], r["status"], r["body"])
        for pos, e in enumerate(doc or []):
            e = e if isinstance(e, dict) else {}
            out.append((r["fetch_id"], r["request_date"], pos, key_text(e.get("product_id")), e.get("date"),
                        number(e.get("store_id")), e.get("reason")))
    return out


def records(rows):
    best = {}
    for r in unique(rows):
        oc, doc = outcome(r["auth_status"], r["status"], r["body"])
        if oc not in ("ok", "empty"):
            continue
        for pos, e in enumerate(doc):
            k = key_text(e.get("product_id"))
            rank = (r["fetched_at"], r["fetch_id"], pos)
            sid = number(e.get("store_id"))
            cur = best.get((r["request_date"], k))
            if cur is None or rank > cur[0]:
                best[(r["request_date"], k)] = (rank, (r["request_date"], k, e.get("date"), sid,
                                                       e.get("reason"), r["fetch_id"]))
    return [v[1] for v in best.values()]

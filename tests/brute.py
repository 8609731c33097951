"""Plain-Python versions of the parsing rules, used as independent answers.

They read the landed rows with pyarrow and decode bodies with :mod:`json`,
sharing no code with the Spark operators under test.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
_ABSENT = object()


def rows(path):
    return pq.read_table(path).to_pylist()


def distinct_by_id(records):
    seen, out = set(), []
    for r in records:
        if r["response_id"] not in seen:
            seen.add(r["response_id"])
            out.append(r)
    return out


def _get(obj, *path):
    for p in path:
        if isinstance(p, int):
            if not isinstance(obj, list) or len(obj) <= p:
                return _ABSENT
            obj = obj[p]
        else:
            if not isinstance(obj, dict) or p not in obj:
                return _ABSENT
            obj = obj[p]
    return obj


def _val(x):
    return None if x is _ABSENT else x


def _text(x):
    if x is _ABSENT or x is None:
        return None
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, (dict, list)):
        return None
    return str(x) if not isinstance(x, str) else x


def _num(x):
    x = _val(x)
    if isinstance(x, bool) or x is None:
        return None
    if isinstance(x, (int, float)):
        return float(x)
    try:
        return float(x)
    except (TypeError, ValueError):
        return None


def _date(x):
    x = _val(x)
    if not isinstance(x, str):
        return None
    try:
        return dt.date.fromisoformat(x) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", x) else None
    except ValueError:
        return None


def _bool(x):
    x = _val(x)
    return x if isinstance(x, bool) else None


def parse(body):
    try:
        return json.loads(body), True
    except (ValueError, TypeError):
        return None, False


def feed_response_reason(r):
    if r["http_status"] is None or r["body"] is None:
        return "no_response", None
    if r["http_status"] != 200:
        return "http_error", None
    doc, ok = parse(r["body"])
    if not ok:
        return "bad_json", None
    neo = _get(doc, "near_earth_objects")
    if not isinstance(neo, dict):
        return "no_envelope", None
    return None, neo


def feed_elements(responses):
    """(response, day, position, record dict, reason) for usable answers."""
    for r in distinct_by_id(responses):
        reason, neo = feed_response_reason(r)
        if reason:
            continue
        for day, objs in neo.items():
            if not isinstance(objs, list):
                continue
            for pos, o in enumerate(objs):
                rid = _text(_get(o, "id"))
                cad = _get(o, "close_approach_data")
                first = cad[0] if isinstance(cad, list) and cad else _ABSENT
                vel = _text(_get(first, "relative_velocity", "kilometers_per_hour"))
                dist = _text(_get(first, "miss_distance", "kilometers"))
                if rid is None:
                    why = "missing_id"
                elif not isinstance(cad, list) or not cad:
                    why = "no_approach"
                elif not (vel is not None and DECIMAL.fullmatch(vel) and dist is not None and DECIMAL.fullmatch(dist)):
                    why = "bad_number"
                else:
                    why = None
                rec = {
                    "response_id": r["response_id"],
                    "id": rid,
                    "date": _date(day),
                    "name": _text(_get(o, "name")),
                    "est_diameter_min": _num(_get(o, "estimated_diameter", "meters", "estimated_diameter_min")),
                    "est_diameter_max": _num(_get(o, "estimated_diameter", "meters", "estimated_diameter_max")),
                    "is_potentially_hazardous": _bool(_get(o, "is_potentially_hazardous_asteroid")),
                    "close_approach_date": _date(_get(first, "close_approach_date")),
                    "velocity_kph": float(vel) if why is None else None,
                    "miss_distance_km": float(dist) if why is None else None,
                    "orbiting_body": _text(_get(first, "orbiting_body")),
                }
                yield r, day, pos, rec, why


def flatten_feed(responses):
    return [rec for _, _, _, rec, why in feed_elements(responses) if why is None]


def validate_feed(responses):
    out = []
    for r in distinct_by_id(responses):
        reason, _ = feed_response_reason(r)
        if reason:
            out.append((r["response_id"], None, None, reason))
    for r, day, pos, _, why in feed_elements(responses):
        if why:
            out.append((r["response_id"], _date(day), pos, why))
    return out


def _whole(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, int):
        return x
    if isinstance(x, float) and x == int(x):
        return int(x)
    return None


def browse_response_reason(r):
    if r["http_status"] is None or r["body"] is None:
        return "no_response", None
    if r["http_status"] != 200:
        return "http_error", None
    doc, ok = parse(r["body"])
    if not ok:
        return "bad_json", None
    objs = _get(doc, "near_earth_objects")
    if not isinstance(objs, list):
        return "no_envelope", None
    if _whole(_val(_get(doc, "page", "number"))) is None or _whole(_val(_get(doc, "page", "total_pages"))) is None:
        return "no_page", None
    return None, doc


def browse_elements(responses):
    for r in distinct_by_id(responses):
        reason, doc = browse_response_reason(r)
        if reason:
            continue
        page = _whole(doc["page"]["number"])
        for pos, o in enumerate(doc["near_earth_objects"]):
            rid = _text(_get(o, "id"))
            cad = _get(o, "close_approach_data")
            why = "missing_id" if rid is None else ("no_approach_array" if not isinstance(cad, list) else None)
            rec = {
                "response_id": r["response_id"],
                "page": page,
                "id": rid,
                "name": _text(_get(o, "name")),
                "absolute_magnitude_h": _num(_get(o, "absolute_magnitude_h")),
                "is_potentially_hazardous": _bool(_get(o, "is_potentially_hazardous_asteroid")),
                "est_diameter_min": _num(_get(o, "estimated_diameter", "meters", "estimated_diameter_min")),
                "est_diameter_max": _num(_get(o, "estimated_diameter", "meters", "estimated_diameter_max")),
                "n_close_approaches": len(cad) if isinstance(cad, list) else None,
            }
            yield r, pos, rec, why


def flatten_browse(responses):
    return [rec for _, _, rec, why in browse_elements(responses) if why is None]


def validate_browse(responses):
    out = []
    for r in distinct_by_id(responses):
        reason, _ = browse_response_reason(r)
        if reason:
            out.append((r["response_id"], None, reason))
    for r, pos, _, why in browse_elements(responses):
        if why:
            out.append((r["response_id"], pos, why))
    return out


# Load rules, answer by answer in landed order.

DAILY = ["id", "date", "name", "est_diameter_min", "est_diameter_max", "is_potentially_hazardous",
         "close_approach_date", "velocity_kph", "miss_distance_km", "orbiting_body"]
CATALOG = ["id", "name", "absolute_magnitude_h", "is_potentially_hazardous", "est_diameter_min", "est_diameter_max", "n_close_approaches"]
HISTORY_START = dt.date(2015, 9, 7)


def mode_value(params):
    values = {p["param_value"] for p in params if p["param_name"] == "EXECUTION_MODE"}
    assert len(values) == 1
    return values.pop()


def start_day(params, ledger, lookback=0):
    value = mode_value(params)
    if value is not None and value.upper() == "FULL":
        return HISTORY_START
    ends = [r["run_end_ts"] for r in ledger
            if r["run_name"] == "NEO_DAILY_LOAD" and r["run_status"] == "SUCCESS" and r["run_end_ts"] is not None]
    return max(ends).date() + dt.timedelta(days=1 - lookback)


def refresh_day(params):
    for p in params:
        if p["param_name"] == "s_full_refresh_date_ts" and p["param_value"]:
            for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
                try:
                    return dt.datetime.strptime(p["param_value"], fmt).date()
                except ValueError:
                    pass
    return HISTORY_START


def load_feed(feed, staged, start, today, stop_on_problem):
    """Rows a feed load writes (daily columns only)."""
    scope = [r for r in distinct_by_id(feed)
             if r["window_start"] >= start and (today is None or r["window_end"] <= today)]
    scope.sort(key=lambda r: (r["landed_at"], r["response_id"]))
    elements = {}
    for r, day, pos, rec, why in feed_elements(scope):
        elements.setdefault(r["response_id"], []).append((rec, why))
    staged_keys = {(s["id"], s["date"]) for s in staged}
    carried, out = set(), []
    for r in scope:
        reason, _ = feed_response_reason(r)
        items = elements.get(r["response_id"], [])
        if stop_on_problem and (reason or any(why for _, why in items)):
            break
        if reason:
            continue
        keys = set()
        for rec, why in items:
            if why:
                continue
            key = (rec["id"], rec["date"])
            keys.add(key)
            if key not in staged_keys and key not in carried:
                out.append(tuple(rec[c] for c in DAILY))
        carried |= keys
    return out


def rebuild(feed):
    rows = load_feed(feed, [], dt.date.min, None, False)
    return rows


def catalogue_load(browse, staged, params, ledger, max_pages=3):
    value = mode_value(params)
    ok = any(r["run_name"] == "NEO_LEGACY_LOAD" and r["run_status"] == "SUCCESS" and r["run_end_ts"] is not None
             for r in ledger)
    start = len(staged) // 100 if (value is not None and value.upper() == "DELTA" and ok) else 0
    usable = []
    for r in distinct_by_id(browse):
        reason, doc = browse_response_reason(r)
        if not reason:
            usable.append((r, doc))
    if usable:
        r, doc = max(usable, key=lambda x: (x[0]["landed_at"], x[0]["response_id"]))
        total = _whole(doc["page"]["total_pages"])
    else:
        total = 0
    last = min(start + max_pages - 1, total - 1)
    chosen = {}
    for r, doc in usable:
        k = r["page_requested"]
        if start <= k <= last and (k not in chosen or (r["landed_at"], r["response_id"]) > (chosen[k][0]["landed_at"], chosen[k][0]["response_id"])):
            chosen[k] = (r, doc)
    if len(chosen) < last - start + 1:
        return None
    staged_ids = {s["id"] for s in staged}
    seen, out = set(), []
    for k in range(start, last + 1):
        r, doc = chosen[k]
        page_ids = set()
        for pos, o in enumerate(doc["near_earth_objects"]):
            rid = _text(_get(o, "id"))
            cad = _get(o, "close_approach_data")
            if rid is None or not isinstance(cad, list):
                return None
            page_ids.add(rid)
            if rid not in staged_ids and rid not in seen:
                out.append((rid, _text(_get(o, "name")), _num(_get(o, "absolute_magnitude_h")),
                            _bool(_get(o, "is_potentially_hazardous_asteroid")),
                            _num(_get(o, "estimated_diameter", "meters", "estimated_diameter_min")),
                            _num(_get(o, "estimated_diameter", "meters", "estimated_diameter_max")), len(cad)))
        seen |= page_ids
    return out


def whole_catalogue(browse, staged):
    """Rows a catalogue load writes that takes every landed page and leaves out what is invalid."""
    newest = {}
    for r in distinct_by_id(browse):
        k = r["page_requested"]
        if not browse_response_reason(r)[0] and (k not in newest or (r["landed_at"], r["response_id"]) > (newest[k]["landed_at"], newest[k]["response_id"])):
            newest[k] = r
    taken, out = {s["id"] for s in staged}, []
    for _, r in sorted(newest.items()):
        valid = [rec for _, _, rec, why in browse_elements([r]) if why is None]
        out += [tuple(rec[c] for c in CATALOG) for rec in valid if rec["id"] not in taken]
        taken |= {rec["id"] for rec in valid}
    return out


def compacted(daily):
    """One row for each key of daily staging: the one staged first."""
    rest = [c for c in (*DAILY, "run_name")]
    order = lambda r: [(r[c] is None, r[c] if r[c] is not None else 0) for c in ("run_created_d", "run_id", *rest)]
    first = {}
    for r in sorted(daily, key=order):
        first.setdefault((r["id"], r["date"]), r)
    return list(first.values())


def current_approaches(daily, feed):
    """Staged rows with the values of the answer that landed last after they were staged."""
    answers = {}
    for r, _, pos, rec, why in feed_elements(feed):
        if why is None:
            answers.setdefault((rec["id"], rec["date"]), []).append((r["landed_at"], r["response_id"], -pos, rec))
    out = []
    for row in compacted(daily):
        later = [a for a in answers.get((row["id"], row["date"]), []) if a[0] > row["run_created_d"]]
        best = max(later, key=lambda a: a[:3], default=None)
        out.append((*[(best[3] if best else row)[c] for c in DAILY], best and best[1]))
    return out


def body_history(daily):
    """Versions of each body's attributes in the order loads saw them."""
    names = ["name", "est_diameter_min", "est_diameter_max", "is_potentially_hazardous"]
    nulls_last = lambda r: [(r[c] is None, r[c] if r[c] is not None else 0) for c in names]
    loads = {}
    for r in daily:
        if r["id"] is not None:
            loads.setdefault((r["id"], r["run_created_d"]), []).append(r)
    bodies = {}
    for (body, created), found in sorted(loads.items()):
        latest = max((r["date"], r["run_id"]) for r in found)
        chosen = min((r for r in found if (r["date"], r["run_id"]) == latest), key=nulls_last)
        state, versions = tuple(chosen[c] for c in names), bodies.setdefault(body, [])
        if not versions or versions[-1][0] != state:
            versions.append((state, created))
    return [(body, i + 1, *state, since, versions[i + 1][1] if i + 1 < len(versions) else None)
            for body, versions in bodies.items() for i, (state, since) in enumerate(versions)]


def answer_uses(feed):
    """Per answer: keys it is first and last to hold, and whether nothing needs it."""
    answers, keys, windows = distinct_by_id(feed), {}, {}
    for r, _, _, rec, why in feed_elements(answers):
        if why is None:
            keys.setdefault((rec["id"], rec["date"]), set()).add((r["landed_at"], r["response_id"]))
    for r in answers:
        if feed_response_reason(r)[0] is None:
            windows.setdefault((r["window_start"], r["window_end"]), set()).add((r["landed_at"], r["response_id"]))
    first, last = ([pick(held)[1] for held in keys.values()] for pick in (min, max))
    covering = {max(held)[1] for held in windows.values()}
    return [(i, first.count(i), last.count(i), i not in covering and i not in first and i not in last)
            for i in (r["response_id"] for r in answers)]


def field_drift(feed, browse):
    """Paths and types of all values inside the objects of usable answers."""
    found = {}

    def visit(value, path, key):
        inside = value.items() if isinstance(value, dict) else [(None, v) for v in value] if isinstance(value, list) else []
        for name, v in inside:
            here = f"{path}[]" if name is None else f"{path}.{name}".removeprefix(".")
            kind = {"NoneType": "null", "str": "string", "bool": "boolean", "list": "array", "dict": "object"}.get(type(v).__name__, "number")
            found.setdefault((key[0], here, kind), []).append(key[1:])
            visit(v, here, key)

    for r in distinct_by_id(feed):
        reason, days = feed_response_reason(r)
        for day in [] if reason else days.values():
            for o in day if isinstance(day, list) else []:
                if isinstance(o, dict):
                    visit(o, "", ("feed", r["response_id"], r["landed_at"]))
    for r in distinct_by_id(browse):
        if browse_response_reason(r)[0] is None:
            for o in parse(r["body"])[0]["near_earth_objects"]:
                if isinstance(o, dict):
                    visit(o, "", ("browse", r["response_id"], r["landed_at"]))
    return [(*k, len(v), len(set(v)), min(t for _, t in v), max(t for _, t in v)) for k, v in found.items()]

"""Plain-Python versions of the document jobs, used as brute-force checks on small inputs."""

from __future__ import annotations

import datetime
import json
import math
from decimal import Decimal

from stumpline.sources.documents import classify_text

PRIORITY = ("wides", "noballs", "byes", "legbyes", "penalty")


def first_landings(landed: list[tuple]) -> dict[str, tuple]:
    """filename -> (landed_at, raw_file) of the earliest landing."""
    best: dict[str, tuple] = {}
    for name, raw, at in landed:
        key = (at, raw.encode("utf-8"))
        if name not in best or key < (best[name][0], best[name][1].encode("utf-8")):
            best[name] = (at, raw)
    return best


def documents(landed: list[tuple], json_only: bool = False) -> dict[str, dict]:
    out = {}
    for name, (_, raw) in first_landings(landed).items():
        if json_only and not name.endswith(".json"):
            continue
        if classify_text(raw) is None:
            out[name] = json.loads(raw, parse_float=Decimal)
    return out


def text(v):
    """A JSON value as the text a string column holds (numbers in decimal form)."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, Decimal):
        return str(v)
    if isinstance(v, (dict, list)):
        return None
    return str(v)


def path(doc, *keys):
    cur = doc
    for k in keys:
        if isinstance(k, int):
            if not isinstance(cur, list) or k >= len(cur):
                return None
            cur = cur[k]
        else:
            if not isinstance(cur, dict) or k not in cur:
                return None
            cur = cur[k]
    return cur


def stage_teams(docs, batch=True):
    rows = set()
    for d in docs.values():
        teams = path(d, "info", "teams")
        if not isinstance(teams, list):
            continue
        for t in teams:
            name = text(t)
            if batch and name is None:
                continue
            rows.add((name, text(path(d, "info", "team_type"))))
    return rows


def stage_players(docs, batch=True):
    rows = set()
    for d in docs.values():
        squads = path(d, "info", "players")
        if not isinstance(squads, dict):
            continue
        for team, names in squads.items():
            if not isinstance(names, list):
                continue
            for n in names:
                name = text(n)
                if batch and name is None:
                    continue
                rows.add((name, team))
    return rows


def _date(v):
    try:
        return datetime.date.fromisoformat(v) if isinstance(v, str) else None
    except ValueError:
        return None


def margin(d, batch=True):
    by = path(d, "info", "outcome", "by")
    by = by if isinstance(by, dict) else {}
    if batch:
        if "runs" in by:
            return None if by["runs"] is None else f"{text(by['runs'])} runs"
        if "wickets" in by:
            return None if by["wickets"] is None else f"{text(by['wickets'])} wickets"
        return "No Result"
    if text(by.get("wickets")) is not None:
        return f"{text(by['wickets'])} wickets"
    if text(by.get("runs")) is not None:
        return f"{text(by['runs'])} runs"
    return "no result"


def stage_match_info(docs, batch=True):
    rows = set()
    for name, d in docs.items():
        def g(*k, d=d):
            return text(path(d, "info", *k))
        rows.add((g("match_type"), g("gender"), g("season"), g("city"), g("venue"),
                  _date(path(d, "info", "dates", 0)), g("teams", 0), g("teams", 1), g("toss", "winner"),
                  g("toss", "decision"), g("outcome", "winner"), margin(d, batch), g("event", "name"),
                  g("team_type"), g("player_of_match", 0), name))
    return rows


def _num(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        return int(v) if not isinstance(v, Decimal) or v == v.to_integral_value() else None
    except (TypeError, ValueError):
        return None


def _ceil(v):
    return None if v is None or isinstance(v, bool) or not isinstance(v, (int, Decimal)) else math.ceil(v)


def stage_deliveries(docs, defaults, batch=True):
    rows = []
    for name, d in docs.items():
        mtype = text(path(d, "info", "match_type"))
        dstart, dend = defaults.get(mtype, (None, None))
        innings = path(d, "innings")
        if not isinstance(innings, list):
            continue
        for i, inn in enumerate(innings):
            overs = path(inn, "overs")
            if not isinstance(overs, list):
                continue
            for ov in overs:
                ov_no = _num(path(ov, "over"))
                over = None if ov_no is None else ov_no + 1
                dels = path(ov, "deliveries")
                if not isinstance(dels, list):
                    continue
                for k, dl in enumerate(dels):
                    extras = path(dl, "extras")
                    extras = extras if isinstance(extras, dict) else None
                    if batch:
                        etype = next((e for e in PRIORITY if extras is not None and e in extras), None)
                        start = _ceil(path(dl, "powerplay_start"))
                        start = start if start is not None else (dstart if dstart is not None else 1)
                        end = _ceil(path(dl, "powerplay_end"))
                        fallback = 6 if mtype == "T20" else 10 if mtype == "ODI" else 0
                        end = end if end is not None else (dend if dend is not None else fallback)
                        flag = 1 if over is not None and start <= over <= end else 0
                    else:
                        etype = min(extras.keys(), key=lambda s: s.encode("utf-8")) if extras else None
                        start = _ceil(path(inn, "powerplays", 0, "from"))
                        start = start if start is not None else dstart
                        end = _ceil(path(inn, "powerplays", 0, "to"))
                        end = end if end is not None else dend
                        flag = 1 if (over is not None and start is not None and end is not None
                                     and start <= over <= end) else 0
                    rows.append((i + 1, over, text(path(inn, "team")), k + 1, text(path(dl, "batter")),
                                 text(path(dl, "bowler")), text(path(dl, "non_striker")),
                                 _num(path(dl, "runs", "batter")), etype, _num(path(dl, "runs", "extras")),
                                 _num(path(dl, "runs", "total")), text(path(dl, "wickets", 0, "kind")),
                                 text(path(dl, "wickets", 0, "player_out")),
                                 None if start is None else float(start), None if end is None else float(end),
                                 flag, name))
    return rows

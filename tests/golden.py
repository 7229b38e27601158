"""A small hand-written match used by several tests; every name in it is made up."""

from __future__ import annotations

import copy
import datetime
import json

GOLDEN = {
    "info": {
        "match_type": "T20", "gender": "male", "team_type": "international", "season": 2020,
        "venue": "North Field", "dates": ["2020-03-01", "2020-03-02"], "event": {"name": "Cup"},
        "teams": ["Avon", "Brent"],
        "players": {"Avon": ["a1", "a2", "a3", "a4"], "Brent": ["b1", "b2", "b3"]},
        "toss": {"winner": "Avon", "decision": "bat"},
        "outcome": {"winner": "Avon", "by": {"runs": 19}}, "player_of_match": ["a3"],
    },
    "innings": [
        {"team": "Avon", "powerplays": [{"from": 0.1, "to": 1.6}], "overs": [
            {"over": 0, "deliveries": [
                {"batter": "a1", "non_striker": "a2", "bowler": "b3", "runs": {"batter": 4, "extras": 0, "total": 4}},
                {"batter": "a1", "non_striker": "a2", "bowler": "b3", "runs": {"batter": 0, "extras": 1, "total": 1},
                 "extras": {"wides": 1}},
                {"batter": "a1", "non_striker": "a2", "bowler": "b3", "runs": {"batter": 0, "extras": 3, "total": 3},
                 "extras": {"noballs": 1, "byes": 2}},
                {"batter": "a1", "non_striker": "a2", "bowler": "b3", "runs": {"batter": 0, "extras": 1, "total": 1},
                 "extras": {"legbyes": 1}}]},
            {"over": 2, "deliveries": [
                {"batter": "a1", "non_striker": "a2", "bowler": "b3", "runs": {"batter": 0, "extras": 0, "total": 0},
                 "wickets": [{"kind": "run out", "player_out": "a2"}]},
                {"batter": "a1", "non_striker": "a3", "bowler": "b3", "runs": {"batter": 0, "extras": 0, "total": 0},
                 "wickets": [{"kind": "bowled", "player_out": "a1"}]}]},
            {"over": 16, "deliveries": [
                {"batter": "a3", "non_striker": "a4", "bowler": "b3", "runs": {"batter": 6, "extras": 0, "total": 6}},
                {"batter": "a3", "non_striker": "a4", "bowler": "b3", "runs": {"batter": 0, "extras": 5, "total": 5},
                 "extras": {"penalty": 5}}]}]},
        {"team": "Brent", "overs": [
            {"over": 0, "deliveries": [
                {"batter": "b1", "non_striker": "b2", "bowler": "a3", "runs": {"batter": 1, "extras": 0, "total": 1}},
                {"batter": "b1", "non_striker": "b2", "bowler": "a3", "runs": {"batter": 0, "extras": 0, "total": 0},
                 "wickets": [{"kind": "caught", "player_out": "b1"}]}]}]},
    ],
}

LANDED_AT = datetime.datetime(2026, 1, 1, 12, 0, 0)


def golden(**info_changes) -> dict:
    doc = copy.deepcopy(GOLDEN)
    doc["info"].update(info_changes)
    return doc


def landed_rows(docs: dict[str, dict | str], at: datetime.datetime = LANDED_AT) -> list[tuple]:
    """(filename, text, landed_at) rows for the given documents (dicts are written as JSON)."""
    return [(name, d if isinstance(d, str) else json.dumps(d), at) for name, d in docs.items()]


DEFAULTS = [("ODI", 1, 10), ("T20", 1, 6)]

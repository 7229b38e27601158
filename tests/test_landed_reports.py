"""What became of landed files, in plain Python over the stored landings."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from stumpline import jobs
from stumpline.sources import tables
from tests import brute

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def stored(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    landed = [(r.filename, r.raw_file, r.landed_at) for r in tables.read_landed(spark, folder).collect()]
    defaults = {r.match_type: (r.start_over, r.end_over) for r in tables.read_table(spark, folder, "powerplay_defaults").collect()}
    return folder, landed, defaults


def _sizes(docs, defaults):
    rows = brute.stage_deliveries(docs, defaults)
    runs = Counter()
    for r in rows:
        runs[r[-1]] += r[10] or 0
    return Counter(r[-1] for r in rows), runs


def test_restated_files(spark, stored):
    folder, landed, defaults = stored
    first, last = brute.documents(landed), {}
    for name, text, at in landed:
        if brute.classify_text(text) is None and (name not in last or (at, ) > last[name][:1] or at == last[name][0] and text.encode() < last[name][1].encode()):
            last[name] = (at, text)
    final = {name: doc for name, (at, text) in last.items() for doc in brute.documents([(name, text, at)]).values()}
    changed = {name for name in final if name not in first or final[name] != first[name]}
    before, after = _sizes({n: first[n] for n in changed & first.keys()}, defaults), _sizes({n: final[n] for n in changed}, defaults)
    found = {tuple(r) for r in jobs.restate_corrected_matches(spark, folder).collect()}
    assert found == {(n, before[0][n], before[1][n], after[0][n], after[1][n]) for n in changed}


def test_traced_files(spark, stored):
    folder, landed, defaults = stored
    docs = brute.documents(landed)
    teams = {name for name, _ in brute.stage_teams(docs)}
    matches = {m[-1]: m for m in brute.stage_match_info(docs)}
    texts, want = {}, set()
    for name, text, _ in landed:
        texts.setdefault(name, set()).add(text)
    balls = Counter((d[-1], d[2] in teams) for d in brute.stage_deliveries(docs, defaults))
    for name, versions in texts.items():
        outcome = "malformed"
        if name in docs:
            team1, team2, toss = matches[name][6:9]
            outcome = ("team_missing" if team1 is None or team2 is None else "toss_winner_missing" if toss is None
                       else "toss_winner_unknown" if toss not in teams else "loaded")
        lost = balls[name, False] + (0 if outcome == "loaded" else balls[name, True])
        want.add((name, outcome, balls[name, False] + balls[name, True], lost, len(versions) - 1))
    assert {tuple(r) for r in jobs.trace_landed_files(spark, folder).collect()} == want


def test_compared_rules(spark, stored):
    folder, landed, defaults = stored
    docs = brute.documents(landed, json_only=True)
    text = lambda v: None if v is None else re.sub(r"\.0$", "", str(v)) if isinstance(v, float) else str(v)
    columns = {"stg_match_info": "match_type gender season city venue match_date team1 team2 toss_winner toss_decision match_winner margin event_name event_type pom",
               "stg_match_innings": "inning_id over batting_team ball_in_over batter bowler non_striker runs_batter extra_type runs_extras runs_total dismissal_kind "
                                    "out_player powerplays_start_over powerplays_end_over is_powerplay"}
    by_file = [{m[-1]: m for m in brute.stage_match_info(docs, batch)} for batch in (True, False)]
    pairs = {"stg_match_info": [(by_file[0][n], by_file[1][n]) for n in docs],
             "stg_match_innings": list(zip(brute.stage_deliveries(docs, defaults, True), brute.stage_deliveries(docs, defaults, False)))}
    rows, files = Counter(), {}
    for table, both in pairs.items():
        for a, b in both:
            for name, x, y in zip(columns[table].split(), a, b):
                if x != y:
                    key = (table, name, text(x), text(y))
                    rows[key] += 1
                    files.setdefault(key, set()).add(a[-1])
    assert {tuple(r) for r in jobs.compare_load_rules(spark, folder).collect()} == {(*k, n, len(files[k])) for k, n in rows.items()}

"""The request jobs on made-up slates: objectives, texts, documents and what is stored beside them."""
import json

import numpy as np
import pytest

from capstack.plans import recommend
from capstack.plans.context import Derived
from tests import tables


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rows = tables.golden_rows(1, "500") + tables.golden_rows(2, "500") + tables.golden_rows(3, "600")[:5]
    for row in rows:
        if row["download_id"] == 1:
            row["avg_points"] = "99"  # an old list that no request may use
        if row["download_id"] == 2 and row["line_no"] == 0:
            row["name"] = None
    requests = [
        tables.scenario(1, "500"), tables.scenario(2, "500", "Sam Reed, Nobody Known"),
        tables.scenario(3, "500", method="regression", model="linear"), tables.scenario(4, "500", method="vorp"),
        tables.scenario(5, "600"), tables.scenario(6, "900"), tables.scenario(7, None), tables.scenario(8, "500", None, None, None)]
    attempts = [tables.download(1, "500", 0), tables.download(2, "500", 60), tables.download(3, "600", 0)]
    return tables.write_folder(tmp_path_factory.mktemp("requests"), downloads=attempts, rows=rows, scenarios=requests)


def clean_players():
    """(line, position, salary, points) of the golden slate's usable rows."""
    return [(r["line_no"], r["position"], float(r["salary"].replace(",", "")), float(r["avg_points"]))
            for r in tables.golden_rows() if r["line_no"] not in (2, 17, 18)]


def test_objectives(spark, folder):
    found = {(r["scenario_id"], r["player_id"]): r["objective_points"] for r in recommend.select_objective(spark, folder).collect()}
    players = clean_players()
    slope, intercept = np.polyfit([p[2] for p in players], [p[3] for p in players], 1)
    for line, position, salary, points in players:
        same = [p[3] for p in players if p[1] == position]
        assert found[1, line] == found[8, line] == points
        assert found[3, line] == pytest.approx(intercept + slope * salary)
        assert found[4, line] == pytest.approx(points - sum(same) / len(same))
    assert (2, 5) not in found and (2, 9) not in found and (2, 4) in found


def test_players_of_a_list_are_stored_once_for_all_its_requests(spark, folder):
    d = Derived(spark, folder)
    pools = recommend.request_pools(d, recommend.request_groups(d))
    assert pools.requests.count() == 5
    # The lists of both slates: all usable lines of one, and the first five lines but one of the other.
    assert pools.players.count() == len(clean_players()) + 4
    assert pools.everyone().where("request_id = 2").count() == len(clean_players()) - 2


def test_whole_request_job(spark, folder, tmp_path):
    lineups = recommend.recommend_lineups(spark, folder, str(tmp_path / "out")).collect()
    by_request = {}
    for row in lineups:
        by_request.setdefault(row["scenario_id"], {})[row["lineup_rank"]] = row
    assert {s: sorted(ranks) for s, ranks in by_request.items()} == {s: [1, 2, 3] for s in (1, 2, 3, 4, 8)}
    assert [by_request[1][k]["player_ids"] for k in (1, 2, 3)] == [by_request[8][k]["player_ids"] for k in (1, 2, 3)]

    names = spark.read.parquet(f"{tmp_path}/out/unmatched_names").collect()
    assert [(r["scenario_id"], r["token_no"], r["normalized"]) for r in names] == [(2, 1, "nobody known")]
    status = {r["scenario_id"]: (r["lineups"], r["status"]) for r in spark.read.parquet(f"{tmp_path}/out/status").collect()}
    solved = dict.fromkeys((1, 2, 3, 4, 8), (3, "Optimal"))
    assert status == solved | {5: (0, "Infeasible"), 6: (0, "no_slate"), 7: (0, "no_slate")}
    documents = {r["scenario_id"]: json.loads(r["document"]) for r in spark.read.json(f"{tmp_path}/out/documents").collect()}
    assert documents[5] == documents[7] == {"lineups": []}
    best = documents[1]["lineups"][0]
    assert [m["ID"] for m in best["lineup"]] == by_request[1][1]["player_ids"] and best["solver_status"] == "Optimal"
    assert best["total_points"] == pytest.approx(sum(m["ObjectivePoints"] for m in best["lineup"]))
    assert sum(m["Salary"] for m in best["lineup"]) == best["total_salary"] == by_request[1][1]["total_salary"]


def test_report_texts(spark, folder):
    rows = {(r["scenario_id"], r["lineup_rank"]): r for r in recommend.lineup_summary(spark, folder).collect()}
    names = {r["line_no"]: r["name"] if r["line_no"] else "unnamed" for r in tables.golden_rows()}
    lineup = next(r for r in recommend.recommend_lineups(spark, folder).collect() if (r["scenario_id"], r["lineup_rank"]) == (1, 1))
    positions = {line: position for line, position, *_ in clean_players()}
    report = rows[1, 1]
    assert report["title"] == "Lineup 1" and report["status"] == "Optimal"
    assert report["players"] == ", ".join(f"{names[i]} ({positions[i]})" for i in lineup["player_ids"])
    assert report["points_text"] == f"{lineup['total_points']:.2f}" and report["salary_text"] == f"${lineup['total_salary']:.0f}"

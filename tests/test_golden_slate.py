"""The hand-checked golden slate: cleaning, VORP, exclusions and lineups."""

import pytest
from pyspark.sql import functions as F

from capstack.plans import lineups, players, recommend, requests
from tests import tables


@pytest.fixture(scope="module")
def golden(tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    scen = [
        tables.scenario(1, "500"),
        tables.scenario(2, "500", method="vorp"),
        tables.scenario(3, "500", exclude="Sam Reed"),
        tables.scenario(4, "500", exclude=" sam REED,", method="vorp"),
        tables.scenario(5, "500", exclude="76ers, Otters"),
        tables.scenario(6, "500", method="other"),
        tables.scenario(7, "500", method="regression", model="other"),
        tables.scenario(8, "999"),
        tables.scenario(9, None),
    ]
    return tables.write_folder(folder, downloads=[tables.download(1, "500", 0, n_rows=19)],
                               rows=tables.golden_rows(), scenarios=scen)


def lineups_of(df, scenario_id):
    rows = df.where(F.col("scenario_id") == scenario_id).orderBy("lineup_rank").collect()
    return [(list(r.player_ids), r.total_salary, round(r.total_points, 4)) for r in rows]


def test_cleaning_counts(spark, golden):
    assert players.drop_in_progress(spark, golden).count() == 18
    assert players.drop_incomplete(spark, golden).count() == 16


def test_position_means(spark, golden):
    means = {r.position: round(r.mean_points, 4)
             for r in players.position_mean_points(spark, golden).collect()}
    assert means == {"QB": 21.75, "RB": 15.525, "WR": 14.54, "TE": 10.8, "DST": 7.6, "K": 30.0}


def test_recommended_lineups(spark, golden):
    found = recommend.recommend_lineups(spark, golden).cache()
    assert lineups_of(found, 1) == [
        ([1, 3, 5, 7, 8, 9, 10, 13, 15], 49800.0, 135.7),
        ([0, 3, 4, 5, 8, 9, 10, 13, 15], 49900.0, 135.1),
        ([1, 3, 5, 7, 8, 9, 11, 13, 14], 49400.0, 134.9)]
    assert lineups_of(found, 2) == [
        ([0, 3, 5, 8, 9, 10, 12, 13, 14], 50000.0, 8.98),
        ([1, 3, 5, 7, 9, 10, 12, 13, 14], 49700.0, 8.38),
        ([1, 4, 5, 7, 8, 9, 12, 13, 14], 50000.0, 8.38)]
    assert lineups_of(found, 3) == [
        ([1, 3, 4, 7, 8, 10, 11, 13, 14], 49700.0, 133.6),
        ([1, 3, 4, 6, 7, 8, 10, 13, 15], 49900.0, 132.5),
        ([1, 3, 6, 7, 8, 10, 12, 13, 14], 50000.0, 132.0)]
    assert lineups_of(found, 4) == [
        ([1, 3, 6, 7, 8, 10, 12, 13, 14], 50000.0, 5.4917),
        ([0, 3, 4, 7, 10, 11, 12, 13, 15], 49900.0, 4.8917),
        ([0, 3, 6, 7, 8, 11, 12, 13, 15], 49900.0, 4.1917)]
    # No DST left: infeasible is an empty result, not an error.
    assert lineups_of(found, 5) == []
    # Unknown method, or regression with an unknown model, fall back to standard.
    assert lineups_of(found, 6) == lineups_of(found, 1)
    assert lineups_of(found, 7) == lineups_of(found, 1)
    assert lineups_of(found, 8) == [] and lineups_of(found, 9) == []


def test_feasibility_status(spark, golden):
    status = {r.scenario_id: (r.lineups, r.status)
              for r in recommend.lineup_feasibility(spark, golden).collect()}
    assert status[1] == (3, "Optimal")
    assert status[5] == (0, "Infeasible")
    assert status[8] == (0, "no_slate") and status[9] == (0, "no_slate")


def test_exclusion_tokens_and_unmatched(spark, tmp_path):
    folder = tables.write_folder(
        tmp_path, downloads=[tables.download(1, "500", 0)], rows=tables.golden_rows(),
        scenarios=[tables.scenario(1, "500", exclude="sam REED, ,Nobody Here,123"),
                   tables.scenario(2, "500", exclude="No Salary,Live Passer")])
    tokens = [(r.token_no, r.normalized) for r in
              requests.parse_exclusions(spark, folder).where("scenario_id = 1").orderBy("token_no").collect()]
    assert tokens == [(0, "sam reed"), (1, "nobody here"), (2, "")]
    unmatched = sorted((r.scenario_id, r.normalized)
                       for r in requests.unmatched_exclusions(spark, folder).collect())
    assert unmatched == [(1, ""), (1, "nobody here"), (2, "live passer")]
    removed = sorted(r.player_id for r in requests.exclude_players(spark, folder)
                     .where("scenario_id = 1").collect())
    assert removed == [5, 9]


def test_top_k_lineups_and_members(spark, golden):
    top = lineups.top_k_lineups(spark, golden).orderBy("lineup_rank").collect()
    assert [list(r.player_ids) for r in top][0] == [1, 3, 5, 7, 8, 9, 10, 13, 15]
    members = lineups.lineup_members(spark, golden).where("lineup_rank = 1").orderBy("member_no").collect()
    assert [m.player_id for m in members] == [1, 3, 5, 7, 8, 9, 10, 13, 15]
    totals = lineups.lineup_totals(spark, golden).where("lineup_rank = 1").collect()[0]
    assert totals.total_salary == 49800.0 and round(totals.total_points, 4) == 135.7

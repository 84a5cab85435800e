"""Build small raw-table folders for tests (all rows are made up)."""

from __future__ import annotations

import csv
import io
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

T0 = datetime(2025, 9, 1, tzinfo=timezone.utc)

DOWNLOAD_SCHEMA = pa.schema([
    ("download_id", pa.int64()), ("page_id", pa.int64()), ("contest_type_id", pa.int32()),
    ("draft_group_id", pa.string()), ("requested_at", pa.timestamp("us", tz="UTC")),
    ("landed_at", pa.timestamp("us", tz="UTC")), ("outcome", pa.string()),
    ("header", pa.string()), ("n_rows", pa.int32())])
ROW_SCHEMA = pa.schema([
    ("download_id", pa.int64()), ("draft_group_id", pa.string()), ("line_no", pa.int32()),
    ("position", pa.string()), ("name_id", pa.string()), ("name", pa.string()),
    ("site_id", pa.string()), ("roster_position", pa.string()), ("salary", pa.string()),
    ("game_info", pa.string()), ("team_abbrev", pa.string()), ("avg_points", pa.string())])
SCENARIO_SCHEMA = pa.schema([
    ("scenario_id", pa.int64()), ("draft_group_id", pa.string()), ("exclude_players", pa.string()),
    ("optimization_method", pa.string()), ("model_type", pa.string()),
    ("submitted_at", pa.timestamp("us", tz="UTC"))])
RULE_SCHEMA = pa.schema([
    ("contest_type_id", pa.int32()), ("position", pa.string()), ("min_count", pa.int32()),
    ("max_count", pa.int32()), ("is_flex", pa.bool_()), ("roster_size", pa.int32()),
    ("salary_cap", pa.float64())])
SAVED_SCHEMA = pa.schema([
    ("lineup_id", pa.int64()), ("draft_group_id", pa.string()),
    ("saved_at", pa.timestamp("us", tz="UTC")), ("site_ids", pa.list_(pa.string()))])
PAGE_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("fetched_at", pa.timestamp("us", tz="UTC")),
    ("http_status", pa.int32()), ("html", pa.string())])

HEADER = "Position,Name + ID,Name,ID,Roster Position,Salary,Game Info,TeamAbbrev,AvgPointsPerGame"

CLASSIC_RULES = [(21, "QB", 1, 1, False, 9, 50000.0), (21, "RB", 2, 3, True, 9, 50000.0),
                 (21, "WR", 3, 4, True, 9, 50000.0), (21, "TE", 1, 2, True, 9, 50000.0),
                 (21, "DST", 1, 1, False, 9, 50000.0)]

# The golden slate: row 2 is in progress, row 6 has no game info, rows 5 and 9
# are namesakes, row 16 is unselectable and rows 17 and 18 have bad numbers.
# Every name is invented.
GOLDEN_CSV = """Name,Position,Salary,AvgPointsPerGame,Game Info
José Álvarez,QB,"7,800",24.1,AAA@BBB
Pat O'Neil,QB,6100,19.4,AAA@BBB
Live Passer,QB,5000,40.0,In Progress
D.J. Stone Jr.,RB,8200,22.7,AAA@BBB
Ray Cole,RB,6400,16.3,AAA@BBB
Sam Reed,RB,5200,13.9,AAA@BBB
Lou Park,RB,4300,9.2,
Ari-Lee St. Clair,WR,8000,21.6,AAA@BBB
Bjørn Dahl,WR,6600,17.5,AAA@BBB
Sam Reed,WR,5400,14.8,AAA@BBB
Kit Vale,WR,4500,11.1,AAA@BBB
Max Ito III,WR,3400,7.7,AAA@BBB
Tom Hale,TE,5800,13.2,AAA@BBB
Eli Moss,TE,3300,8.4,AAA@BBB
76ers,DST,3200,8.9,AAA@BBB
Otters,DST,2500,6.3,AAA@BBB
Kim Boot,K,1000,30.0,AAA@BBB
No Salary,WR,,25.0,AAA@BBB
Bad Points,RB,3000,x,AAA@BBB
"""


def golden_rows(download_id: int = 1, slate: str = "500") -> list[dict]:
    reader = csv.DictReader(io.StringIO(GOLDEN_CSV))
    out = []
    for i, r in enumerate(reader):
        out.append(dict(download_id=download_id, draft_group_id=slate, line_no=i,
                        position=r["Position"], name_id=f"{r['Name']} ({1000 + i})",
                        name=r["Name"], site_id=str(1000 + i), roster_position=r["Position"],
                        salary=r["Salary"] or None, game_info=r["Game Info"] or None,
                        team_abbrev="AAA", avg_points=r["AvgPointsPerGame"]))
    return out


def download(download_id, slate, minutes, outcome="ok", landed_after=1, n_rows=None,
             header=HEADER):
    return dict(download_id=download_id, page_id=None, contest_type_id=21, draft_group_id=slate,
                requested_at=T0 + timedelta(minutes=minutes),
                landed_at=T0 + timedelta(minutes=minutes + landed_after), outcome=outcome,
                header=header if outcome == "ok" else None, n_rows=n_rows)


def scenario(scenario_id, slate, exclude="", method="standard", model="linear", minutes=10_000):
    return dict(scenario_id=scenario_id, draft_group_id=slate, exclude_players=exclude,
                optimization_method=method, model_type=model,
                submitted_at=T0 + timedelta(minutes=minutes))


def write_folder(folder, downloads=(), rows=(), scenarios=(), rules=CLASSIC_RULES, saved=(),
                 pages=()):
    import os

    os.makedirs(folder, exist_ok=True)
    def put(name, records, schema):
        table = pa.Table.from_pylist(list(records), schema=schema)
        pq.write_table(table, f"{folder}/{name}.parquet")

    put("csv_downloads", downloads, DOWNLOAD_SCHEMA)
    put("player_rows", rows, ROW_SCHEMA)
    put("scenarios", scenarios, SCENARIO_SCHEMA)
    put("roster_rules", [dict(zip(RULE_SCHEMA.names, r)) for r in rules], RULE_SCHEMA)
    put("saved_lineups", saved, SAVED_SCHEMA)
    put("contest_pages", pages, PAGE_SCHEMA)
    return str(folder)

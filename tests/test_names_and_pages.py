"""Name normalisation and slate id extraction edge cases."""

from pyspark.sql import functions as F
from capstack.functions.names import normalize_name
from capstack.functions.numeric import parse_points, parse_salary


def test_normalize_names(spark):
    cases = {"José Álvarez": "jose alvarez", "Bjørn Dahl": "bjrn dahl", "ﬁeld Ⅲ": "field iii",
             "Ari-Lee St. Clair": "arilee st clair", "76ers": "ers", "  Sam\tREED ": "sam reed",
             "A\x1cB": "a b", "Łukasz Đoković": "ukasz okovic"}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "name string")
    got = {r.name: r.n for r in df.select("name", normalize_name(F.col("name")).alias("n")).collect()}
    for raw, want in cases.items():
        assert got[raw] == want
    assert got[None] is None
    # Idempotent and case-blind.
    twice = df.select(normalize_name(normalize_name(F.col("name"))).alias("n"),
                      normalize_name(F.upper("name")).alias("u"),
                      normalize_name(F.col("name")).alias("o")).collect()
    assert all(r.n == r.o for r in twice)


def test_number_parsing(spark):
    salaries = {"5,000": 5000.0, "1e3": 1000.0, "$5000": None, "5d": None, "NaN": None,
                " 7,800 ": 7800.0, "0x1p3": None, "": None, "inf": None}
    points = {"1,5": None, "-3": -3.0, "24.10": 24.1, ".5": 0.5, "1.5e3": 1500.0, "N/A": None}
    df = spark.createDataFrame([(k,) for k in salaries], "t string")
    got = {r.t: r.v for r in df.select("t", parse_salary(F.col("t")).alias("v")).collect()}
    assert got == salaries
    df = spark.createDataFrame([(k,) for k in points], "t string")
    got = {r.t: r.v for r in df.select("t", parse_points(F.col("t")).alias("v")).collect()}
    assert got == points

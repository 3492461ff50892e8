import math

from pyspark.sql import functions as F

from playframe.functions import plays as P
from playframe.functions import text, values
from playframe.operators.cleaning import snake_case_columns, union_relaxed


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_snake_case_rule():
    assert text.snake_case("actionNumber") == "action_number"
    assert text.snake_case("PLAYER1_ID") == "player1_id"
    assert text.snake_case("FG3M") == "fg3_m"
    assert text.snake_case("playerNameI") == "player_name_i"
    assert text.snake_case("FG_PCT") == "fg_pct"


def test_snake_case_column_matches_python(spark):
    names = ["actionNumber", "PLAYER1_ID", "FG3M", "playerNameI", "TimeFrame", "a-b"]
    df = spark.createDataFrame([(n,) for n in names], "v string")
    got = [r["s"] for r in df.select(text.snake_case_col("v").alias("s")).collect()]
    assert got == [text.snake_case(n) for n in names]


def test_strip_removes_unicode_whitespace(spark):
    assert one(spark, text.strip("v"), "\t Board  ") == "Board"
    assert one(spark, text.blank_to_null("v"), " 　") is None
    assert one(spark, text.blank_to_null("v"), "a  b") == "a  b"


def test_action_id_pads_without_cutting(spark):
    df = spark.createDataFrame([("G1", 3), ("G1", 12345), ("G1", None), (None, 1)], "g string, n bigint")
    got = [r[0] for r in df.select(P.action_id("g", "n")).collect()]
    assert got == ["G1-0003", "G1-12345", None, None]


def test_minutes_remaining(spark):
    cases = {"PT11M30.00S": 11.5, "PT00M06.00S": 0.1, "PT11M5S": 0.0, "": 0.0, None: 0.0, "PT12M00.00S": 12.0}
    for clock, want in cases.items():
        assert abs(one(spark, P.minutes_remaining("v"), clock) - want) < 1e-9, clock


def test_shot_angle_branches(spark):
    df = spark.createDataFrame([(3.0, 4.0), (-1.0, 0.0), (1.0, 0.0), (0.0, 0.0), (None, 1.0)], "x double, y double")
    got = [r[0] for r in df.select(P.shot_angle(F.col("x"), F.col("y"))).collect()]
    assert abs(got[0] - math.atan(0.75)) < 1e-12
    assert got[1] == -math.pi / 2 and got[2] == math.pi / 2
    assert math.isnan(got[3]) and got[4] is None
    d = df.select(P.shot_distance(F.col("x"), F.col("y"))).collect()
    assert [r[0] for r in d] == [5.0, 1.0, 1.0, 0.0, 1.0]


def test_recoded_type(spark):
    df = spark.createDataFrame(
        [("Made Shot", "x"), ("Violation", "x"), (" ", "Dee STEAL"), ("", "Cy BLOCK"), ("", "no steal"), ("Rebound", "")],
        "t string, d string",
    )
    got = [r[0] for r in df.select(P.recoded_type("t", "d")).collect()]
    assert got == ["Shot", "Foul", "Steal", "Block", None, "Rebound"]


def test_profile_value_parsers(spark):
    df = spark.createDataFrame([("6-9", " 230"), ("6", "n/a"), ("", "")], "h string, w string")
    got = df.select(values.height_inches("h"), values.lenient_bigint("w")).collect()
    assert [tuple(r) for r in got] == [(81, 230), (78, None), (None, None)]


def test_free_throw_numbers(spark):
    df = spark.createDataFrame([("Free Throw 1 of 2",), ("Technical",), (None,)], "s string")
    a, o = values.free_throw_numbers("s")
    assert [tuple(r) for r in df.select(a, o).collect()] == [(1, 2), (None, None), (None, None)]


def test_union_relaxed_widens_types(spark):
    a = spark.createDataFrame([(1, 2)], "x bigint, y int")
    b = spark.createDataFrame([("Undrafted", 1.5)], "x string, y double")
    c = spark.createDataFrame([(7,)], "z int")
    u = union_relaxed(a, b, c)
    assert dict(u.dtypes) == {"x": "string", "y": "double", "z": "int"}
    assert sorted(u.collect(), key=str) == sorted(
        [("1", 2.0, None), ("Undrafted", 1.5, None), (None, None, 7)], key=str
    )


def test_snake_case_columns_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "actionId bigint, action_id bigint")
    try:
        snake_case_columns(df)
    except ValueError:
        return
    raise AssertionError("collision not detected")

"""Declared schemas of the stored tables and of the JSON payloads inside them.

Nothing is inferred: reading with a declared schema costs no extra pass over the
data and keeps a job's output types stable when a response is malformed.
"""

from pyspark.sql import types as T

RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("request_key", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

FETCH_REQUESTS = T.StructType(
    [
        T.StructField("endpoint", T.StringType()),
        T.StructField("request_key", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("requested_by", T.StringType()),
    ]
)

PERIOD_LINEUPS = T.StructType(
    [
        T.StructField("lineup_id", T.LongType()),
        T.StructField("game_id", T.StringType()),
        T.StructField("period", T.LongType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("length_s", T.LongType()),
        T.StructField("starters", T.ArrayType(T.LongType())),
    ]
)

TEAMS = T.StructType(
    [
        T.StructField("team_id", T.LongType()),
        T.StructField("abbreviation", T.StringType()),
        T.StructField("nickname", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("year_founded", T.LongType()),
    ]
)

PLAYER_INDEX = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

# Tabular envelope: cells are read as JSON text and cast per column afterwards, so
# that text such as "0022300001" keeps its zeros and one response's header order
# never decides another's types.
TABULAR = T.StructType(
    [
        T.StructField(
            "resultSets",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("headers", T.ArrayType(T.StringType())),
                        T.StructField("rowSet", T.ArrayType(T.ArrayType(T.StringType()))),
                    ]
                )
            ),
        )
    ]
)

# Fields of one play-by-play v3 action, in feed order, with their types.
V3_ACTION_FIELDS = [
    ("actionNumber", T.LongType()),
    ("clock", T.StringType()),
    ("timeActual", T.StringType()),
    ("period", T.LongType()),
    ("periodType", T.StringType()),
    ("teamId", T.LongType()),
    ("teamTricode", T.StringType()),
    ("personId", T.LongType()),
    ("playerNameI", T.StringType()),
    ("xLegacy", T.LongType()),
    ("yLegacy", T.LongType()),
    ("shotDistance", T.DoubleType()),
    ("qualifiers", T.ArrayType(T.StringType())),
    ("shotResult", T.StringType()),
    ("scoreHome", T.StringType()),
    ("scoreAway", T.StringType()),
    ("description", T.StringType()),
    ("actionType", T.StringType()),
    ("subType", T.StringType()),
    ("shotValue", T.LongType()),
    ("possession", T.LongType()),
    ("actionId", T.LongType()),
]

V3_ACTION = T.StructType([T.StructField(n, t) for n, t in V3_ACTION_FIELDS])


def records(fields=None) -> T.StructType:
    """The record envelope, optionally declaring only some action fields.

    Fields left out are skipped by the JSON parser rather than converted, which is
    most of the cost of reading a play-by-play body.
    """
    wanted = V3_ACTION_FIELDS if fields is None else [(n, t) for n, t in V3_ACTION_FIELDS if n in set(fields)]
    action = T.StructType([T.StructField(n, t) for n, t in wanted])
    return T.StructType(
        [
            T.StructField(
                "game",
                T.StructType(
                    [
                        T.StructField("gameId", T.StringType()),
                        T.StructField("actions", T.ArrayType(action)),
                    ]
                ),
            )
        ]
    )


RECORDS = records()

# Headers of each tabular feed and the type each cell is cast to.
GAME_LOG_HEADERS = [
    ("SEASON_ID", T.StringType()),
    ("TEAM_ID", T.LongType()),
    ("TEAM_ABBREVIATION", T.StringType()),
    ("TEAM_NAME", T.StringType()),
    ("GAME_ID", T.StringType()),
    ("GAME_DATE", T.StringType()),
    ("MATCHUP", T.StringType()),
    ("WL", T.StringType()),
    ("MIN", T.StringType()),
    ("PTS", T.LongType()),
    ("FGM", T.LongType()),
    ("FGA", T.LongType()),
    ("FG_PCT", T.DoubleType()),
    ("FG3M", T.LongType()),
    ("FG3A", T.LongType()),
    ("FTM", T.LongType()),
    ("FTA", T.LongType()),
    ("REB", T.LongType()),
    ("AST", T.LongType()),
    ("STL", T.LongType()),
    ("BLK", T.LongType()),
    ("TOV", T.LongType()),
    ("PF", T.LongType()),
    ("PLUS_MINUS", T.LongType()),
]

PROFILE_HEADERS = [
    ("PERSON_ID", T.LongType()),
    ("FIRST_NAME", T.StringType()),
    ("LAST_NAME", T.StringType()),
    ("DISPLAY_FIRST_LAST", T.StringType()),
    ("BIRTHDATE", T.StringType()),
    ("SCHOOL", T.StringType()),
    ("COUNTRY", T.StringType()),
    ("HEIGHT", T.StringType()),
    ("WEIGHT", T.StringType()),
    ("SEASON_EXP", T.LongType()),
    ("JERSEY", T.StringType()),
    ("POSITION", T.StringType()),
    ("TEAM_ID", T.LongType()),
    ("TEAM_ABBREVIATION", T.StringType()),
    ("FROM_YEAR", T.LongType()),
    ("TO_YEAR", T.LongType()),
    ("DRAFT_YEAR", T.StringType()),
    ("DRAFT_ROUND", T.StringType()),
    ("DRAFT_NUMBER", T.StringType()),
    ("NBA_FLAG", T.StringType()),
]

V2_HEADERS = [
    ("GAME_ID", T.StringType()),
    ("EVENTNUM", T.LongType()),
    ("EVENTMSGTYPE", T.LongType()),
    ("EVENTMSGACTIONTYPE", T.LongType()),
    ("PERIOD", T.LongType()),
    ("WCTIMESTRING", T.StringType()),
    ("PCTIMESTRING", T.StringType()),
    ("HOMEDESCRIPTION", T.StringType()),
    ("NEUTRALDESCRIPTION", T.StringType()),
    ("VISITORDESCRIPTION", T.StringType()),
    ("SCORE", T.StringType()),
    ("SCOREMARGIN", T.StringType()),
    ("PLAYER1_ID", T.LongType()),
    ("PLAYER1_TEAM_ID", T.LongType()),
    ("PLAYER2_ID", T.LongType()),
    ("PLAYER2_TEAM_ID", T.LongType()),
    ("PLAYER3_ID", T.LongType()),
    ("PLAYER3_TEAM_ID", T.LongType()),
]

# Endpoint names as stored in the responses tables.
GAME_FINDER = "leaguegamefinder"
PROFILE = "commonplayerinfo"
PBP_V2 = "playbyplayv2"
PBP_V3 = "playbyplayv3"
TABULAR_ENDPOINTS = (GAME_FINDER, PROFILE, PBP_V2)

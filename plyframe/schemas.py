"""Explicit schemas for every table the library reads or writes.

Nothing is ever inferred: an empty folder, an empty archive or a pretty-printed
payload must give the same columns as a full one, and partition values such as a
player named ``007`` must stay strings.
"""

from pyspark.sql import types as T

S, L, B, I = T.StringType(), T.LongType(), T.BooleanType(), T.IntegerType()
TS = T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One side of a game as the archive service returns it.
SIDE = _struct(("uuid", S), ("username", S), ("result", S), ("rating", L), ("@id", S))

# The fixed game object of a monthly archive. Unknown keys are dropped on parse.
GAME = _struct(
    ("uuid", S), ("url", S), ("end_time", L), ("time_class", S), ("time_control", S),
    ("rules", S), ("rated", B), ("eco", S), ("tcn", S), ("pgn", S), ("fen", S),
    ("initial_setup", S), ("white", SIDE), ("black", SIDE),
)

# A monthly archive payload: {"games": [game, ...]}.
ARCHIVE = _struct(("games", T.ArrayType(GAME)))

# An archive-index payload: {"archives": [url, ...]}.
ARCHIVE_INDEX = _struct(("archives", T.ArrayType(S)))

# Game fields of the flat store, in store order (sides flattened to white_x / black_x).
FLAT_GAME_FIELDS = [
    ("uuid", S), ("url", S), ("end_time", L), ("time_class", S), ("time_control", S),
    ("rules", S), ("rated", B), ("eco", S), ("tcn", S), ("pgn", S), ("fen", S),
    ("initial_setup", S),
    ("white_uuid", S), ("white_username", S), ("white_result", S), ("white_rating", L),
    ("black_uuid", S), ("black_username", S), ("black_result", S), ("black_rating", L),
]
GAME_COLUMNS = [n for n, _ in FLAT_GAME_FIELDS]

# The flat game store: owner and month, then the twenty game fields.
STORE = _struct(("player", S), ("month", S), *FLAT_GAME_FIELDS)

TABLES = {
    "games": _struct(("player", S), ("month", S), *FLAT_GAME_FIELDS, ("fetched_at", TS)),
    "players": _struct(
        ("player_id", L), ("username", S), ("player_uuid", S), ("tracked", B),
        ("status", S), ("joined", TS), ("country", S), ("profile_url", S),
    ),
    "archive_index": _struct(("player", S), ("fetched_at", TS), ("body", S)),
    "archive_payloads": _struct(
        ("url", S), ("player", S), ("fetched_at", TS), ("status", I), ("body", S)
    ),
    "ply_scores": _struct(
        ("uuid", S), ("move_index", L), ("score_type", S), ("score_value", L),
        ("depth", I), ("scored_at", TS),
    ),
}

# Games played out to full length and their scores, kept apart from the main store.
TABLES |= {"long_games": TABLES["games"], "long_scores": TABLES["ply_scores"]}

# Opening record as written to JSON Lines.
OPENING_RECORD = _struct(
    ("player", S), ("uuid", S), ("url", S), ("white", S), ("black", S),
    ("is_white", B), ("eco", S), ("opening", S),
)

# Mistake record as written to JSON Lines.
MISTAKE_RECORD = _struct(
    ("player", S), ("uuid", S), ("url", S), ("is_white", B), ("move_index", L),
    ("san", S), ("prev_eval", T.DoubleType()), ("new_eval", T.DoubleType()),
    ("delta", T.DoubleType()),
)

"""Ready-to-run jobs: each takes a session and a data root and returns a DataFrame.

The root holds one Parquet table per name (``games.parquet``, ``players.parquet``,
``archive_index.parquet``, ``archive_payloads.parquet``, ``ply_scores.parquet``).
Date parameters that default to today are pinned by ``AS_OF`` so that results are
reproducible; pass other values to the operators directly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyframe.functions.columns import month_key, url_segment_int

from plyframe.operators import activity as act
from plyframe.operators import approx as ap
from plyframe.operators import games as g
from plyframe.operators import graph as gr
from plyframe.operators import mistakes as m
from plyframe.operators import models as md
from plyframe.operators import openings as o
from plyframe.operators import positions as pos
from plyframe.operators import ratings as r
from plyframe.operators import training as tr
from plyframe.operators.elo import elo_replay
from plyframe.operators.games import pgn_tag_columns
from plyframe.operators.preparation import opening_preparation
from plyframe.plans import ingest as p
from plyframe.plans.texts import shared_views
from plyframe.sources import archives as a
from plyframe.sources.tables import read_table


AS_OF = "2024-12-31"


def _games(spark, root):
    return read_table(spark, root, "games")


def _texts(spark, root):
    """Views of the games whose texts are parsed only by the first report that needs them."""
    return shared_views(_games(spark, root))


def dedupe_games_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct game: each field's largest non-null value, owners and copies."""
    return g.dedupe_games(_games(spark, root), with_counts=True).select(
        "uuid", "url", "end_time", "time_class", "time_control", "pgn", "white_username",
        "white_rating", "black_username", "black_rating", "owners", "copies")


def colour_flag_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per tracked player and game they played, with their colour."""
    return g.colour_flag(_games(spark, root))


def colour_split_job(spark: SparkSession, root: str) -> DataFrame:
    """Per tracked player, games played as white and as black (zeros included)."""
    return g.colour_split(_games(spark, root))


def participant_filter_job(spark: SparkSession, root: str) -> DataFrame:
    """Store rows in which a tracked registry name plays either side."""
    names = g.tracked_names(read_table(spark, root, "players"))
    return g.participant_filter(_games(spark, root), names).select(
        "player", "uuid", "white_username", "black_username")


def has_pgn_filter_job(spark: SparkSession, root: str) -> DataFrame:
    """Per archive owner, rows with game text and rows without."""
    return g.has_pgn_counts(_games(spark, root))


def time_class_fallback_job(spark: SparkSession, root: str) -> DataFrame:
    """Every store row with its resolved time class."""
    return g.time_class_fallback(_games(spark, root))


def rapid_games_job(spark: SparkSession, root: str) -> DataFrame:
    """Each tracked player's rapid games from their side, with both ratings."""
    return r.rapid_games(_games(spark, root))


def rating_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Own rating after each rapid game in the 90 days to the pinned date, ranked."""
    return r.rating_trend(_games(spark, root), as_of=AS_OF, days=90)


def lookback_filter_job(spark: SparkSession, root: str) -> DataFrame:
    """Rapid games ended at or after midnight 90 days before the pinned date."""
    return r.lookback_filter(_games(spark, root), as_of=AS_OF, days=90)


def rating_daily_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Per player, class and UTC day: games and first, last, lowest, highest rating."""
    return r.rating_daily_summary(_games(spark, root))


def rating_monthly_change_job(spark: SparkSession, root: str) -> DataFrame:
    """Per player and month of rapid play: last rating and change from the month before."""
    return r.rating_monthly_change(_games(spark, root))


def rating_gap_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    """Games and mean score per 100-point band of own minus opponent rating."""
    return r.rating_gap_outcomes(_games(spark, root))


def player_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per tracked registry player."""
    return r.player_summary(_games(spark, root), read_table(spark, root, "players"))


def activity_streaks_job(spark: SparkSession, root: str) -> DataFrame:
    """Per player: active days, longest run of consecutive days and its start."""
    return r.activity_streaks(_games(spark, root))


# Openings -----------------------------------------------------------------------

def opening_records_job(spark: SparkSession, root: str) -> DataFrame:
    """One opening record per tracked player's played game with text."""
    return o.opening_records(_texts(spark, root)).drop("your_result", "end_time")


def opening_score_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Results and score share per player, colour, opening and UTC month."""
    return o.opening_results(_texts(spark, root), by_month=True).select(
        "player", "is_white", "opening", "month", "games", "wins", "draws", "losses", "score")


def opening_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Games per player, colour and Opening tag."""
    return o.opening_counts(o.opening_records(_texts(spark, root)))


def top_openings_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten most played openings per player and colour, ranked."""
    return o.top_openings(_texts(spark, root), k=10).select(
        "player", "is_white", "rank", "opening", "games")


def opening_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten most played openings per player and colour by the Opening tag."""
    return o.top_openings(_texts(spark, root), k=10).select(
        "player", "is_white", "opening", "games", "rank")


def opening_stats_by_eco_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten most played openings per player and colour by the ECO tag."""
    return o.top_openings(_texts(spark, root), k=10, key="eco").select(
        "player", "is_white", "eco", "games", "rank")


def opening_results_job(spark: SparkSession, root: str) -> DataFrame:
    """Wins, draws, losses and score share per player, colour and opening."""
    return o.opening_results(_texts(spark, root))


def pgn_tags_job(spark: SparkSession, root: str) -> DataFrame:
    """ECO, Opening, TimeControl and WhiteElo tags of every row with a game id."""
    return pgn_tag_columns(_games(spark, root))


# Plies, scores and blunders -----------------------------------------------------

def _scores(spark, root):
    return read_table(spark, root, "ply_scores")


def _evaluated(spark, root):
    return m.Evaluated(_texts(spark, root), _scores(spark, root))


def explode_plies_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per main-line ply of every distinct game with text."""
    return m.explode_plies(_texts(spark, root))


def normalise_score_job(spark: SparkSession, root: str) -> DataFrame:
    """The best stored score of every ply in centipawns and pawns."""
    return m.normalise_score(_scores(spark, root))


def attach_evals_job(spark: SparkSession, root: str) -> DataFrame:
    """Every ply with the normalised score of the position after it."""
    return m.attach_evals(_texts(spark, root), _scores(spark, root))


def perspective_score_job(spark: SparkSession, root: str) -> DataFrame:
    """Ply scores in each tracked player's view."""
    return _evaluated(spark, root).player_drops().select(
        "player", "uuid", "move_index", "is_white", "my_cp")


def eval_drop_job(spark: SparkSession, root: str) -> DataFrame:
    """The drop in the player's evaluation at every ply."""
    return _evaluated(spark, root).player_drops().select(
        "player", "uuid", "move_index", "my_cp", "drop_cp")


def first_blunder_job(spark: SparkSession, root: str) -> DataFrame:
    """Per player and game, the earliest ply whose drop reaches 150 centipawns."""
    return _evaluated(spark, root).first_blunders().select(
        "player", "uuid", "move_index", "san", "prev_cp", "new_cp", "drop_cp")


def mistake_records_job(spark: SparkSession, root: str) -> DataFrame:
    """First-blunder records in pawns."""
    return m.mistake_records(_evaluated(spark, root).first_blunders())


def mistake_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """First blunders per player and move text, with the mean drop."""
    return m.mistake_counts(_evaluated(spark, root).first_blunders())


def top_mistakes_job(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen most frequent first-blunder moves per player, ranked."""
    counts = m.mistake_counts(_evaluated(spark, root).first_blunders())
    return m.top_mistakes(counts, k=15).select("player", "rank", "san", "times", "avg_delta")


def mistake_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen most frequent first-blunder moves per player with mean drop."""
    counts = m.mistake_counts(_evaluated(spark, root).first_blunders())
    return m.top_mistakes(counts, k=15).select("player", "san", "times", "avg_delta", "rank")


def blunder_timing_job(spark: SparkSession, root: str) -> DataFrame:
    """First blunders per player by move number and by whose ply it was."""
    return m.blunder_timing(_evaluated(spark, root).first_blunders())


def blunder_rate_by_opening_job(spark: SparkSession, root: str) -> DataFrame:
    """Share of each player's scored games per opening with a first blunder."""
    return m.blunder_rate_by_opening(_texts(spark, root), _scores(spark, root))


def blunder_rate_by_time_class_job(spark: SparkSession, root: str) -> DataFrame:
    """Share of each player's scored games per time class with a first blunder."""
    return m.blunder_rate_by_time_class(_texts(spark, root), _scores(spark, root))


def unscored_plies_job(spark: SparkSession, root: str) -> DataFrame:
    """Plies that have no stored score yet."""
    return m.unscored_plies(_texts(spark, root), _scores(spark, root))


# Archive index and payloads ----------------------------------------------------

def _index(spark, root):
    return read_table(spark, root, "archive_index")


def _payloads(spark, root):
    return read_table(spark, root, "archive_payloads")


def archive_index_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive URLs and month keys of each player's latest index response."""
    return a.archive_urls(_index(spark, root))


def last_n_archives_job(spark: SparkSession, root: str) -> DataFrame:
    """The last three listed archive URLs per player in string order."""
    return a.last_n_archives(_index(spark, root), n=3).select("player", "url", "rank")


def date_range_archives_job(spark: SparkSession, root: str) -> DataFrame:
    """Listed archives with month keys from 2024_01 to 2024_06."""
    return a.date_range_archives(_index(spark, root), "2024_01", "2024_06")


def index_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Index responses that cannot be used, or are unsorted, with the reason."""
    return a.index_quarantine(_index(spark, root))


def archive_refresh_plan_job(spark: SparkSession, root: str) -> DataFrame:
    """Archives to fetch as of the pinned date: missing months and the current one."""
    return a.archive_refresh_plan(_index(spark, root), _games(spark, root), as_of=AS_OF)


def archive_month_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Month key, year and month of every payload URL."""
    urls = _payloads(spark, root).select("url").distinct()
    return urls.select("url", month_key("url").alias("month_key"),
                       url_segment_int("url", 2).alias("year"),
                       url_segment_int("url", 1).alias("month"))


def payload_latest_fetch_job(spark: SparkSession, root: str) -> DataFrame:
    """The newest fetch of every archive URL, with the number of fetches."""
    return a.latest_payloads(_payloads(spark, root))


def games_typed_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed games of accepted payloads and one row per rejected payload."""
    return p.typed_games(a.parse_payloads(_payloads(spark, root)))


def explode_games_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per game of every accepted payload, sides kept as structs."""
    return a.explode_games(a.parse_payloads(_payloads(spark, root)), keep=("url",)).select(
        "url", "uuid", "end_time", "time_class", "time_control", "pgn",
        _side_struct("white"), _side_struct("black"))


def _side_struct(side):
    return F.when(F.col(side).isNotNull(), F.struct(
        *[F.col(f"{side}.{f}").alias(f) for f in ("uuid", "username", "result", "rating")])
    ).alias(side)


def flatten_sides_job(spark: SparkSession, root: str) -> DataFrame:
    """Side objects of payload games flattened to columns."""
    games = a.explode_games(a.parse_payloads(_payloads(spark, root)), keep=("url",))
    return a.flatten_sides(games).select(
        "url", "uuid", "white_uuid", "white_username", "white_result", "white_rating",
        "black_uuid", "black_username", "black_result", "black_rating")


def new_games_in_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    """Games of the newest accepted payloads that the store lacks."""
    return p.new_games_in_payloads(_payloads(spark, root), _games(spark, root))


def payload_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """The store after replacing each player-month that has a newer accepted payload."""
    return p.upsert_frame(_games(spark, root), a.accepted_latest(_payloads(spark, root)))


def ingest_archives_job(spark: SparkSession, root: str) -> DataFrame:
    """The store rows an ingest of the last three archives per player would write."""
    return p.store_rows(p.selected_payloads(_index(spark, root), _payloads(spark, root), n=3))


def latest_archive_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Each player's newest listed archive as last fetched with status 200, body whole."""
    return p.latest_snapshots(_index(spark, root), _payloads(spark, root))


# Activity, quality and community reports ---------------------------------------

def time_class_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """Played games per player, UTC month and resolved class."""
    return act.time_class_mix(_games(spark, root))


def monthly_active_players_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active tracked players and games per month and class."""
    return act.monthly_active_players(_games(spark, root))


def result_breakdown_job(spark: SparkSession, root: str) -> DataFrame:
    """Own result codes per player."""
    return act.result_breakdown(_games(spark, root))


def head_to_head_job(spark: SparkSession, root: str) -> DataFrame:
    """Games, wins and draws for every pair of usernames who met."""
    return act.head_to_head(_games(spark, root))


def late_arrivals_job(spark: SparkSession, root: str) -> DataFrame:
    """Store rows stored over 30 days late or filed under another month."""
    return act.late_arrivals(_games(spark, root), max_lag_days=30)


def store_validation_job(spark: SparkSession, root: str) -> DataFrame:
    """Row and defect counts per store player-month."""
    return act.store_validation(_games(spark, root))


def games_with_registry_job(spark: SparkSession, root: str) -> DataFrame:
    """Registry ids of both sides of every distinct game."""
    return act.games_with_registry(_games(spark, root), read_table(spark, root, "players"))


def approx_distinct_opponents_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct opponents per tracked player."""
    return ap.approx_distinct_opponents(_games(spark, root))


def approx_rating_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th own-rating percentiles per class and month."""
    return ap.approx_rating_quantiles(_games(spark, root))


def approx_opening_popularity_job(spark: SparkSession, root: str) -> DataFrame:
    """Openings played in at least 2% of each month's games."""
    return ap.approx_opening_popularity(_texts(spark, root))


def opponent_components_job(spark: SparkSession, root: str) -> DataFrame:
    """Communities of usernames connected by games, with their sizes."""
    return gr.opponent_components(_games(spark, root))


# Positions ----------------------------------------------------------------------

def replay_positions_job(spark: SparkSession, root: str) -> DataFrame:
    """The position after every main-line ply of standard-rules games."""
    return pos.replay_positions(_texts(spark, root))


def score_positions_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct replayed positions scored with the built-in material evaluator."""
    positions = pos.replay_positions(_texts(spark, root))
    return pos.score_positions(positions, pos.material_evaluator, depth=0,
                               partitions=spark.sparkContext.defaultParallelism)


def rating_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Rapid rating 30 days after each player's last rapid game, from a fitted line."""
    return r.rating_forecast(_games(spark, root), horizon_days=30)


# Training reports, over the store and the games played out to full length -------

def _all_games(spark, root):
    return shared_views(_games(spark, root), read_table(spark, root, "long_games"))


def _all_scores(spark, root):
    return read_table(spark, root, "ply_scores").unionByName(read_table(spark, root, "long_scores"))


def ply_clocks_job(spark: SparkSession, root: str) -> DataFrame:
    """Clock time left after each ply and the time spent on it."""
    return tr.ply_clocks(_all_games(spark, root))


def time_pressure_mistakes_job(spark: SparkSession, root: str) -> DataFrame:
    """How often own moves are blunders, by the share of clock time left."""
    return tr.time_pressure_mistakes(_all_games(spark, root), _all_scores(spark, root))


def repeated_mistakes_job(spark: SparkSession, root: str) -> DataFrame:
    """Positions a player misplayed in at least two games."""
    return tr.repeated_mistakes(_all_games(spark, root), _all_scores(spark, root))


def mistake_phase_job(spark: SparkSession, root: str) -> DataFrame:
    """First blunders per player and game phase."""
    return tr.mistake_phase(_all_games(spark, root), _all_scores(spark, root))


def position_explorer_job(spark: SparkSession, root: str) -> DataFrame:
    """Moves played in every position a player reached, with results."""
    return tr.position_explorer(_all_games(spark, root))


def shared_position_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Every ply with the best score its position has in any game."""
    return tr.shared_position_scores(_all_games(spark, root), _all_scores(spark, root))


def advantage_results_job(spark: SparkSession, root: str) -> DataFrame:
    """Results of games in which a player stood at least three pawns better or worse."""
    return tr.advantage_results(_all_games(spark, root), _all_scores(spark, root))


def move_accuracy_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean evaluation lost per own move, by time class and month."""
    return tr.move_accuracy_trend(_all_games(spark, root), _all_scores(spark, root))


def better_moves_job(spark: SparkSession, root: str) -> DataFrame:
    """The best known move in the position of every mistake."""
    return tr.better_moves(_all_games(spark, root), _all_scores(spark, root))


def opening_preparation_job(spark: SparkSession, root: str) -> DataFrame:
    """At which ply games leave the moves a player usually meets in an opening."""
    return opening_preparation(_all_games(spark, root))


def elo_replay_job(spark: SparkSession, root: str) -> DataFrame:
    """Every player's rating after each month, worked out anew from all rated games."""
    return elo_replay(_all_games(spark, root))


def losing_run_results_job(spark: SparkSession, root: str) -> DataFrame:
    """Results by the number of losses that directly preceded the game."""
    return tr.losing_run_results(_all_games(spark, root))


def result_prediction_job(spark: SparkSession, root: str) -> DataFrame:
    """Expected result of every played game, from a model of the others."""
    return md.result_prediction(_texts(spark, root))


def blunder_risk_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Chance of a first blunder in every played game, learned from the scored ones."""
    return md.blunder_risk(_all_games(spark, root), _all_scores(spark, root))

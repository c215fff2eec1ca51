"""Column -> Column helpers shared by the operators. All run inside the JVM."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Draw result codes of a side: both sides of a drawn game carry one of these.
DRAW_RESULTS = ["agreed", "repetition", "stalemate", "insufficient", "50move", "timevsinsufficient"]

# Mate scores become this many centipawns, with the mate's sign (twenty pawns).
MATE_CP = 2000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def game_class(time_class="time_class", time_control="time_control", otherwise=None) -> Column:
    """The stated time class; else ``rapid`` when the control starts with ``600``.

    The prefix test also accepts ``6000``; a stated class is never replaced.
    ``otherwise`` is the value when neither applies (null by default).
    """
    tc, ctl = _c(time_class), _c(time_control)
    fallback = F.when(ctl.startswith("600"), F.lit("rapid"))
    if otherwise is not None:
        fallback = fallback.otherwise(F.lit(otherwise))
    return F.coalesce(tc, fallback)


def is_rapid(time_class="time_class", time_control="time_control") -> Column:
    """``game_class(...) == 'rapid'`` written as a disjunction on stored columns."""
    tc, ctl = _c(time_class), _c(time_control)
    return (tc == "rapid") | (tc.isNull() & ctl.startswith("600"))


def utc_date(epoch_seconds="end_time") -> Column:
    """UTC calendar date of an epoch-seconds value, independent of the session zone."""
    return F.date_from_unix_date(F.floor(_c(epoch_seconds) / 86400).cast("int"))


def utc_month(epoch_seconds="end_time", sep: str = "-") -> Column:
    """UTC ``YYYY-MM`` (or ``YYYY_MM`` with ``sep='_'``) of an epoch-seconds value."""
    return F.date_format(utc_date(epoch_seconds), f"yyyy{sep}MM")


def cutoff_epoch(as_of: dt.date | str | None, days: int) -> Column:
    """Epoch seconds of midnight UTC, ``days`` before ``as_of`` (today when None)."""
    if as_of is None:
        day = F.floor(F.unix_timestamp() / 86400)
    else:
        if isinstance(as_of, str):
            as_of = dt.date.fromisoformat(as_of)
        day = F.lit((as_of - dt.date(1970, 1, 1)).days)
    return (day - F.lit(days)).cast("long") * F.lit(86400)


def month_key(url="url") -> Column:
    """The last two path segments of a URL joined by ``_``: ``.../2024/01`` -> ``2024_01``."""
    u = _c(url)
    return F.concat(F.substring_index(F.substring_index(u, "/", -2), "/", 1), F.lit("_"),
                    F.substring_index(u, "/", -1))


def url_segment_int(url="url", from_end: int = 1) -> Column:
    """Path segment ``from_end`` from the end of a URL as an int; null unless all digits."""
    seg = F.substring_index(F.substring_index(_c(url), "/", -from_end), "/", 1)
    return F.when(seg.rlike("^[0-9]+$"), seg.try_cast("int"))


def own(is_white, white_value, black_value) -> Column:
    return F.when(_c(is_white), _c(white_value)).otherwise(_c(black_value))


def score_cp(score_type="score_type", score_value="score_value") -> Column:
    """A stored score in centipawns: ``cp`` as is; mate as +/-2000 (mate 0 is -2000)."""
    st, v = _c(score_type), _c(score_value)
    return (F.when(v.isNull(), F.lit(None).cast("long"))
            .when(st == "cp", v)
            .when(v > 0, F.lit(MATE_CP).cast("long"))
            .otherwise(F.lit(-MATE_CP).cast("long")))


def points(own_result, other_result=None) -> Column:
    """1 for a win, 0.5 for a draw code, else 0 (null stays 0)."""
    r = _c(own_result)
    draw = r.isin(DRAW_RESULTS)
    if other_result is not None:
        draw = draw & ~F.coalesce(_c(other_result) == "win", F.lit(False))
    return F.when(r == "win", 1.0).when(draw, 0.5).otherwise(0.0)

"""PGN text as columns: header tags and main-line move tokens, all with JVM regexes.

A PGN is ``[Name "value"]`` header lines, a blank line, then numbered SAN moves
with optional ``{comments}``, ``; line comments``, ``(side variations)`` at any
depth, ``$n`` glyphs, ``!``/``?`` annotations and a result.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def tag(pgn, name: str) -> Column:
    """Value of header ``[name "..."]`` as written, an empty one included; null when absent or no text.

    The name matches exactly and whole (``ECOUrl`` is not ``ECO``); a CR before the
    line end is never part of the value.
    """
    pattern = r'(?m)^\[' + name + r' "(.*)"\][ \t\r]*$'
    return F.when(_c(pgn).rlike(pattern), F.regexp_extract(_c(pgn), pattern, 1))


# What stands between moves: header lines, {comments}, ; comments to line end, $n glyphs.
_ASIDES = r'(?m)^\[[^\r\n]*\][ \t\r]*$|\{[^}]*\}|;[^\r\n]*|\$[0-9]+'
# Then, now that every token stands alone: move numbers (1. and 1...), game results, and
# the ! and ? annotations that end a move.
_NOT_MOVES = r'[0-9]+\.+|(?<![^\s()])(?:1-0|0-1|1/2-1/2|\*)(?![^\s()])|[!?]+(?=[\s()]|$)'
# A move token, or a parenthesis of a side variation.
_TOKEN = r'[()]|[^\s()]+'


# The same, with the clock reading of a comment as groups. Every match becomes a token
# @hmmss_fraction, which is @_ where there is no reading.
_CLOCKS = (r'(?m)^\[[^\r\n]*\][ \t\r]*$|\{[^}]*?\[%clk\s+([0-9]+):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,3}))?\][^}]*\}'
           r'|\{[^}]*\}|;[^\r\n]*|\$[0-9]+')


def main_line(pgn) -> Column:
    """Main-line move tokens in order, with trailing ``!`` and ``?`` removed.

    Side variations are dropped at any nesting depth. Null or empty text gives an empty
    array.
    """
    return _main_tokens(F.regexp_replace(F.coalesce(_c(pgn), F.lit("")), _ASIDES, " "))


def clocked_line(pgn) -> Column:
    """Main-line moves as structs of ``san`` and ``clock_ms``, the mover's time left after it.

    The reading is the first one in a comment between the move and the next; null when
    there is none.
    """
    marked = F.regexp_replace(F.coalesce(_c(pgn), F.lit("")), _CLOCKS, " @$1$2$3_$4 ")
    tokens = _main_tokens(F.replace(marked, F.lit(" @_ "), F.lit(" ")))
    with_next = _with(tokens, lambda all_tokens: F.transform(
        all_tokens, lambda token, at: F.struct(token.alias("san"), _clock_ms(F.get(all_tokens, at + 1)).alias("clock_ms"))))
    return F.filter(with_next, lambda ply: ~ply["san"].startswith("@"))


def _clock_ms(token: Column) -> Column:
    """Milliseconds of a clock token; null for any other token.

    The digits are read as one number and its minutes and hours then weighed, which is much
    cheaper than splitting the token: texts have one for nearly every move.
    """
    digits = F.replace(F.substring(token, 2, 30), F.lit("_"), F.lit(".")).try_cast("double")

    def total(read):
        return read - F.floor(read / 100_000) * 40_000 - F.floor(read / 10_000_000) * 2_400_000

    return F.when(token.startswith("@"), _with(F.floor(digits * 1000 + 0.5), total))


def _with(value: Column, then) -> Column:
    """``then(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def _main_tokens(moves: Column) -> Column:
    """Tokens outside side variations; a text with a parenthesis is walked once."""
    return _with(F.regexp_replace(moves, _NOT_MOVES, " "), _outside_variations)


def _outside_variations(text: Column) -> Column:
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), 0)
    depth_walk = F.aggregate(
        tokens,
        F.struct(F.lit(0).alias("d"), F.array().cast("array<string>").alias("out")),
        lambda acc, t: F.when(t == "(", F.struct((acc["d"] + 1).alias("d"), acc["out"].alias("out")))
        .when(t == ")", F.struct((acc["d"] - 1).alias("d"), acc["out"].alias("out")))
        .when(acc["d"] == 0, F.struct(acc["d"].alias("d"), F.concat(acc["out"], F.array(t)).alias("out")))
        .otherwise(acc),
        lambda acc: acc["out"],
    )
    return F.when(F.instr(text, "(") > 0, depth_walk).otherwise(tokens)

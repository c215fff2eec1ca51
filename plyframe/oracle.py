"""SQL statements (DuckDB dialect) that state what several jobs return.

Each ``<name>.sql`` file sits in a ``sql`` folder beside the operators it
describes and reads the tables as views named after them. They serve as an
independent statement of the results, used to test the Spark jobs.
"""

from pathlib import Path


_ROOT = Path(__file__).resolve().parent


def load_all() -> dict[str, str]:
    """Map of job name to its SQL text."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.glob("**/sql/*.sql"))}

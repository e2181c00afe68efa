"""Independent reference implementations of the queries in DuckDB SQL.

Each is stored next to its query as ``<package>/sql/<query>.sql``, reads the inputs from views of
the same name, and assumes the default settings. Tests compare each query with its reference SQL.
"""

from pathlib import Path

_MODULE_DIR = Path(__file__).parent


def find_crosscheck_files() -> dict[str, Path]:
    """Return the available reference SQL files, keyed by query name."""
    return {path.stem: path for path in sorted(_MODULE_DIR.parent.glob("*/sql/*.sql"))}


def build_crosscheck_sql(query_name: str) -> str:
    """Combine the shared definitions and the query's reference SQL into a single statement."""
    shared_sql = (_MODULE_DIR / "cleansed_inputs.sql").read_text(encoding="utf-8")
    query_sql = find_crosscheck_files()[query_name].read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{query_sql})"

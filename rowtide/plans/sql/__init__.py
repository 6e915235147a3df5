"""Reference implementations of the jobs in DuckDB SQL.

Each ``<job>.sql`` reads views named after the input tables and may use the common table expressions
(CTEs) in ``_terms.sql``. The queries favor clear correctness over scalability, and the tests
compare each job's output with its reference query.
"""

from importlib.resources import files

_SHARED_TERMS_FILE = "_terms.sql"


def prepend_shared_terms(statement: str) -> str:
    """Prepend the shared CTEs to a statement to form a self-contained query."""
    shared_ctes = (
        files(__name__).joinpath(_SHARED_TERMS_FILE).read_text(encoding="utf-8")
    )
    return f"{shared_ctes}SELECT * FROM (\n{statement}\n)"


def load_statements() -> dict[str, str]:
    """Load the available reference queries, including the shared CTEs, keyed by job name."""
    return {
        path.name.removesuffix(".sql"): prepend_shared_terms(
            path.read_text(encoding="utf-8")
        )
        for path in sorted(files(__name__).iterdir(), key=lambda path: path.name)
        if path.name.endswith(".sql") and path.name != _SHARED_TERMS_FILE
    }

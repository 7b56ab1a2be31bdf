"""Independent DuckDB statements of what the queries return, which the tests compare them with.

Each file is named for what it computes. `{{name}}` stands for another file as a subquery. The
relations `logs` and `label_rows` are the dashboard window and the label table, unless a statement
defines them otherwise.
"""

import re
from importlib.resources import files

_DEFAULT_INPUT_CTES = """WITH
  logs AS (FROM log_archive WHERE timestamp >= TIMESTAMPTZ '2024-02-01 06:00:00+00'),
  label_rows AS (FROM content_topics)
"""


def has_sql(name: str) -> bool:
    """Whether SQL can state the query's result; it cannot for sketches and learned models."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def build_query_sql(name: str) -> str:
    """A complete statement over the snapshot's tables, for a DuckDB session in UTC."""
    return f"{_DEFAULT_INPUT_CTES}SELECT * FROM {_render_subquery(name)}"


def _render_subquery(name: str) -> str:
    text = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return (
        "(\n"
        + re.sub(r"\{\{(\w+)\}\}", lambda used: _render_subquery(used[1]), text)
        + ")"
    )

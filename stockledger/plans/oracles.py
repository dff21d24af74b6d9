"""Reference SQL for queries whose result SQL can state, used by the tests.

Each ``.sql`` file in ``stockledger/plans/sql`` is named for the query it
computes and runs in DuckDB over the raw tables registered as views under
their names.
"""

from __future__ import annotations

from importlib import resources


PREFIX_MARK = "-- on loaded_tables"


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text.

    Files that start with ``-- on loaded_tables`` are queries over the loaded
    tables; they run after the CTEs of ``loaded_tables.sql``, which derive
    those tables from the raw ones.
    """
    folder = resources.files("stockledger.plans") / "sql"
    if not folder.is_dir():
        return {}
    texts = {f.name[:-4]: f.read_text() for f in folder.iterdir() if f.name.endswith(".sql")}
    prefix = texts.pop("loaded_tables", "")
    out = {}
    for name, text in texts.items():
        if text.startswith(PREFIX_MARK):
            out[name] = prefix + "\n" + text.strip()
        else:
            out[name] = text
    return out

"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file reads the raw inputs under their own names
(``customers``, ``customer_orders``, ...).  A line ``-- include: <name>``
is replaced by the text of ``<name>.sql``, so the model's staging and
dimension rules are written once.  The tests run these files in DuckDB and
compare their rows with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    raw = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    lines = []
    for line in raw.splitlines():
        stripped = line.strip()
        if stripped.startswith("-- include:"):
            lines.append(sql_text(stripped.split(":", 1)[1].strip()))
        else:
            lines.append(line)
    return "\n".join(lines)


def available() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )

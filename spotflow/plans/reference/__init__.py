"""Reference SQL, one ``<job>.sql`` file per job, over the stored tables as views.

Each statement states what one job returns, written independently of the Spark code
(plain SQL over the base columns), so that tests can run it on an embedded SQL engine
and compare the result with the job's.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in this folder."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}

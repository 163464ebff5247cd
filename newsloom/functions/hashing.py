"""Seeded, reproducible random order keys.

``rand()`` changes when a task is retried, so every random draw here orders
rows by an md5 of the seed, a stage name, the group keys and the row key.
The value is a pure function of the row, so a retried or re-planned task
draws exactly the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def order_key(seed: int | str, stage: str, *cols: Column | str) -> Column:
    parts = [F.lit(str(seed)), F.lit(stage)]
    parts += [F.col(c).cast("string") if isinstance(c, str) else c.cast("string")
              for c in cols]
    return F.md5(F.concat_ws(":", *parts))

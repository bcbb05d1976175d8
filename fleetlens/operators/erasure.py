"""Find rows that name certain devices, to remove them."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Columns of each stored table in which a device can be named.
NAMING_COLUMNS = {
    "messages": ["topic", "value"],
    "lines": ["line"],
    "mqtt_log": ["topic", "payload"],
    "samples": ["device_id"],
    "frames": ["device_id"],
    "calibrations": ["device_id"],
    "commands": ["device_id"],
}


def names_device(columns: Sequence[str], devices: Sequence[str]) -> Column:
    """True where one of the columns holds one of the ids, never null.

    An id counts only with no letter or digit of any script beside it. Binary columns are read as
    UTF-8, in which an invalid byte is neither. An empty id names nobody.
    """
    ids = sorted({d for d in devices if d})
    if not ids:
        return F.lit(False)
    any_id = "|".join(re.sub(r"([^\w\s])", r"\\\1", d, flags=re.ASCII) for d in ids)
    pattern = rf"(^|[^\p{{L}}\p{{Nd}}])({any_id})([^\p{{L}}\p{{Nd}}]|$)"
    found = F.lit(False)
    for column in columns:
        found = found | F.coalesce(F.col(column).cast("string").rlike(pattern), F.lit(False))
    return found

"""Service-name mapping applied to both the catalogue and the facts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two catalogue names that the reports merge into one service.
DEFAULT_ALIASES: Mapping[str, str] = {
    "FISH_BUY": "FISH_BUY_HUNTER",
    "FISH_HUNTER": "FISH_BUY_HUNTER",
}

# Service names are reported as bounded text of this many characters.
SERVICE_NAME_LENGTH = 100


def map_service_name(
    col: Column | str,
    aliases: Mapping[str, str] = DEFAULT_ALIASES,
    max_length: int = SERVICE_NAME_LENGTH,
) -> Column:
    """Map aliased names to their merged name; keep any other name exactly.

    Other names keep case, spaces and Unicode and are cut to their first
    ``max_length`` characters. The comparison is exact, so ``'FISH_BUY '`` with
    a trailing space is not an alias.
    """
    col = F.col(col) if isinstance(col, str) else col
    targets: dict[str, list[str]] = {}
    for source, target in aliases.items():
        targets.setdefault(target, []).append(source)
    mapped = None
    for target, sources in targets.items():
        cond = col.isin(sources)
        mapped = F.when(cond, F.lit(target)) if mapped is None else mapped.when(cond, F.lit(target))
    kept = F.substring(col, 1, max_length)
    return kept if mapped is None else mapped.otherwise(kept)

"""Operating system attributes parsed from a browser user agent string.

All expressions are native Spark functions, so they run inside whole-stage
code generation with no Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnscope.config import (
    OS_FAMILY_BY_TOKEN,
    OS_RULES,
    OS_VERSION_BY_TOKEN,
    WINDOWS_NT_PREFIX,
)

# Text inside the first pair of parentheses.
_FIRST_PARENS = r"\(([^)]*)\)"


def platform_text(agent: Column) -> Column:
    """Whole text inside the agent's first parentheses; null without them."""
    return F.when(agent.rlike(_FIRST_PARENS), F.regexp_extract(agent, _FIRST_PARENS, 1))


def platform_token(agent: Column) -> Column:
    """Platform text cut before its first ';' and trimmed; null without parentheses."""
    return F.trim(F.substring_index(platform_text(agent), ";", 1))


def _recode(value: Column, mapping: dict[str, str]) -> Column:
    """Exact, case-sensitive lookup; unmapped values pass through."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.element_at(lookup, value), value)


def os_family_of_token(token: Column) -> Column:
    """Token to Mac, Linux or Windows; other tokens stay as they are."""
    return F.when(token.startswith(WINDOWS_NT_PREFIX), F.lit("Windows")).otherwise(
        _recode(token, OS_FAMILY_BY_TOKEN)
    )


def os_version_of_token(token: Column) -> Column:
    """Token to a specific operating system; other tokens stay as they are."""
    return _recode(token, OS_VERSION_BY_TOKEN)


def os_family(agent: Column) -> Column:
    return os_family_of_token(platform_token(agent))


def os_version(agent: Column) -> Column:
    return os_version_of_token(platform_token(agent))


def os_by_rules(platform: Column) -> Column:
    """First rule whose text occurs in the platform text; else the text itself."""
    expr = platform
    for needle, name in reversed(OS_RULES):
        expr = F.when(platform.contains(needle), F.lit(name)).otherwise(expr)
    return expr


def os_family_by_rules(platform: Column) -> Column:
    """Family by substring: Mac, then Windows, then Linux; else the platform text."""
    mac = platform.contains("Macintosh") | platform.contains("iPhone") | platform.contains("iPad")
    return (
        F.when(mac, F.lit("Mac"))
        .when(platform.contains("Windows"), F.lit("Windows"))
        .when(platform.contains("X11"), F.lit("Linux"))
        .otherwise(platform)
    )

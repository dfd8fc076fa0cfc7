"""URL parts as native string expressions (no scheme is required, unlike ``parse_url``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def url_host(url: str | Column) -> Column:
    """Host: drop every ``android-app://``, ``http://`` and ``https://``, then cut at ``/`` and ``?``."""
    u = _c(url)
    for prefix in ("android-app://", "http://", "https://"):
        u = F.replace(u, F.lit(prefix), F.lit(""))
    return F.split_part(F.split_part(u, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(url: str | Column) -> Column:
    """Path without the leading slash and query; a bare host gives itself."""
    u = _c(url)
    for prefix in ("http://", "https://"):
        u = F.replace(u, F.lit(prefix), F.lit(""))
    slash = F.instr(u, "/")
    query = F.instr(u, "?")
    rest = (F.when(slash > 0, F.substr(u, slash + 1))
            .when(query > 0, F.substr(u, query + 1))
            .otherwise(u))
    return F.split_part(rest, F.lit("?"), F.lit(1))


def url_parameter(url: str | Column, name: str) -> Column:
    """Text after the first ``name=`` up to ``&``, undecoded; empty or absent gives NULL."""
    u = _c(url)
    token = f"{name}="
    at = F.instr(u, token)
    after = F.when(at > 0, F.substr(u, at + len(token)))
    return F.nullif(F.split_part(after, F.lit("&"), F.lit(1)), F.lit(""))

"""Reference SQL (DuckDB dialect) that states what several jobs return.

Each ``<name>.sql`` file is a complete query over the stored tables registered
as views under their own names.  ``{analyzed}`` in a file stands for the
shared subquery of the file named in ``FRAGMENTS`` (``{analyzed}`` is
``analyzed_rows.sql``, ``{hits}`` is ``search_hits.sql`` and so on).  Tests compare the Spark jobs
with these statements.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


# Shared subqueries: placeholder name -> file.  Later entries may use earlier ones.
FRAGMENTS = {
    "current": "current_rows",
    "published": "published_ts",
    "analyzed": "analyzed_rows",
    "tokens": "title_tokens",
    "hits": "search_hits",
    "details": "video_details",
    "channels": "channel_stats",
    "leaderboard": "leaderboard_rows",
    "keywords": "keyword_rows",
    "summary": "summary_rows",
    "top_views": "top_views_rows",
    "top_engagement": "top_engagement_rows",
    "recommendations": "recommendation_rows",
}


def _expand(body: str) -> str:
    for _ in range(4):
        for key, file in FRAGMENTS.items():
            token = "{" + key + "}"
            if token in body:
                body = body.replace(token, _text(file))
    return body


def reference_sql(name: str) -> str:
    """The complete reference statement for job ``name``."""
    return _expand(_text(name))


def available() -> list[str]:
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n not in FRAGMENTS.values())

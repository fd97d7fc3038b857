"""Query strings as a table function."""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import unquote_to_bytes

from pyspark.sql import functions as F

_BAD_ESCAPE = re.compile("%(?![0-9A-Fa-f]{2})")


def decoded(text: str) -> str:
    """``text`` with '+' as a space and escapes as UTF-8; as written if an escape or its bytes are malformed."""
    if _BAD_ESCAPE.search(text):
        return text
    try:
        return unquote_to_bytes(text.replace("+", " ")).decode()
    except UnicodeDecodeError:
        return text


class QueryParameters:
    """The parameters of one query string in order; one without '=' has a null value."""

    def eval(self, query: str) -> Iterator[tuple[str, str | None]]:
        for piece in (query or "").split("&"):
            name, given, value = piece.partition("=")
            if piece:
                yield decoded(name), decoded(value) if given else None


def query_parameters():
    """Table function (query) -> rows of (name, value); register it with ``spark.udtf`` to use it in SQL."""
    return F.udtf(QueryParameters, returnType="name string, value string")

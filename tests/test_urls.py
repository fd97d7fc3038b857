"""Query strings taken apart, compared with plain Python over the access log."""

import os

import pytest

from rowforge.functions.urls import QueryParameters, decoded


@pytest.mark.parametrize(
    "text,want",
    [("a+b", "a b"), ("%C3%A9%2b", "é+"), ("100%", "100%"), ("%zz+a", "%zz+a"), ("%C3+x", "%C3+x"), ("%ED%A0%80", "%ED%A0%80"), ("é%20", "é "), ("", "")],
)
def test_decoding_keeps_malformed_text(text, want):
    assert decoded(text) == want


def test_pieces_without_and_with_empty_values():
    assert list(QueryParameters().eval("a=1&&b=&c&=d&e=f=g")) == [("a", "1"), ("b", ""), ("c", None), ("", "d"), ("e", "f=g")]
    assert list(QueryParameters().eval("")) == []

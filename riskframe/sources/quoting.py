"""Data lines of delimited text whose quoted fields may hold separators and line feeds.

Only a line feed ends a line; a carriage return right before it belongs to the
line end, any other is text.  A field that starts with a double quote ends at
the next one that isn't doubled; quotes elsewhere in a field are text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

_TO_CLOSING_QUOTE = re.compile(r'(?:[^"]|"")*+"')


def open_after(line: str, inside: bool, sep: str = "\t") -> bool:
    """Whether a quoted field is open at the end of a line that began ``inside`` one, or outside."""
    if '"' not in line:
        return inside
    at = 0
    if not inside:
        inside = line.startswith('"')
        at = int(inside)
    while True:
        if inside:
            closed = _TO_CLOSING_QUOTE.match(line, at)
            if not closed:
                return True
            at = closed.end()
        at = line.find(sep, at) + 1
        if not at:
            return False
        inside = line.startswith('"', at)
        at += inside


def data_lines(lines: Iterable[str], sep: str = "\t") -> Iterator[tuple[int, str, bool]]:
    """(number of its first line from 0, text, whether a quoted field is still open) for each data line."""
    parts, first, inside = [], 0, False
    for number, line in enumerate(lines):
        first = first if parts else number
        inside = open_after(line, inside, sep)
        parts.append(line)
        if not inside:
            yield first, "\n".join(parts).removesuffix("\r"), False
            parts = []
    if parts:
        yield first, "\n".join(parts), True


def fields(text: str, sep: str = "\t") -> list[str]:
    """The fields of one data line; a field left open holds the rest of the text."""
    if '"' not in text:
        return text.split(sep)
    out, at = [], 0
    while True:
        quoted = ""
        if text.startswith('"', at):
            closed = _TO_CLOSING_QUOTE.match(text, at + 1)
            if not closed:
                return [*out, text[at + 1:].replace('""', '"')]
            quoted, at = closed[0][:-1].replace('""', '"'), closed.end()
        end = text.find(sep, at)
        out.append(quoted + (text[at:] if end < 0 else text[at:end]))
        if end < 0:
            return out
        at = end + 1

"""Cut elements out of a JSON text and leave every other character as it is."""

from __future__ import annotations

import json
import re
from collections.abc import Collection

# Strings in either kind of quotes, structure characters, white space, and anything else (numbers, names, literals).
_TOKEN = re.compile(r'''"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|[{}\[\],:]|\s+|[^\s{}\[\],:"']+''', re.S)


def _name(token: str) -> str:
    """A field name without its quotes and escapes."""
    if token[0] == '"':
        return json.loads(token, strict=False)
    if token[0] == "'":
        return json.loads('"' + token[1:-1].replace("\\'", "'").replace('"', '\\"') + '"', strict=False)
    return token


def without_elements(text: str, field: str, drop: Collection[int]) -> str:
    """The object ``text`` without the elements numbered ``drop`` of its array ``field``.

    ``text`` must be one valid JSON object; single-quoted strings and unquoted names are
    understood. A repeated field name counts with its last value, as it does for a reader.
    """
    spans: list[tuple[int, int]] = []
    depth, name, inside, start = 0, None, False, 0
    last = ""
    for token in _TOKEN.finditer(text):
        t = token.group()
        if t.isspace():
            continue
        if t in ("]", "}"):
            depth -= 1
            if inside and depth == 1:
                if last != "[" or spans:
                    spans.append((start, token.start()))
                inside = False
        elif t == "," and inside and depth == 2:
            spans.append((start, token.start()))
            start = token.end()
        elif t == ":" and depth == 1:
            name = _name(last)
        if t in ("[", "{"):
            depth += 1
            if t == "[" and depth == 2 and name == field:
                spans, inside, start = [], True, token.end()
        last = t
    if not spans:
        return text
    kept = [text[a:b] for i, (a, b) in enumerate(spans) if i not in drop]
    return text[: spans[0][0]] + ",".join(kept) + text[spans[-1][1] :]

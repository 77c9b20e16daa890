"""Row-by-row Python versions of the payload rules, used to check the Spark jobs.

Deliberately simple and slow: a small JSON reader for the accepted dialect
(standard JSON plus single-quoted strings and unquoted field names; a
repeated field name keeps its last value), and the status, field and
sighting rules written out directly.
"""

from __future__ import annotations

import json
import re

WS = " \t\n\r"


class Bad(Exception):
    pass


class Reader:
    def __init__(self, text: str):
        self.s = text
        self.i = 0

    def ws(self):
        while self.i < len(self.s) and self.s[self.i] in WS:
            self.i += 1

    def peek(self):
        return self.s[self.i] if self.i < len(self.s) else ""

    def value(self):
        self.ws()
        c = self.peek()
        if c == "{":
            return self.obj()
        if c == "[":
            return self.arr()
        if c in "\"'":
            return ("string", self.string())
        if c == "t" and self.s.startswith("true", self.i):
            self.i += 4
            return ("bool", True)
        if c == "f" and self.s.startswith("false", self.i):
            self.i += 5
            return ("bool", False)
        if c == "n" and self.s.startswith("null", self.i):
            self.i += 4
            return ("null", None)
        m = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?").match(self.s, self.i)
        if m and m.end() > self.i:
            self.i = m.end()
            return ("number", m.group(0))
        raise Bad(f"unexpected {c!r} at {self.i}")

    def string(self):
        q = self.s[self.i]
        self.i += 1
        out = []
        while True:
            if self.i >= len(self.s):
                raise Bad("unterminated string")
            c = self.s[self.i]
            if c == q:
                self.i += 1
                return "".join(out)
            if c == "\\":
                self.i += 1
                e = self.s[self.i] if self.i < len(self.s) else ""
                simple = {'"': '"', "\\": "\\", "/": "/", "b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t", "'": "'"}
                if e == "u":
                    h = self.s[self.i + 1:self.i + 5]
                    if not re.fullmatch(r"[0-9a-fA-F]{4}", h):
                        raise Bad("bad \\u escape")
                    cp = int(h, 16)
                    self.i += 5
                    if 0xD800 <= cp < 0xDC00 and self.s.startswith("\\u", self.i):
                        lo = int(self.s[self.i + 2:self.i + 6], 16)
                        if 0xDC00 <= lo < 0xE000:
                            cp = 0x10000 + ((cp - 0xD800) << 10) + (lo - 0xDC00)
                            self.i += 6
                    out.append(chr(cp))
                    continue
                if e in simple and (e != "'" or q == "'"):
                    out.append(simple[e])
                    self.i += 1
                    continue
                raise Bad("bad escape")
            if ord(c) < 0x20:
                raise Bad("control character in string")
            out.append(c)
            self.i += 1

    def name(self):
        self.ws()
        c = self.peek()
        if c in "\"'":
            return self.string()
        # Unquoted names: letters, digits, underscore and dollar, as JavaScript
        # identifiers and numeric keys.
        m = re.compile(r"[\w$]+").match(self.s, self.i)
        if not m:
            raise Bad("bad field name")
        self.i = m.end()
        return m.group(0)

    def obj(self):
        self.i += 1
        fields: dict = {}
        self.ws()
        if self.peek() == "}":
            self.i += 1
            return ("object", fields)
        while True:
            k = self.name()
            self.ws()
            if self.peek() != ":":
                raise Bad("expected colon")
            self.i += 1
            v = self.value()
            fields.pop(k, None)
            fields[k] = v
            self.ws()
            c = self.peek()
            self.i += 1
            if c == "}":
                return ("object", fields)
            if c != ",":
                raise Bad("expected , or }")

    def arr(self):
        self.i += 1
        items = []
        self.ws()
        if self.peek() == "]":
            self.i += 1
            return ("array", items)
        while True:
            items.append(self.value())
            self.ws()
            c = self.peek()
            self.i += 1
            if c == "]":
                return ("array", items)
            if c != ",":
                raise Bad("expected , or ]")


def parse_one_object(text: str):
    r = Reader(text)
    v = r.value()
    r.ws()
    if r.i != len(text):
        raise Bad("text after the value")
    if v[0] != "object":
        raise Bad("not an object")
    return v


def plain(v):
    kind, x = v
    if kind == "object":
        return {k: plain(y) for k, y in x.items()}
    if kind == "array":
        return [plain(y) for y in x]
    if kind == "number":
        return float(x) if set(x) & set(".eE") else int(x)
    return x


def render(v) -> str:
    """Text of a field value: strings as is, other values as compact JSON."""
    kind, x = v
    if kind == "string":
        return x
    if kind == "bool":
        return "true" if x else "false"
    if kind == "number":
        return x
    return json.dumps(plain(v), separators=(",", ":"), ensure_ascii=False)


def classify(value: bytes | None):
    """(status, message object or None) for one payload."""
    if value is None:
        return "empty", None
    try:
        text = value.decode("utf-8")
        utf8 = True
    except UnicodeDecodeError:
        text, utf8 = None, False
    if utf8 and re.fullmatch(r"[ \t\n\x0b\f\r]*(null[ \t\n\x0b\f\r]*)?", text):
        return "empty", None
    if not utf8:
        return "malformed", None
    try:
        msg = parse_one_object(text)
    except (Bad, IndexError, ValueError):
        return "malformed", None
    fields = msg[1]
    faces = fields.get("captureFaces")
    if faces is None or faces[0] == "null":
        return "no_faces", msg
    if faces[0] != "array":
        return "malformed", None
    for f in faces[1]:
        if f[0] == "null":
            continue
        if f[0] != "object":
            return "malformed", None
        vids = f[1].get("vids")
        if vids is None or vids[0] == "null":
            continue
        if vids[0] != "array" or any(e[0] in ("array", "object") for e in vids[1]):
            return "malformed", None
    return "ok", msg


def field_text(msg, name: str, default: str) -> str:
    v = msg[1].get(name)
    if v is None or v[0] == "null":
        return default
    return render(v)


def usable_seconds(t: str):
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    n = int(t)
    return n if -62135596800 <= n <= 253402300799 else None


def vid_text(e) -> str:
    return "null" if e[0] == "null" else render(e)


def sightings(msg):
    """(face_index, vid) for every vid element of every face with a vids array."""
    out = []
    for i, f in enumerate(msg[1]["captureFaces"][1]):
        if f[0] != "object":
            continue
        vids = f[1].get("vids")
        if vids is None or vids[0] != "array":
            continue
        out.extend((i, vid_text(e)) for e in vids[1])
    return out

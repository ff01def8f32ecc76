"""Finds secrets in documents by reading them as source and configuration text.

Three plain patterns find the usual shapes: a sensitive word with a value, cloud access
keys and long hexadecimal runs.  Beyond them, assignments are parsed into names and
values, constants are followed to where they are used, and a literal is reported when the
name it ends up under is sensitive and the literal looks like a secret: in
``k = "pX9-wq2L"; db.login_pwd = k`` the first line holds the secret.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log2
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.llm.frames import map_rows

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "literal")

# How far a word in a name marks what the name holds as secret.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "apikey": 1.0,
             "token": 0.9, "credential": 0.9, "credentials": 0.9, "pass": 0.8, "auth": 0.6, "key": 0.4, "private": 0.4,
             "access": 0.3, "api": 0.3, "signing": 0.3, "encryption": 0.3, "client": 0.2, "db": 0.2}
# Words that name something about a secret rather than the secret itself.
ABOUT = {"public", "path", "file", "url", "uri", "name", "type", "length", "len", "id", "field", "header", "prompt",
         "hint", "label", "policy", "count", "limit", "expiry", "ttl", "max", "min", "tokenizer"}
PLACEHOLDER = re.compile(r"(?i)change.?me|example|placeholder|redacted|dummy|your[-_ ]|^x+$|^\*+$|^(.)\1*$|^<.*>$"
                         r"|\{[^{}]*\}|^(?:none|null|true|false|undefined|required|optional)$")
NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# A name, perhaps quoted, an assignment sign, and what is assigned up to the end of the expression.
PAIR = re.compile(r"""(?<![\w$.-])["']?([A-Za-z_$][\w$.-]*+)["']?(?:\x20*:\x20*[A-Za-z][\w.]*+(?=\x20*=[^=]))?"""
                  r"""\x20*(?::=|=>|=(?!=)|:(?![:/]))\x20*(?=[\w"'$`|>])""")
# Literals of several lines: triple quotes, backticks, and key files in plain quotes.
LINES = re.compile(r"""\"{3}(.*?)\"{3}|'{3}(.*?)'{3}|`([^`]*)`|"(-----BEGIN\x20[^"]*)"|'(-----BEGIN\x20[^']*)'""", re.DOTALL)
# A YAML block value up to its first text, and the sign before it.
BLOCK = re.compile(r"[|>][+\d-]*[\x20\t]*(?:\x20#[^\n]*)?\n(?:[\x20\t]*\n)*+(\x20+)(?=[^\s])")
TERM = re.compile(r""""((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|([\w$][\w$.+/@!#%^*~-]*+=*)""")
PLUS = re.compile(r"\x20*[+.]?\x20*(?=[\"'])|\x20*\+\x20*")
THRESHOLD = 0.5
# A constant lists its literals itself up to about so many characters; of longer ones it holds the parts.
LISTED = 2000


class Constant(NamedTuple):
    """What a name holds: the literals at its start and, if there are more, the constants it is made of."""
    literals: tuple[tuple[int, int, bool], ...]
    parts: tuple[Constant, ...] = ()


class Span(NamedTuple):
    """A finding in code points; ``value_start`` to ``value_end`` is the secret itself."""
    start: int
    kind: int
    end: int
    value_start: int
    value_end: int


def _name_score(name: str) -> float:
    words = [w.lower() for w in NAME_PARTS.findall(name)]
    if not words or words[-1] in ABOUT or words[0] in ("public", "max", "min"):
        return 0.0
    return min(1.0, sum(SENSITIVE.get(w, 0.0) for w in set(words)))


def _literal_score(value: str, quoted: bool) -> float:
    """Near 1 for what looks made up to be secret, near 0 for placeholders and ordinary words."""
    if len(value) < 6 or " " in value.strip() and len(value) < 20 or PLACEHOLDER.search(value):
        return 0.0
    entropy = -sum(n / len(value) * log2(n / len(value)) for n in Counter(value).values())
    kinds = sum(any(test(c) for c in value) for test in (str.islower, str.isupper, str.isdigit)) + (not value.isalnum())
    if not quoted and kinds < 2:
        return 0.0
    return min(1.0, 0.2 * kinds + 0.2 * entropy)


def _lines_literal(text: str, at: int, line_start: int) -> tuple[int, int, int] | None:
    """Start and end of the literal of several lines at ``at``, and where the expression goes on."""
    if text[at] in "\"'`":
        found = LINES.match(text, at)
        return found and (*found.span(found.lastindex), found.end())
    found = BLOCK.match(text, at) if text[at] in "|>" else None
    if not found:
        return None
    indent, end = found[1], found.end()
    outer = text[line_start:at]
    if len(indent) <= len(outer) - len(outer.lstrip(" ")):
        return None
    following = found.start(1)
    while following < len(text):
        stop = text.find("\n", following)
        stop = len(text) if stop < 0 else stop
        if text.startswith(indent, following):
            end = stop
        elif text[following:stop].strip():
            break
        following = stop + 1
    return found.end(), end, end


def _joined(parts: list[Constant]) -> Constant:
    """One constant of several, which are shared and not copied if they are long."""
    if len(parts) == 1:
        return parts[0]
    literals, size = {}, 0
    for part in parts:
        for literal in part.literals:
            if size > LISTED:
                return Constant(tuple(literals), tuple(parts))
            if literal not in literals:
                literals[literal] = None
                size += literal[1] - literal[0]
    return Constant(tuple(literals), tuple(parts) if any(part.parts for part in parts) else ())


def _literals(text: str) -> set[tuple[int, int]]:
    """Spans of literals that are assigned, directly or through other names, to sensitive names."""
    held: dict[str, Constant] = {}
    found, reported, scores = set(), {}, {}
    offset = 0
    for line in text.split("\n"):
        if "=" in line or ":" in line:
            for pair in PAIR.finditer(line):
                values, at = {}, pair.end()
                while at < len(line):
                    if several := _lines_literal(text, offset + at, offset):
                        start, end, after = several
                        value, at = Constant(((start, end, True),)), after - offset
                    elif term := TERM.match(line, at):
                        quoted = term[3] is None
                        group = 3 if not quoted else 1 if term[1] is not None else 2
                        value = None if quoted else held.get(term[3].rstrip(".;,"))
                        start, end = offset + term.start(group), offset + term.end(group)
                        value, at = value or Constant(((start, end, quoted),)), term.end()
                    else:
                        break
                    if value.parts or any(b > a for a, b, _ in value.literals):
                        values[id(value)] = value
                    joint = PLUS.match(line, at) if at <= len(line) else None
                    if not joint or not joint[0].strip():
                        break
                    at = joint.end()
                if not values:
                    held.pop(pair[1], None)
                    continue
                value = held[pair[1]] = _joined(list(values.values()))
                weight = _name_score(pair[1])
                if weight and id(value) not in reported:
                    if value.literals not in scores:
                        whole = "".join(text[a:b] for a, b, _ in value.literals)
                        scores[value.literals] = _literal_score(whole, any(q for *_, q in value.literals))
                    if weight * scores[value.literals] >= THRESHOLD:
                        waiting = [value]
                        while waiting:
                            part = waiting.pop()
                            if id(part) not in reported:
                                reported[id(part)] = part
                                found.update((a, b) for a, b, _ in part.literals)
                                waiting += part.parts
        offset += len(line) + 1
    return found


def find_secrets(text: str | None) -> list[Span]:
    """All findings of a text by start, then kind; the kinds' spans may overlap."""
    text = text or ""
    spans = [Span(m.start(), 0, m.end(), *m.span(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    for kind, pattern in ((1, ACCESS), (2, HEX)):
        spans += [Span(m.start(), kind, m.end(), *m.span()) for m in pattern.finditer(text)]
    if "=" in text or ":" in text:
        spans += [Span(a, 3, b, a, b) for a, b in _literals(text)]
    return sorted(spans)


def secret_spans(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, spans) of every document; a span has kind, start and end in code points, end exclusive.

    NULL and empty texts have no spans.  Repeated rows stay; other columns are left out.
    """

    def scan(text: str | None) -> tuple[list[dict]]:
        return ([{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in find_secrets(text)],)

    return map_rows(documents, [text_column], scan, "spans array<struct<kind: string, start: bigint, end: bigint>>",
                    keep=[id_column])


def mask_secrets(documents: DataFrame, text_column: str = "text", mask: str = "[REDACTED]") -> DataFrame:
    """The documents with every secret value replaced by ``mask``; all rows and columns are kept.

    Overlapping values become one mask.  A NULL text stays NULL.
    """

    def masked(text: str | None) -> tuple[str | None]:
        parts, done = [], 0
        for start, end in sorted((s.value_start, s.value_end) for s in find_secrets(text)):
            if start >= done:
                parts += [text[done:start], mask]
            done = max(done, end)
        return ("".join(parts) + text[done:] if parts else text,)

    others = [c for c in documents.columns if c != text_column]
    return map_rows(documents, [text_column], masked, f"`{text_column}` string", keep=others).select(documents.columns)


def span_list(spans: str, kinds: tuple[str, ...] = KINDS) -> F.Column:
    """``kind:start:end`` of the spans of these kinds, joined by commas."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

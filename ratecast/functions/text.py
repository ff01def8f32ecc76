"""Text clean-up expressions: HTML cell text and SQL-safe column names."""

from __future__ import annotations

import json
import re
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every named character reference of HTML with its characters, as one constant map.
NAMED_REFERENCES = json.dumps({name.removesuffix(";"): text for name, text in html5.items()})
# Some names are also read without a semicolon, even in front of more letters.
OPEN_NAMES = "|".join(sorted((name for name in html5 if not name.endswith(";")), key=lambda name: (-len(name), name)))
_REFERENCE = rf"&(#[xX][0-9a-fA-F]+;?|#[0-9]+;?|[A-Za-z][A-Za-z0-9]*;|(?:{OPEN_NAMES}))"
# Numbers 128 to 159 are read as Windows-1252, where that has a character.
WINDOWS_1252 = [bytes([i]).decode("cp1252", "ignore") or chr(i) for i in range(128, 160)]

# Markup in the order a browser reads it: comments, scripts and styles with all they hold,
# declarations, and tags, in which a quoted attribute value may hold any character.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+)?+)*+"""
_MARKUP = (r"(?is)<!--(?:-?>|.*?(?:--!?>|\z))|<(script|style)(?=[\s/>])" + _ATTRIBUTES + r">.*?(?:</\1(?=[\s/>])[^>]*+>|\z)"
           r"|<[!?][^>]*+>|(</?[a-z][^\s/>]*+)" + _ATTRIBUTES + "(>)")
REPLACEMENT_CHARACTER = "\ufffd"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped(text) -> Column:
    """The text without white space at its ends, tabs and line breaks included."""
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")


def _referred_text(ref: Column) -> Column:
    """What a reference such as '#8364', '#x20AC;' or 'euro;' stands for; unknown names stay as written.

    A number that is no character gives U+FFFD.
    """
    name = F.rtrim(ref, F.lit(";"))
    is_hex = F.lower(F.substring(ref, 2, 1)) == "x"
    digits = F.regexp_replace(name, "^#[xX]?0*", "")
    digits = F.when((digits == "") | (F.length(digits) > 7), "0").otherwise(digits)
    code = F.when(is_hex, F.conv(digits, 16, 10)).otherwise(F.conv(digits, 10, 10)).try_cast("long")
    valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
    character = F.when(valid, F.decode(F.unhex(F.lpad(F.hex(F.when(valid, code).otherwise(65)), 8, "0")), "UTF-32"))
    character = F.when(code.between(128, 159), F.element_at(F.array(*map(F.lit, WINDOWS_1252)),
                                                            F.when(code.between(128, 159), code - 127).otherwise(1).cast("int"))
                       ).otherwise(character)
    names = F.from_json(F.lit(NAMED_REFERENCES), "map<string,string>")
    # An unknown name may begin with a known one: "&ampx;" is "&x;".
    start = F.regexp_extract(name, f"^({OPEN_NAMES})", 1)
    partly = F.concat(F.try_element_at(names, start), F.substring(ref, F.length(start) + 1, F.length(ref)))
    return (F.when(ref.startswith("#"), F.coalesce(character, F.lit(REPLACEMENT_CHARACTER)))
            .otherwise(F.coalesce(F.try_element_at(names, name), partly, F.concat(F.lit("&"), ref))))


def decode_html_entities(text) -> Column:
    """Decode numeric and named character references once, so that "&amp;lt;" reads "&lt;"."""
    t = _col(text)
    parts = F.split(t, _REFERENCE)
    chars = F.transform(F.regexp_extract_all(t, F.lit(_REFERENCE), 1), _referred_text)
    joined = F.array_join(F.zip_with(parts, F.concat(chars, F.array(F.lit(""))), lambda p, ch: F.concat(p, ch)), "")
    return F.when(t.rlike(_REFERENCE), joined).otherwise(t)


def collapse_spaces(text) -> Column:
    """Runs of white space, line breaks included, become one space; ends trimmed."""
    return F.trim(F.regexp_replace(_col(text), r"[\s ]+", " "))


def bare_tags(html) -> Column:
    """The markup with its tags reduced to their names, without comments, scripts, styles and declarations."""
    return F.regexp_replace(_col(html), _MARKUP, "$2$3")


def html_cell_text(fragment) -> Column:
    """Cell markup to text: tags removed, entities decoded, white space collapsed."""
    no_tags = F.regexp_replace(_col(fragment), r"</?[A-Za-z][^>]*>", " ")
    return collapse_spaces(decode_html_entities(no_tags))


def sql_safe_name(name: str) -> str:
    """Column name with the characters '%' and '$' replaced by '_' ("GDP_%" -> "GDP__")."""
    return re.sub(r"[%$]", "_", name)


def sql_safe_names(names) -> list[str]:
    """SQL-safe versions of several names; two names that collide after replacement fail."""
    safe = [sql_safe_name(n) for n in names]
    seen: dict[str, str] = {}
    for original, new in zip(names, safe):
        if new in seen and seen[new] != original:
            raise ValueError(f"column names {seen[new]!r} and {original!r} both become {new!r}")
        seen[new] = original
    return safe

"""A plain-Python first-table reader (standard library html.parser) to check the Spark version."""

from __future__ import annotations

import re
from html.parser import HTMLParser


class FirstTable(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth = 0
        self.done = False
        self.rows = []   # (in_head, [(tag, text)])
        self.in_head = False
        self.cell = None
        self.row = None
        self.code = False

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag in ("script", "style"):
            self.code = True
            return
        if tag == "table":
            self.depth += 1
            if self.depth > 1 and self.cell is not None:
                self.cell[1].append(" ")
            return
        if self.depth != 1:
            if self.depth > 1 and self.cell is not None:
                self.cell[1].append(" ")
            return
        if tag == "thead":
            self.in_head = True
        elif tag == "tr":
            self._close_row()
            self.row = (self.in_head, [])
        elif tag in ("td", "th"):
            self._close_cell()
            self.cell = (tag, [])
        elif self.cell is not None:
            self.cell[1].append(" ")

    def handle_endtag(self, tag):
        if self.done:
            return
        if tag in ("script", "style"):
            self.code = False
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self._close_row()
                self.done = True
            return
        if self.depth != 1:
            if self.cell is not None:
                self.cell[1].append(" ")
            return
        if tag == "thead":
            self.in_head = False
        elif tag == "tr":
            self._close_row()
        elif tag in ("td", "th"):
            self._close_cell()
        elif self.cell is not None:
            self.cell[1].append(" ")

    def handle_data(self, data):
        if self.cell is not None and self.depth >= 1 and not self.done and not self.code:
            self.cell[1].append(data)

    def _close_cell(self):
        if self.cell is not None and self.row is not None:
            self.row[1].append((self.cell[0], " ".join("".join(self.cell[1]).split())))
        self.cell = None

    def _close_row(self):
        self._close_cell()
        if self.row is not None:
            self.rows.append(self.row)
        self.row = None


def first_table_rows(html: str):
    p = FirstTable()
    p.feed(html)
    p.close()
    out = []
    for i, (head, cells) in enumerate(p.rows, start=1):
        tags = [t for t, _ in cells]
        is_header = head or (bool(tags) and all(t == "th" for t in tags))
        out.append((i, is_header, tuple(c for _, c in cells), head))
    return out if p.depth or p.done else out


def has_table(html: str) -> bool:
    return re.search(r"(?i)<table\b", html) is not None

"""Extract cell text from an HTML table. Spark's built-in functions cannot handle the nested tables and entities.

The page is tokenized with a single regular expression, which is many times faster than ``html.parser``.
"""

import re
from collections.abc import Iterator, Sequence
from html import unescape

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?:script|style)\b.*?(?:</(?:script|style)\s*>|\Z)
      | (/?[a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
      | [!?][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*))"""
)


def body_rows(html: str, cell_classes: Sequence[str]) -> list[list[str | None]]:
    """Return the text of the first cell with each CSS class, per row of the first ``tbody``; None if missing or blank.

    All text nodes in a cell, including those in nested tables, are trimmed and then concatenated.
    """
    rows, row, cell = [], None, None
    css_class_cache = {}
    for tag, attributes, text in _iter_first_tbody_tags(html):
        if tag == "tr":
            row, cell = {}, None
            rows.append(row)
        elif tag == "/tr":
            row = cell = None
        elif tag == "td" and row is not None:
            cell = []
            if attributes not in css_class_cache:
                css_class_cache[attributes] = _parse_css_classes(attributes)
            for css_class in css_class_cache[attributes]:
                row.setdefault(css_class, cell)
        elif tag in ("/td", "th"):
            cell = None
        if text and cell is not None:
            cell.append(unescape(text).strip())
    return [
        ["".join(row.get(css_class, ())) or None for css_class in cell_classes]
        for row in rows
    ]


def _iter_first_tbody_tags(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield (tag, attributes, trailing text) within the first ``tbody``. Tags in nested tables get an empty name."""
    tokens = _MARKUP_PATTERN.split(html)
    tags = zip(
        ((tag or "").lower() for tag in tokens[1::3]), tokens[2::3], tokens[3::3]
    )
    if not any(tag == "tbody" for tag, _, _ in tags):
        return
    depth = 0
    for tag, attributes, text in tags:
        if depth == 0 and tag in ("/tbody", "/table"):
            return
        depth += (tag == "table") - (tag == "/table")
        yield ("" if depth else tag), attributes, text


def _parse_css_classes(attributes: str) -> list[str]:
    values = (
        "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        if name.lower() == "class"
    )
    return unescape(next(values, "")).split()

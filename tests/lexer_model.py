"""A plain-Python model of the token rules, used only to check the Spark jobs.

It walks the bytes one at a time and is deliberately simple and slow.
"""

from __future__ import annotations

KEYWORDS = {b"int", b"char", b"if", b"else", b"while", b"for", b"do", b"return"}
OPERATORS = set(b"+-=<>*/")
DELIMITERS = set(b";,(){}[]")
BLANKS = set(b" \t\r\n")


def _alpha(b: int) -> bool:
    return (65 <= b <= 90) or (97 <= b <= 122)


def _digit(b: int) -> bool:
    return 48 <= b <= 57


def lex(data: bytes | None):
    """Yield (line, col, type, full_bytes) for every token of ``data``."""
    if not data:
        return
    data = data.split(b"\x00", 1)[0]
    i, n, line, col = 0, len(data), 0, 0
    while i < n:
        b = data[i]
        if b in BLANKS:
            if b == 10:
                line, col = line + 1, 0
            else:
                col += 1
            i += 1
            continue
        start, start_col = i, col
        if _alpha(b) or b == 95:
            j = i + 1
            while j < n and (_alpha(data[j]) or _digit(data[j]) or data[j] == 95):
                j += 1
            tok = data[i:j]
            kind = "Keyword" if tok in KEYWORDS else "Identifier"
        elif _digit(b):
            j = i + 1
            while j < n and _digit(data[j]):
                j += 1
            kind = "Numeric Literal"
            if j < n and (_alpha(data[j]) or data[j] == 95):
                kind = "Invalid"
                while j < n and data[j] not in BLANKS:
                    j += 1
        elif b in OPERATORS:
            j, kind = i + 1, "Operator"
        elif b in DELIMITERS:
            j, kind = i + 1, "Delimiter"
        else:
            j = i + 1
            while j < n and data[j] not in BLANKS:
                j += 1
            kind = "Invalid"
        yield line, start_col, kind, data[start:j]
        col += j - start
        i = j


def summary(data: bytes | None) -> dict:
    """The ten summary measures of one document."""
    toks = list(lex(data))
    view = (data or b"").split(b"\x00", 1)[0]
    counts = {t: 0 for t in ("Keyword", "Identifier", "Numeric Literal", "Operator", "Delimiter", "Invalid")}
    longest = 0
    for _, _, kind, tok in toks:
        counts[kind] += 1
        if kind not in ("Operator", "Delimiter"):
            longest = max(longest, len(tok))
    return {
        "total_tokens": len(toks),
        "valid_tokens": len(toks) - counts["Invalid"],
        "invalid_tokens": counts["Invalid"],
        "keywords": counts["Keyword"],
        "identifiers": counts["Identifier"],
        "numeric_literals": counts["Numeric Literal"],
        "operators": counts["Operator"],
        "delimiters": counts["Delimiter"],
        "line_count": view.count(b"\n") + 1,
        "longest_token": longest,
    }

"""The C-subset token grammar as Spark column expressions.

Everything here builds ``Column`` objects from built-in functions, so the
lexer runs inside the JVM (Catalyst + codegen) with no Python UDF.

Byte view
    Input bytes are decoded as ISO-8859-1, which maps every byte to exactly
    one character (U+0000..U+00FF).  Character offsets then equal byte
    offsets, malformed UTF-8 is harmless, and ``encode(..., 'ISO-8859-1')``
    gives the exact bytes back.  Bytes from 0x80 up are never letters or
    digits, because the patterns below name ASCII ranges only.

Token rules
    whitespace    space, tab, LF, CR; separates tokens and is dropped
                  (form feed and vertical tab are *not* whitespace)
    Identifier    [A-Za-z_][A-Za-z0-9_]*; Keyword when it equals one of the
                  eight keywords, case-sensitively
    Numeric       a run of digits not followed by a letter or '_'
    Operator      one byte of + - = < > * /
    Delimiter     one byte of ; , ( ) { } [ ]
    Invalid       any other byte, or digits run into a letter or '_'; it
                  extends to the next whitespace and swallows operators and
                  delimiters
    The input ends at the first NUL byte.  Lines are 0-based and only LF
    starts one; columns are 0-based byte offsets.  Tokens over 256 bytes keep
    their class and their first 256 bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight keywords of the C subset, case-sensitive.
KEYWORDS = ("int", "char", "if", "else", "while", "for", "do", "return")
# Single-byte operators.
OPERATORS = ("+", "-", "=", "<", ">", "*", "/")
# Single-byte delimiters.
DELIMITERS = (";", ",", "(", ")", "{", "}", "[", "]")
# Display names of the six token classes, in their canonical order.
TOKEN_TYPES = ("Keyword", "Identifier", "Numeric Literal", "Operator", "Delimiter", "Invalid")
KEYWORD, IDENTIFIER, NUMERIC, OPERATOR, DELIMITER, INVALID = TOKEN_TYPES
# Longest lexeme kept; longer tokens are cut to this many bytes.
MAX_TOKEN_LEN = 256

# One token per match, leftmost-first: identifier, digit run (or digit-led
# invalid run), single operator/delimiter byte, any other non-blank run.
TOKEN_PATTERN = r"[A-Za-z_][A-Za-z0-9_]*|[0-9]+(?:[A-Za-z_][^ \t\r\n]*)?|[-+=<>*/;,(){}\[\]]|[^ \t\r\n]+"
# The same with blank runs as a first alternative, so matches tile a line
# without gaps and their lengths give byte columns.
PIECE_PATTERN = r"[ \t\r]+|" + TOKEN_PATTERN

# The same tokens, with a digit run that runs into a letter or '_' left to
# the last alternative, whose group then captures exactly the Invalid tokens.
INVALID_CAPTURE_PATTERN = r"[A-Za-z_][A-Za-z0-9_]*|[0-9]+(?![0-9A-Za-z_])|[-+=<>*/;,(){}\[\]]|([^ \t\r\n]+)"

# Everything up to the first Invalid token.  Its repetition never steps back, so long input needs no deep stack.
VALID_START_PATTERN = r"^(?:[ \t\r\n]++|[A-Za-z_][A-Za-z0-9_]*+|[0-9]++(?![A-Za-z_])|[-+=<>*/;,(){}\[\]]++)*+"

_LATIN1 = "ISO-8859-1"


def byte_view(content: Column) -> Column:
    """Binary content as one character per byte, cut at the first NUL; null as empty."""
    text = F.decode(content, _LATIN1)
    return F.coalesce(F.substring_index(text, "\u0000", 1), F.lit(""))


def utf8_byte_view(text: Column) -> Column:
    """A UTF-8 string column seen byte by byte (columns count UTF-8 bytes)."""
    return byte_view(text.cast("binary"))


def lf_count(view: Column) -> Column:
    """Number of LF bytes in a byte view."""
    return F.length(view) - F.length(F.replace(view, F.lit("\n"), F.lit("")))


def line_count(view: Column) -> Column:
    """Lines consumed: LFs before the first NUL, plus one."""
    return (lf_count(view) + 1).cast("bigint")


def token_pieces(view: Column) -> Column:
    """Array of token lexemes (untruncated) of a byte view, in scan order."""
    return F.regexp_extract_all(view, F.lit(TOKEN_PATTERN), 0)


def token_count(view: Column) -> Column:
    """Number of tokens of a byte view, without exploding them."""
    return F.size(token_pieces(view)).cast("bigint")


def invalid_count(view: Column) -> Column:
    """Number of Invalid tokens of a byte view, without exploding them."""
    captured = F.regexp_extract_all(view, F.lit(INVALID_CAPTURE_PATTERN), 1)
    return F.size(F.array_remove(captured, "")).cast("bigint")


def valid_start(view: Column) -> Column:
    """The part of a byte view before its first Invalid token; all of it when there is none."""
    return F.regexp_extract(view, VALID_START_PATTERN, 0)


def line_pieces(line: Column) -> Column:
    """Array of blank runs and tokens that tile one line exactly."""
    return F.regexp_extract_all(line, F.lit(PIECE_PATTERN), 0)


def _in(piece: Column, values: tuple[str, ...]) -> Column:
    return piece.isin(*values)


def is_keyword(piece: Column) -> Column:
    return _in(piece, KEYWORDS)


def _first_is_letter(first: Column) -> Column:
    return first.between("A", "Z") | first.between("a", "z") | (first == "_")


def classify(piece: Column) -> Column:
    """Token class of an untruncated token lexeme (first rule wins).

    A piece that starts with a letter or '_' is always a whole identifier,
    and one that starts with an operator or delimiter byte is that one byte,
    so the first byte decides all but the digit-led case.
    """
    first = F.substring(piece, 1, 1)
    return (
        F.when(is_keyword(piece), F.lit(KEYWORD))
        .when(_first_is_letter(first), F.lit(IDENTIFIER))
        .when(first.between("0", "9") & piece.rlike(r"^[0-9]+\z"), F.lit(NUMERIC))
        .when(first.between("0", "9"), F.lit(INVALID))
        .when(_in(piece, OPERATORS), F.lit(OPERATOR))
        .when(_in(piece, DELIMITERS), F.lit(DELIMITER))
        .otherwise(F.lit(INVALID))
    )


def kept_bytes(piece: Column) -> Column:
    """The first 256 bytes of a token as BINARY."""
    return F.encode(F.substring(piece, 1, MAX_TOKEN_LEN), _LATIN1)


def render_utf8(raw: Column) -> Column:
    """Bytes as text; each maximal ill-formed UTF-8 subpart becomes U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def counts_toward_longest(token_type: Column) -> Column:
    """Operators and delimiters never update the longest-token measure."""
    return ~token_type.isin(OPERATOR, DELIMITER)

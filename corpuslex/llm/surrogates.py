"""Surrogates for personal data and secrets.

E-mail addresses, phone and card numbers, IP addresses, account numbers,
secrets and names are found and replaced.  A name is found after a form of
address or a label, or before an e-mail address; its parts are then found
wherever else the text has them.  Dates, years and plain counts stay.  A surrogate
comes from a keyed permutation of all strings of the same format: digits become
digits, vowels vowels and consonants consonants of the same script, and case,
punctuation and length stay.  One entity therefore gets one surrogate
everywhere, and two entities never get the same.  The parts of a name are
entities of their own, so a surname stays one with and without a first name.
They keep their final letter, which like the form of address carries gender in
many languages.

A surrogate could still be someone else's real data in the corpus.  All found
entities are checked for that, and those concerned are permuted again.  Where
that fails repeatedly, the format has too few free strings, and the surrogate
gets longer.
"""

from __future__ import annotations

import hashlib
import re
import secrets
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslex.sources.tables import materialize, read_table

#: Forms of address before a name, by gender where they show one.
ADDRESS = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Herrn|Frau|Monsieur|Madame|Mme|Mlle|Señor|Señora|Sr|Sra|Don|Doña|г-н|г-жа|Κος|Κα"
#: What labels a full name, as in ``Author: ...``.
LABELS = "[Nn]ame|[Nn]om|[Nn]ombre|[Cc]ontact|[Kk]ontakt|[Cc]ontacto|[Aa]uthor|[Aa]utor|[Aa]uteur|[Ff]rom|[Ss]igned"

#: Vowel signs and accents that are characters of their own.
_MARKS = "".join(c for c in map(chr, range(0x300, 0x10000)) if unicodedata.category(c)[0] == "M")
_CAPITAL = r"[^\W\d_a-zа-яα-ω]"
_LETTER = rf"(?:[^\W\d_]|[{_MARKS}])"
_INITIALS = rf"(?:{_CAPITAL}\.[ -]?)*"
_FULL_NAME = rf"{_CAPITAL}{_LETTER}+(?: {_INITIALS}{_CAPITAL}{_LETTER}+){{1,2}}"

PATTERNS = {
    "email": r"[\w.+-]*\w@\w[\w-]*(?:\.\w[\w-]*)+",
    "secret": r"(?i:(?:token|secret|passw(?:or)?d|api[_-]?key|access[_-]?key)\b[\"']?\s*[=:]\s*[\"']?)(?P<secret_body>[\w+/.-]{8,})",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "card": r"(?<![\w.])\d(?:[ -]?\d){12,18}(?!\w)",
    "phone": r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\)|\d{2,5})(?:[ .-]?\d{2,4}){2,4}(?!\w|\.\d)",
    "name": rf"\b(?:{ADDRESS})\b\.? (?:(?:Dr|Prof)\b\.? )*(?P<name_body>{_INITIALS}{_CAPITAL}{_LETTER}*(?:[ -]{_INITIALS}{_CAPITAL}{_LETTER}+){{0,2}})",
    "labelled": rf"\b(?:{LABELS}) ?[:=] ?(?P<labelled_body>{_FULL_NAME})",
    "sender": rf"(?<!\w)(?P<sender_body>{_FULL_NAME})(?=[\"']? ?<[\w.+-]+@)",
}
NAMES = ("name", "labelled", "sender")
#: Parts of names: initials tell little and stay.
NAME_PART = re.compile(rf"(?<![\w{_MARKS}]){_CAPITAL}{_LETTER}+")
DATE = re.compile(r"(?<!\d)(?:\d{4}[./-]\d{1,2}[./-]\d{1,2}|\d{1,2}[./-]\d{1,2}[./-]\d{4})(?!\d)")
FINDER = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
#: Texts without any of these hold no entity.
HINT = rf"\p{{Nd}}|@|(?i:token|secret|passw|key)|(?:{ADDRESS})|(?:{LABELS}) ?[:=]"

#: Characters that may stand for each other.
ALPHABETS = (
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àáâãäåèéêëìíîïòóôõöùúûüýÿ", "çñ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ", "άέήίόύώ", "аеиоуыэюяё", "бвгджзйклмнпрстфхцчшщ",
)
HEX = "0123456789abcdef"
_CLASS = {c: a for a in ALPHABETS for c in a}
#: Failed attempts after which a surrogate gets longer, by one character each time.
SAME_LENGTH = 3


@cache
def alphabet(char: str) -> str:
    """The characters that may stand for a lower-case one, itself among them; none if it has to stay.

    Letters and digits outside ``ALPHABETS`` are exchanged with those of their kind and script nearby.
    """
    if char in _CLASS or not char.isalnum():
        return _CLASS.get(char, "")

    def kind(c: str) -> tuple[str, str]:
        return unicodedata.category(c), unicodedata.name(c, "").split(" ")[0]

    near = map(chr, range(ord(char) & ~127, (ord(char) | 127) + 1))
    found = "".join(c for c in near if c not in _CLASS and kind(c) == kind(char) and c.upper().lower() == c.lower() == c and len(c.upper()) == 1)
    return found if char in found else ""


def _permute(text: str, alphabets: list[str], key: bytes, tweak: str) -> str:
    """A keyed permutation of the strings with these alphabets, by a Feistel network over two halves."""
    cut = len(text) // 2
    halves, sizes = [], []
    for part, letters in ((text[:cut], alphabets[:cut]), (text[cut:], alphabets[cut:])):
        value, size = 0, 1
        for c, a in zip(part, letters, strict=True):
            value, size = value * len(a) + a.index(c), size * len(a)
        halves.append(value)
        sizes.append(size)
    for turn in range(10):
        k = turn % 2
        seed = f"{tweak}/{turn}/{halves[1 - k]}".encode()
        wide = hashlib.shake_256(key + seed).digest(sizes[k].bit_length() // 8 + 9)
        halves[k] = (halves[k] + int.from_bytes(wide)) % sizes[k]
    out = []
    for value, letters in ((halves[0], alphabets[:cut]), (halves[1], alphabets[cut:])):
        part = []
        for a in reversed(letters):
            value, digit = divmod(value, len(a))
            part.append(a[digit])
        out += reversed(part)
    return "".join(out)


def _luhn(digits: str) -> int:
    """The check digit that makes a card number valid."""
    doubled = (int(d) * (2 - k % 2) for k, d in enumerate(reversed(digits)))
    return -sum(d - 9 if d > 9 else d for d in doubled) % 10


def canonical(kind: str, entity: str) -> str:
    """What stays the same however an entity is written: its lower-case letters and, for numbers, only those."""
    low = "".join(c.lower() if len(c.lower()) == 1 else c for c in entity)
    return re.sub(r"[ ().-]", "", low) if kind in ("phone", "card", "iban") else low


def surrogate(kind: str, plain: str, key: bytes, attempt: int = 0) -> str:
    """The replacement of a canonical entity, in canonical form.  Each attempt is another permutation, late ones of longer strings."""
    longer = max(0, attempt - SAME_LENGTH + 1)
    if longer:
        filler = next((alphabet(c)[0] for c in reversed(plain) if alphabet(c)), "0")
        plain = plain[:-1] + filler * longer + plain[-1:]
    elif kind == "ip":
        parts = [int(p) for p in plain.split(".")]
        if max(parts) < 256:
            code = _permute("".join(f"{p:02x}" for p in parts), [HEX] * 8, key, f"ip/{attempt}")
            return ".".join(str(int(code[k : k + 2], 16)) for k in range(0, 8, 2))
    keep = set()
    if kind == "name":
        keep = {m.end() - 1 for m in re.finditer(r"[^ .-]{2,}", plain) if plain[m.end() - 1].islower()}
    elif kind == "phone" and plain.startswith("+"):
        keep = {1}
    elif kind == "iban":
        keep = {0, 1}
    elif kind == "card":
        keep = {len(plain) - 1}
    hexed = kind == "secret" and set(plain) <= set(HEX)
    at = [k for k, c in enumerate(plain) if k not in keep and (c in HEX if hexed else alphabet(c))]
    letters = [HEX if hexed else alphabet(plain[k]) for k in at]
    shape = "".join("x" if k in set(at) else c for k, c in enumerate(plain[:-1] if kind == "card" else plain))
    out = list(plain)
    for k, c in zip(at, _permute("".join(plain[k] for k in at), letters, key, f"{kind}/{shape}/{attempt}"), strict=True):
        out[k] = c
    if kind == "card":  # valid numbers stay valid, others stay as far from it
        out[-1] = str((_luhn("".join(out[:-1])) + int(plain[-1]) - _luhn(plain[:-1])) % 10)
    return "".join(out) + (".example" if kind == "email" else "")


def written_like(entity: str, kind: str, replacement: str) -> str:
    """A canonical surrogate in the entity's own layout and case."""
    if kind == "ip":
        return replacement
    left = iter(replacement)
    out = [c if kind in ("phone", "card", "iban") and c in " ().-" else next(left) for c in entity]
    cased = "".join(n.upper() if c.isupper() and len(n.upper()) == 1 else n for c, n in zip(entity, out, strict=True))
    rest = "".join(left)
    return cased + (rest.upper() if kind == "name" and len(entity) > 1 and entity.isupper() else rest)


def _is_number_of(kind: str, text: str) -> bool:
    """Whether digits are a phone or card number, and not a date, a book number, years or a count."""
    digits = [str(int(c)) for c in text if c.isdecimal()]
    if kind == "card":
        return not (len(digits) == 13 and digits[:3] in (["9", "7", "8"], ["9", "7", "9"]))
    if text[0] == "+" or "(" in text:
        return True
    groups = [len(group) for group in re.split(r"[ .-]", text)]
    return not DATE.search(text) and (digits[0] == "0" or groups == [3, 3, 4])


def entities(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each entity, in order; every part of a name is one."""
    found, known = [], set()
    for match in FINDER.finditer(text):
        kind = match.lastgroup if match.lastgroup in PATTERNS else match.lastgroup.removesuffix("_body")
        start, end = match.span(f"{kind}_body") if kind == "secret" or kind in NAMES else match.span(kind)
        if kind in NAMES:
            parts = [part.span() for part in NAME_PART.finditer(text, start, end)] or [(start, end)]
            found += [(a, b, "name") for a, b in parts]
            known |= {canonical("name", text[a:b]) for a, b in parts}
        elif kind not in ("phone", "card") or _is_number_of(kind, match[kind]):
            found.append((start, end, kind))
    if known:
        starts = [start for start, _, _ in found]
        for part in NAME_PART.finditer(text):
            before = bisect_right(starts, part.start()) - 1
            if canonical("name", part[0]) in known and (before < 0 or found[before][1] <= part.start()):
                found.append((*part.span(), "name"))
        found.sort()
    return found


def _hinted(column: pa.Array) -> list[bool]:
    return pc.fill_null(pc.match_substring_regex(column, HINT), False).to_pylist()


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        maybe = batch.filter(pa.array(_hinted(batch.column("text"))))
        for number, text in zip(maybe.column("id").to_pylist(), maybe.column("text").to_pylist(), strict=True):
            rows += [{"id": number, "kind": kind, "entity": canonical(kind, text[a:b])} for a, b, kind in entities(text)]
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema({"id": batch.schema.field("id").type, "kind": pa.string(), "entity": pa.string()}))


def _assign(key: bytes) -> Callable:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [surrogate(r["kind"], r["entity"], key, r["attempt"]) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in ("kind", "entity", "attempt")} | {"surrogate": pa.array(made, pa.string())})

    return assign


def settle_collisions(found: DataFrame, key: bytes) -> DataFrame:
    """(kind, entity, attempt) of the entities whose first surrogate is real data or another's surrogate.

    Runs until every surrogate is neither.  ``found`` holds each (kind, entity) once.
    """
    schema = "kind string, entity string, attempt int, surrogate string"
    tried = materialize(found.withColumn("attempt", F.lit(0)).mapInArrow(_assign(key), schema), "surrogates")
    real = found.select("kind", F.col("entity").alias("surrogate"))
    while True:
        shared = tried.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "entity")).alias("first"), F.count(F.lit(1)).alias("n"))
        taken = shared.where("n > 1").select("kind", "surrogate", F.col("first.entity").alias("owner"))
        taken = taken.union(tried.join(real, ["kind", "surrogate"], "left_semi").select("kind", "surrogate", F.lit(None).cast("string")))
        again = tried.join(taken.distinct(), ["kind", "surrogate"]).where("owner is null or owner <> entity").select("kind", "entity").distinct()
        again = materialize(again.withColumn("again", F.lit(1)), "collisions")
        if again.isEmpty():
            return tried.where("attempt > 0").select("kind", "entity", "attempt")
        later = tried.join(again, ["kind", "entity"], "left").select(
            "kind", "entity", (F.col("attempt") + F.coalesce("again", F.lit(0))).cast("int").alias("attempt")
        )
        tried = materialize(later.mapInArrow(_assign(key), schema), "surrogates")


def _replacer(key: bytes) -> Callable:
    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, kinds = [], [], []
            for maybe, text, later in zip(_hinted(batch.column("text")), batch.column("text").to_pylist(), batch.column("later").to_pylist(), strict=True):
                attempts = {(r["kind"], r["entity"]): r["attempt"] for r in later or []}
                parts, last, found = [], 0, []
                for a, b, kind in entities(text) if maybe else ():
                    plain = canonical(kind, text[a:b])
                    parts += [text[last:a], written_like(text[a:b], kind, surrogate(kind, plain, key, attempts.get((kind, plain), 0)))]
                    last = b
                    found.append(kind)
                texts.append("".join([*parts, text[last:]]) if found else text)
                counts.append(len(found))
                kinds.append(sorted(set(found)))
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "text": pa.array(texts, pa.string()), "n_entities": pa.array(counts, pa.int64()),
                "kinds": pa.array(kinds, pa.list_(pa.string())),
            })

    return replace


def replace_private(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, n_entities, kinds) of every row, with surrogates in the text.

    The same key gives the same surrogates.  ``n_entities`` counts the places
    replaced.  Null texts stay null and hold no entity.  Repeated rows are
    replaced alike; an empty table gives no rows.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    occurrences = materialize(rows.mapInArrow(_find, f"id {kind}, kind string, entity string").distinct(), "entities")
    later = settle_collisions(occurrences.select("kind", "entity").distinct(), key)
    by_row = occurrences.join(later, ["kind", "entity"]).groupBy("id").agg(F.collect_list(F.struct("kind", "entity", "attempt")).alias("later"))
    # Seldom has any row an entry here; Spark then broadcasts the few and moves no text.
    met = rows.join(materialize(by_row.withColumnRenamed("id", "__id"), "later"), F.col("id").eqNullSafe(F.col("__id")), "left")
    return met.select("id", "text", "later").mapInArrow(
        _replacer(key), f"id {kind}, text string, n_entities bigint, kinds array<string>"
    ).withColumnRenamed("id", id_col)


def document_surrogates(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """All documents with surrogates for personal data and secrets.

    Who knows ``key`` can undo them.  Without one, a new key is drawn and forgotten.
    """
    return replace_private(read_table(spark, data_dir, "documents"), key or secrets.token_bytes(32))

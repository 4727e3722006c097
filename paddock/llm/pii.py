"""Personal data in documents, also where it is disguised.

Plain e-mail addresses, IP addresses, card and phone numbers are found by their
form. Disguised ones are found after rewriting the text: transducers turn
look-alike characters into plain ones, spelled digits into digits, and words for
``@`` and ``.`` into those signs. Each transducer remembers which source
characters its output came from, so that what is found in the rewritten text is
reported, and redacted, in the source text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.textbytes import slices

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

# Letters of other alphabets that look like Latin ones, and the Latin ones in the same order.
_CYRILLIC = "аеорсухіјѕԁһԛԝАВЕКМНОРСТУХІЈЅ"
_CYRILLIC_LATIN = "aeopcyxijsdhqwABEKMHOPCTYXIJS"
_GREEK = "ονιραΑΒΕΖΗΙΚΜΝΟΡΤΥΧ"
_GREEK_LATIN = "ovipaABEZHIKMNOPTYX"
_LOOKALIKES = dict(zip(_CYRILLIC + _GREEK, _CYRILLIC_LATIN + _GREEK_LATIN))
_LOOKALIKES |= {chr(0xFF01 + i): chr(0x21 + i) for i in range(94)}  # full-width ASCII
_LOOKALIKES |= {chr(zero + i): str(i) for zero in (0x660, 0x6F0, 0x966) for i in range(10)}  # Arabic, Persian, Devanagari digits
_LOOKALIKES |= dict.fromkeys(map(chr, (0x6D4, 0x2024, 0x3002)), ".")
_LOOKALIKES |= dict.fromkeys(map(chr, (0x2010, 0x2011, 0x2013)), "-")
_LOOKALIKES |= dict.fromkeys(map(chr, (0xA0, 0x2009, 0x202F)), " ")
_LOOKALIKES |= dict.fromkeys(map(chr, (0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF)), "")  # invisible
_LOOKALIKE = re.compile("[" + re.escape("".join(_LOOKALIKES)) + "]")

_DIGITS = dict(zip("zero one two three four five six seven eight nine".split(), "0123456789")) | {"oh": "0"}
_NUMBER = rf"(?:{'|'.join(_DIGITS)})"
_SPELLED = re.compile(rf"(?=[zotfsen])\b{_NUMBER}(?:[\s,-]+{_NUMBER}){{3,}}\b", re.I)
#: "plus" before spelled digits, ten digits or more, or before a country code and further groups that don't make one number such as 25 000 000.
_THOUSANDS = r"[0-9]{1,3}(?:[\x20.][0-9]{3})+(?![0-9])(?![\x20().-]+[0-9])"
_PLUS = re.compile(rf"\bplus\s+(?={_NUMBER}(?:[\s,-]+{_NUMBER}){{3}}|[0-9]{{10}}|(?!{_THOUSANDS})[0-9]{{1,3}}[\x20().-]+[0-9])", re.I)
_OPEN, _CLOSE = r"\s*[\[({<]\s*", r"\s*[\])}>]\s*"
_DOT = re.compile(rf"(?=[\s\[({{<])(?<=\w)(?:{_OPEN}(?:dot|\.){_CLOSE}|\s+dot\s+)(?=\w)", re.I)
#: A sign with a space before it only is a mention, such as @news.
_AT = re.compile(rf"(?=[\s\[({{<@])(?<=\w)(?:{_OPEN}(?:at|@){_CLOSE}|\s*@\s+)(?=\w)", re.I)
#: A bare "at" counts only before a domain whose dots are spelled, too.
_BARE_AT = re.compile(rf"(?<=\w)\s+at\s+(?=[A-Za-z0-9-]+(?:{_OPEN}dot{_CLOSE}|\s+dot\s+)[A-Za-z])", re.I)


class Rewritten:
    """A text made from another one by replacements, with the way back to the source."""

    def __init__(self, text: str, before: Rewritten | None = None, steps: list[tuple[int, int, int, int]] | None = None):
        self.text, self.before, self.steps = text, before, steps or []
        self.ends = [s[1] for s in self.steps]

    def rewrite(self, pattern: re.Pattern, replace: Callable[[str], str]) -> Rewritten:
        out, steps, at, length = [], [], 0, 0
        for m in pattern.finditer(self.text):
            new = replace(m[0])
            length += m.start() - at
            steps.append((length, length + len(new), m.start(), m.end()))
            out += (self.text[at : m.start()], new)
            length, at = length + len(new), m.end()
        return Rewritten("".join([*out, self.text[at:]]), self, steps) if steps else self

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The source characters that ``text[start:end]`` came from."""
        if not self.before:
            return start, end
        return self.before.source(self._place(start)[0], self._place(end - 1)[1])

    def _place(self, i: int) -> tuple[int, int]:
        k = bisect_right(self.ends, i)  # replacements that end at or before i
        if k < len(self.steps) and self.steps[k][0] <= i:
            return self.steps[k][2:]
        shift = self.steps[k - 1][3] - self.steps[k - 1][1] if k else 0
        return i + shift, i + shift + 1


def _luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(2 * int(d) - 9 * (d > "4") for d in digits[-2::-2])) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """Undisguised identifiers: (index into ``KINDS``, start, end), by kind and place."""
    spans, last, at = [], 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        name = text[last:at]
        start = last + len(name.rstrip(_LOCAL))
        if domain and start < at:
            spans.append((0, start, last := domain.end()))
        else:
            last = at + 1
        at = text.find("@", last)
    if not _DIGIT.search(text):
        return spans
    for m in _IP.finditer(text):
        if all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in m[0].split("."))):
            spans.append((1, m.start(), m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _NOT_DIGITS.sub("", m[0])) <= 19 and _luhn(digits):
            spans.append((2, m.start(), m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
            spans.append((3, m.start(), m.end()))
    return spans


def disguised_spans(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Identifiers that only the rewritten text shows, as places in ``text``."""
    clear = Rewritten(text).rewrite(_LOOKALIKE, _LOOKALIKES.__getitem__)
    clear = clear.rewrite(_PLUS, lambda _: "+")
    clear = clear.rewrite(_SPELLED, lambda run: "".join(_DIGITS[w] for w in re.split(r"[\s,-]+", run.casefold())))
    clear = clear.rewrite(_BARE_AT, lambda _: "@").rewrite(_AT, lambda _: "@").rewrite(_DOT, lambda _: ".")
    if not clear.before:  # nothing was rewritten
        return []
    known = [([a for k, a, _ in plain if k == kind], [b for k, _, b in plain if k == kind]) for kind in range(len(KINDS))]
    inside = lambda starts, ends, a, b: (i := bisect_right(starts, a)) > 0 and b <= ends[i - 1]
    found = [(kind, *clear.source(start, end)) for kind, start, end in plain_spans(clear.text)]
    return [(kind, a, b) for kind, a, b in found if not any(inside(starts, ends, a, b) for starts, ends in known)]


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id and ``spans``, an array ordered by kind and start.

    A span has a ``kind``, ``start`` and ``end`` in code points, and
    ``disguised``, whether only the rewritten text showed it. A null or empty
    text has none, repeated rows are searched each, other columns are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())])
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for text in part.column("text").to_pylist():
                    plain = plain_spans(text or "")
                    hidden = disguised_spans(text or "", plain)
                    found = sorted([(*s, False) for s in plain] + [(*s, True) for s in hidden]) if hidden else [(*s, False) for s in plain]
                    rows.append([{"kind": KINDS[k], "start": a, "end": b, "disguised": d} for k, a, b, d in found])
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(rows, pa.list_(span))], ["id", "spans"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    spans = "array<struct<kind:string,start:int,end:int,disguised:boolean>>"
    return rows.mapInArrow(find, f"id {kind}, spans {spans}").withColumnRenamed("id", id_column)


def redacted(text: str) -> str:
    """``text`` with a mark such as ``<EMAIL>`` for each identifier; overlapping ones share the first one's."""
    plain = plain_spans(text)
    out, last = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b in plain + disguised_spans(text, plain)):
        if start >= last:
            out += (text[last:start], f"<{KINDS[kind].upper()}>")
        last = max(last, end)
    return "".join([*out, text[last:]]) if last else text


def redact(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The same rows and columns with personal data in the text replaced by marks; null texts stay null."""

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_column)
            texts = pa.array([t and redacted(t) for t in batch.column(at).to_pylist()], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return documents.mapInArrow(replace, documents.schema)


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts of the plain kinds, and all places."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    plain = F.filter("spans", lambda s: ~s.disguised)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: (s.kind == kind) & ~s.disguised)).cast("bigint")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS], F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )

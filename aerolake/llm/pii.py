"""Personal data in texts, also where it is disguised, with spans in the original text.

Plain identifiers are found in the text as it is.  Disguised ones are found by small
transducers that rewrite a text and remember, for every character they put out, which
source characters it stands for:

* look-alike letters and full-width or foreign digits become ASCII, and invisible
  characters vanish;
* `(at)`, `[at]`, `{at}`, `(dot)` and the like become `@` and `.`; the bare words ` at `
  and ` dot ` only where both occur in one address with a known top-level domain, or for
  ` dot ` between two numbers;
* runs of spelled digits (`five five five`) become digits.

The detectors then run on the rewritten text and their matches are mapped back.  Plain
spans never change; a match is dropped only where a plain span of its kind covers it whole,
since a partly disguised identifier often leaves a shorter plain one inside it.

Kinds: `email`, `ip` (four parts of at most 255), `card` (12 to 19 digits with a valid
check digit) and `phone` (international, 9 to 15 digits).  Spans count code points, end
exclusive.  A null text counts as empty and has no spans; an input column named like an
output column is replaced.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.llm.batches import text_slices

KINDS = ("email", "ip", "card", "phone")
SPAN_TYPE = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())
]))

_LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+").match
# A match can only start where a run of digits does: what precedes it was not matchable.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}").finditer
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+").finditer
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]").finditer
_LONG_NUMBER = re.compile(r"[0-9](?:[\x20-]?[0-9]){11}").search

# Letters that look like ASCII ones: Cyrillic, then Greek.
_LOOK_ALIKES = str.maketrans(
    "АВЕЅІЈКМНОРСТХУавеѕіјкмнорстхуԁԛԝһ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαιονρυ",
    "ABESIJKMHOPCTXYabesijkmhopctxydqwh" "ABEZHIKMNOPTYXaiovpu",
)
_INVISIBLE = "­​‌‍⁠﻿"
_FOREIGN = re.compile(r"[­Ͱ-ϿЀ-ԯ٠-٩۰-۹०-९​-‍⁠﻿！-～]")
_SPELLED = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())}
_DIGIT_WORD = "(?:" + "|".join(_SPELLED) + ")"
_DIGIT_RUN = re.compile(rf"(?i)(?<![^\W_]){_DIGIT_WORD}(?:[ \-,]{{1,2}}(?:{_DIGIT_WORD}(?![^\W_])|[0-9]+)){{3,}}")
_DIGIT_PART = re.compile(rf"(?i){_DIGIT_WORD}|[0-9]+").findall
_BRACKETED = re.compile(r"(?i)\s{0,3}[\[({<]\s?(at|dot)\s?[\])}>]\s{0,3}")
# Country codes and the usual generic domains, then those of both that are also common words.
_DOMAINS = """
ac ad ae af ag ai al ao aq ar au aw ax az ba bb bd bf bg bh bi bj bm bn bo br bs bt bv bw bz ca cc cd cf cg ch ci ck cl
cm cn co cr cu cv cw cx cy cz de dj dk dm dz ec ee eg er es et eu fi fj fk fm fo fr ga gb gd ge gf gg gh gi gl gm gn gp
gq gr gs gt gu gw gy hk hm hn hr ht hu id ie il im io iq ir je jm jo jp ke kg kh ki km kn kp kr kw ky kz la lb lc li lk
lr ls lt lu lv ly ma mc md mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx mz na nc ne nf ng ni nl np nr nu nz om pa pe
pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb sc sd se sg sh si sj sk sl sm sn sr ss st su sv sx sy sz tc
td tf tg th tj tk tl tm tn tr tt tv tw tz ua ug uk uy uz va vc ve vg vi vn vu wf ws ye yt za zm zw
com org net edu gov mil int arpa info biz pro mobi coop aero museum tel xxx dev app xyz blog tech
""".split()
_WORD_DOMAINS = """
am as at be by do in is it me my no so to us
name asia cat jobs post travel site website online store shop cloud email live news page space team group world top club
""".split()
# `the dot in the middle` is prose: no host is named like one of these under such a domain.
_NOT_HOSTS = """
a an the this that these those each every any some no one another which what both all
my your his her its our their me you him us them it
""".split()
_SPOKEN = re.compile(
    r"(?i)(?<![A-Za-z0-9._%+-])[a-z0-9_%+-]{1,64}(?:(?: dot |\.)[a-z0-9_%+-]{1,64}){0,4} at "
    r"[a-z0-9-]{1,63}(?:(?: dot |\.)[a-z0-9-]{1,63}){0,4} dot "
    rf"(?:(?:{'|'.join(_DOMAINS)})|{''.join(f'(?<! at {w} dot )' for w in _NOT_HOSTS)}(?:{'|'.join(_WORD_DOMAINS)}))(?![^\W_])"
)
_NUMBER_DOT = re.compile(r"(?i)(?<=[0-9]) dot (?=[0-9])")
_SPOKEN_MARK = re.compile(r"(?i) (at|dot) ")
_DISGUISE_HINT = re.compile(r"(?i)[\[({<]\s?(?:at|dot)\s?[\])}>]| dot ").search

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def _passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def plain_spans(text: str) -> list[Span]:
    """Identifiers that stand in the text undisguised, by start and then kind."""
    found: list[tuple[int, int, int]] = [(s, 0, e) for s, e in _emails(text)] if "@" in text else []
    found += [
        (m.start(), 1, m.end())
        for m in _IP(text)
        if all(len(p) < 4 and int(p or 0) < 256 for p in (part.lstrip("0") for part in m[0].split(".")))
    ]
    if _LONG_NUMBER(text):
        cards = ((m, _digits(m[0])) for m in _CARD(text))
        found += [(m.start(), 2, m.end()) for m, d in cards if 12 <= len(d) <= 19 and _passes_luhn(d)]
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE(text) if 9 <= len(_digits(m[0])) <= 15]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


class Rewritten:
    """A text and, for each of its characters, the source span that it stands for."""

    def __init__(self, text: str):
        self.text = text
        self.start = np.arange(len(text))
        self.end = self.start + 1

    def replace(self, edits: list[tuple[int, int, str]]) -> None:
        """Apply (start, end, replacement) edits, given in order and not overlapping."""
        if not edits:
            return
        texts, starts, ends, done = [], [], [], 0
        for s, e, new in [*edits, (len(self.text), len(self.text), "")]:
            texts += [self.text[done:s], new]
            starts += [self.start[done:s], np.full(len(new), self.start[s] if s < e else 0)]
            ends += [self.end[done:s], np.full(len(new), self.end[e - 1] if s < e else 0)]
            done = e
        self.text, self.start, self.end = "".join(texts), np.concatenate(starts), np.concatenate(ends)


def _ascii_form(char: str) -> str:
    if char in _INVISIBLE:
        return ""
    if "！" <= char <= "～":
        return chr(ord(char) - 0xFEE0)
    digit = unicodedata.digit(char, None)
    return str(digit) if digit is not None else char.translate(_LOOK_ALIKES)


def _mark(match: re.Match) -> tuple[int, int, str]:
    return match.start(), match.end(), "@" if match[1].lower() == "at" else "."


def disguised_spans(text: str) -> list[Span]:
    """Identifiers found after undoing disguises, with their spans in `text`."""
    foreign = not text.isascii() and _FOREIGN.search(text)
    if not foreign and not _DISGUISE_HINT(text) and not _DIGIT_RUN.search(text):
        return []
    form = Rewritten(text)
    if foreign:
        form.replace([(m.start(), m.end(), _ascii_form(m[0])) for m in _FOREIGN.finditer(text)])
    form.replace([_mark(m) for m in _BRACKETED.finditer(form.text)])
    spoken = [(a.start(), m) for a in _SPOKEN.finditer(form.text) for m in _SPOKEN_MARK.finditer(a[0])]
    form.replace([(at + s, at + e, new) for at, m in spoken for s, e, new in [_mark(m)]])
    form.replace([(m.start(), m.end(), ".") for m in _NUMBER_DOT.finditer(form.text)])
    form.replace([
        (m.start(), m.end(), "".join(_SPELLED.get(p.lower(), p) for p in _DIGIT_PART(m[0])))
        for m in _DIGIT_RUN.finditer(form.text)
    ])
    return [(kind, int(form.start[s]), int(form.end[e - 1])) for kind, s, e in plain_spans(form.text)]


def all_spans(text: str, plain: list[Span]) -> list[Span]:
    """Plain spans and the disguised ones beside them, by start and then kind."""
    extra = [d for d in disguised_spans(text) if not any(k == d[0] and s <= d[1] and d[2] <= e for k, s, e in plain)]
    return sorted({*plain, *extra}, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def find_personal_data(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """`documents` with `plain` and `spans`: arrays of (kind, start, end)."""
    out = documents.drop("plain", "spans")
    schema = T.StructType([*out.schema.fields, T.StructField("plain", SPAN_TYPE), T.StructField("spans", SPAN_TYPE)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        as_rows = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]
        for batch in text_slices(batches, text_col):
            texts = [t or "" for t in batch.column(text_col).to_pylist()]
            plain = [plain_spans(t) for t in texts]
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns["plain"] = pa.array([as_rows(p) for p in plain], kind)
            columns["spans"] = pa.array([as_rows(all_spans(t, p)) for t, p in zip(texts, plain)], kind)
            yield pa.RecordBatch.from_pydict(columns)

    return out.mapInArrow(run, schema)


def joined_spans(spans_col: str):
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans_col, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

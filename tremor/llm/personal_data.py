"""Personal data in texts: addresses of people and machines, card numbers and phone numbers.

Plainly written data follow fixed patterns, and what these find always counts (``plain_spans``).
Disguised or unusual spellings ("jo [at] example [dot] org", a phone number without a plus) look much
like dates, amounts and order numbers. For them generous generators propose spans that may overlap.
Boosted trees judge each proposal by its format and by what stands around it, and a threshold for each
kind, calibrated on examples that the trees haven't seen, selects those to redact.

Texts carry no labels. Training writes invented data of each kind, in many spellings, and invented
look-alikes into passages of sampled documents.
"""

from __future__ import annotations

import dataclasses
import random
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.llm.encoding import slices
from tremor.llm.html_text import Trees

KINDS = ("email", "ip", "card", "phone")

# Documents that training takes at most, in expectation.
SAMPLE = 400

# Share of a kind's selected proposals that must be right on the calibration examples.
PRECISION = 0.98

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end

_NAME = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_FOUR_PARTS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def plain_spans(text: str) -> list[Span]:
    """Plainly written data, ordered by start and kind. Within a kind, matches are taken from left to
    right and don't overlap; one that fails its check is passed over as a whole."""
    spans: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = free + len(text[free:at].rstrip(_NAME))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            spans.append((start, 0, free))
        at = text.find("@", free)
    for m in _FOUR_PARTS.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if 14 <= len(digits := _digits(m[0])) <= 19 and _passes_luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


# Generators. Every number with gaps of up to three other characters is looked at, whole and in parts.
_NUMBER = re.compile(r"(?:\+ ?)?\(?[0-9](?:[^0-9A-Za-z\n]{0,3}[0-9])*+")
_BREAK = re.compile(r"[^0-9]*[,;|][^0-9]*|  +| - ")
_SPELT_OUT = re.compile(
    r"(?<![\w.%+-])[\w.%+-]{1,64}+ ?(?:@|[\[({<]at[\])}>]|(?<= )at(?= )) ?[\w-]{1,63}", re.IGNORECASE
)
_LABEL = re.compile(r" ?(?:\.|[\[({<](?:dot|\.)[\])}>]|(?<= )dot(?= )) ?[\w-]{1,63}", re.IGNORECASE)
# The last label starts a new sentence.
_ENDED = re.compile(r"\w\. [\w-]+$")
_COLONS = re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])")
_AT = re.compile(r"@|[\[({<]at[\])}>]| dot ", re.IGNORECASE)


def proposals(text: str) -> list[Span]:
    """Spans that may be personal data. They may overlap, also with plain ones."""
    found: set[Span] = set()
    if _AT.search(text):
        for m in _SPELT_OUT.finditer(text):
            # A sentence may end behind the address, so it is proposed with fewer and more labels.
            label = _LABEL.match(text, m.end())
            while label and label.end() - m.start() < 320:
                found.add((m.start(), 0, label.end()))
                label = _LABEL.match(text, label.end())
    if "::" in text or text.count(":") > 3:
        found.update((m.start(), 1, m.end()) for m in _COLONS.finditer(text))
    for m in _NUMBER.finditer(text):
        if len(m[0]) < 7:
            continue
        cuts = [(b.start(), b.end()) for b in _BREAK.finditer(m[0])]
        ends = [a for a, _ in cuts] + [len(m[0])]
        for a, b in {(0, len(m[0])), *zip([0, *(b for _, b in cuts)], ends)}:
            span, part = (m.start() + a, m.start() + b), m[0][a:b]
            n = sum(map(str.isdigit, part))
            if 7 <= n <= 15:
                found.add((span[0], 3, span[1]))
            if 13 <= n <= 19:
                found.add((span[0], 2, span[1]))
            if 4 <= n <= 12 and len(re.findall("[0-9]+", part)) == 4:
                found.add((span[0], 1, span[1]))
    return sorted(found)


# Words that announce data of a kind, and those that announce other numbers.
_SAYS = [
    re.compile(r"mail|write to|contact|schreib|correo|courriel", re.IGNORECASE),
    re.compile(r"\bip\b|host|server|address|adresse", re.IGNORECASE),
    re.compile(r"card|visa|master|amex|karte|carte|tarjeta", re.IGNORECASE),
    re.compile(r"call|phone|\btel|fax|mobil|whatsapp|anruf|appel|llam", re.IGNORECASE),
    re.compile(
        r"order|invoice|version|isbn|serial|\bno\b|\bid\b|ref|date|total|price|code|number|rev|build|section|eur|usd|[$€#=]",
        re.IGNORECASE,
    ),
]


def features(text: str, span: Span) -> list[float]:
    """The format of a proposed span, and what stands around it."""
    start, _, end = span
    part, before, after = text[start:end], text[max(0, start - 24) : start], text[end : end + 8]
    groups = re.findall("[0-9]+", part)
    digits = "".join(groups)
    sizes = [len(g) for g in groups] or [0]
    gaps = re.findall("[^0-9]+", part)
    return [
        len(part),
        len(digits),
        len(groups),
        sizes[0],
        sizes[-1],
        min(sizes),
        max(sizes),
        len(set(gaps)),
        max(map(len, gaps), default=0),
        part.startswith("+"),
        part.startswith("0"),
        "(" in part,
        part.count("."),
        part.count("-"),
        part.count(" "),
        part.count(":"),
        "/" in part or "," in part,
        "::" in part,
        sum(map(str.isalpha, part)),
        "@" in part or bool(re.search(r"[\[({<]", part)),
        " dot " in part.lower(),
        bool(_ENDED.search(part)),
        len(re.split(r"[^\w-]+", part)[-1]),
        bool(_LABEL.match(text, end)),
        bool(digits) and _passes_luhn(digits),
        bool(groups) and all(len(g) <= 3 and int(g) <= 255 for g in groups),
        before[-1:].isalnum(),
        before[-1:] in set(".-/:=#$€_"),
        after[:1].isalnum(),
        after[:1] in set("-/:%€_$"),
        *(bool(words.search(before)) for words in _SAYS),
        bool(_SAYS[4].match(after.lstrip())),
    ]


@dataclasses.dataclass(frozen=True)
class Finder:
    """Trees and threshold for each kind."""

    trees: tuple[Trees, ...]
    thresholds: tuple[float, ...]

    def spans(self, texts: Sequence[str | None]) -> list[list[tuple[int, int, int, bool]]]:
        """The spans of each text by start and kind, with a mark on plain ones. Added spans overlap
        neither plain ones nor each other: the surest are taken first."""
        texts = [t or "" for t in texts]
        plain = [plain_spans(t) for t in texts]
        asked: list[tuple[int, Span]] = []
        for i, text in enumerate(texts):
            known = {(a, b) for a, _, b in plain[i]}
            asked += [(i, s) for s in proposals(text) if (s[0], s[2]) not in known]
        found = [[(*s, True) for s in spans] for spans in plain]
        if not asked:
            return found
        rows = np.array([features(texts[i], s) for i, s in asked], np.float32)
        kinds = np.array([s[1] for _, s in asked], np.int64)
        surplus = np.full(len(asked), -1.0)
        for kind, (trees, threshold) in enumerate(zip(self.trees, self.thresholds)):
            which = np.flatnonzero(kinds == kind)
            if len(which):
                surplus[which] = trees.chance(rows[which]) - threshold
        taken: dict[int, set[int]] = {}
        for at in np.argsort(-surplus, kind="stable"):
            if surplus[at] < 0:
                break
            i, (start, kind, end) = asked[at]
            if i not in taken:
                taken[i] = {p for a, _, b in plain[i] for p in range(a, b)}
            if taken[i].isdisjoint(range(start, end)):
                taken[i].update(range(start, end))
                found[i].append((start, kind, end, False))
        return [sorted(spans) for spans in found]


def _invented(rng: random.Random, kind: int) -> str:
    """Made-up data of a kind in one of many spellings."""
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    word = lambda: "".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(rng.randint(3, 9)))
    if kind == 0:
        at = rng.choice((" [at] ", "(at)", " (at) ", "[at]", " @ ", " at ", " {at} "))
        dot = rng.choice((" dot ", "(dot)", " [dot] ")) if at == " at " else rng.choice((".", "[dot]", " (dot) ", " . ", " dot "))
        name = word() + rng.choice(("", "." + word(), number(2)))
        return name + at + word() + dot + rng.choice(("com", "org", "net", "de", "fr", "es", "info"))
    if kind == 1:
        if rng.random() < 0.4:
            parts = [f"{rng.randrange(1, 65536):x}" for _ in range(rng.choice((3, 4, 5, 8)))]
            return ":".join(parts).replace(":", "::", len(parts) < 8)
        return rng.choice(("[.]", " . ", "(.)")).join(str(rng.randint(1, 255)) for _ in range(4))
    if kind == 2:
        body = rng.choice("3456") + number(14)
        body = next(body + d for d in "0123456789" if _passes_luhn(body + d))
        return rng.choice((".", "  ", " - ", "/", " ")).join(re.findall("....", body))
    area, middle, last = rng.choice("23456789") + number(2), number(3), number(4)
    spelt = ("({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "1-{}-{}-{}", "001 {} {} {}", "0{}/{}{}", "0{} {} {}", "({}){}-{}")
    return rng.choice(spelt).format(area, middle, last)


def _look_alike(rng: random.Random) -> str:
    """A made-up number or phrase that is no personal data."""
    number = lambda n: rng.choice("123456789") + "".join(rng.choice("0123456789") for _ in range(n - 1))
    year, month, day = rng.randint(1900, 2099), rng.randint(1, 12), rng.randint(1, 28)
    clock = f"{rng.randint(0, 23):02}:{rng.randint(0, 59):02}:{rng.randint(0, 59):02}"
    return rng.choice(
        (
            lambda: f"{year}-{month:02}-{day:02}",
            lambda: f"{day:02}.{month:02}.{year}",
            lambda: f"{month}/{day}/{year} {clock}",
            lambda: clock,
            lambda: f"{year}-{month:02}-{day:02} {clock}.{number(3)}",
            lambda: f"{year}-{year + 1}, {year + 4}",
            lambda: number(rng.randint(7, 19)),
            lambda: " ".join(re.findall("....", number(16))),
            lambda: "-".join(re.findall("....", number(16))),
            lambda: f"{number(2)},{number(3)},{number(3)}.{number(2)}",
            lambda: f"{number(1)}.{number(rng.randint(6, 12))}",
            lambda: f"{number(2)}.{number(5)}, -{number(2)}.{number(5)}",
            lambda: ".".join(number(rng.randint(1, 2)) for _ in range(rng.choice((3, 5, 6)))),
            lambda: ".".join((number(3), number(3), number(3), str(rng.randint(256, 999)))),
            lambda: " ".join(number(rng.randint(1, 3)) for _ in range(rng.randint(4, 12))),
            lambda: ", ".join(number(rng.randint(1, 4)) for _ in range(rng.randint(3, 8))),
            lambda: f"978-{number(1)}-{number(3)}-{number(5)}-{number(1)}",
            lambda: f"{rng.getrandbits(80):x}",
            lambda: f"{number(4)}-{number(4)}",
            lambda: f"look at {rng.choice(('this', 'that', 'it'))}. Then",
            lambda: f"the dot at {number(2)} . {number(2)}",
        )
    )()


_CUES = (("mail: ", "write to "), ("IP ", "host "), ("card ", "Visa: "), ("call ", "tel. ", "phone: ", "fax "))
_OTHER_CUES = ("order ", "invoice no ", "version ", "ISBN ", "ref. ", "id=", "total ", "#")


def examples(texts: Sequence[str], size: int = 12_000, seed: int = 5) -> list[tuple[str, Span | None]]:
    """Passages of ``texts`` with made-up data, whose span is told, or a look-alike written into them."""
    rng = random.Random(seed)
    texts = [t for t in texts if t] or [""]
    made = []
    for _ in range(size):
        text = rng.choice(texts)
        place = rng.randrange(len(text) + 1)
        place = text.find(" ", place) + 1 or len(text)
        before, after = text[max(0, place - 60) : place], text[place : place + 40]
        before = before or " "
        kind = rng.randrange(len(KINDS)) if rng.random() < 0.4 else None
        if kind is None:
            cue = rng.choice(_OTHER_CUES) if rng.random() < 0.4 else ""
            made.append((before + cue + _look_alike(rng) + " " + after, None))
        else:
            cue = rng.choice(_CUES[kind]) if rng.random() < 0.4 else ""
            data = _invented(rng, kind)
            start = len(before + cue)
            made.append((before + cue + data + rng.choice((" ", ". ", ", ", ") ")) + after, (start, kind, start + len(data))))
    return made


def train(texts: Sequence[str], precision: float = PRECISION) -> Finder:
    """Fit the trees to made-up examples in passages of ``texts``, and calibrate the thresholds on a
    third of them that the trees haven't seen."""
    rows, kinds, right, held_out = [], [], [], []
    for number, (text, truth) in enumerate(examples(texts)):
        plain = {(a, b) for a, _, b in plain_spans(text)}
        for span in proposals(text):
            if (span[0], span[2]) not in plain:
                rows.append(features(text, span))
                kinds.append(span[1])
                right.append(span == truth)
                held_out.append(number % 3 == 0)
    x, kind, y, later = np.array(rows, np.float32), np.array(kinds), np.array(right, float), np.array(held_out)
    trees, thresholds = [], []
    for k in range(len(KINDS)):
        of = kind == k
        trees.append(Trees.fit(x[of & ~later], y[of & ~later]))
        chance = trees[-1].chance(x[of & later])
        order = np.argsort(-chance)
        share = np.cumsum(y[of & later][order]) / np.arange(1, len(order) + 1)
        enough = np.flatnonzero(share >= precision)
        thresholds.append(max(0.5, float(chance[order[enough[-1]]])) if len(enough) else 1.1)
    return Finder(tuple(trees), tuple(thresholds))


def sample_texts(documents: DataFrame, size: int = SAMPLE) -> list[str]:
    """About ``size`` texts at most, chosen by their hash."""
    texts = documents.select("text", F.xxhash64("text").alias("place")).where("text is not null")
    share = min(1.0, size / max(1, documents.count()))
    rows = texts.where(F.pmod("place", F.lit(1_000_003)) < share * 1_000_003).dropDuplicates(["place"])
    return rows.toPandas().sort_values("place")["text"].tolist()


def find(documents: DataFrame, finder: Finder) -> DataFrame:
    """``documents`` with ``personal_data``: the spans of the whole text by start and kind, in code
    points with the end excluded; ``plain`` marks those that follow the fixed patterns. A null or empty
    text has none. All other columns stay; an existing one of that name is replaced."""

    @F.pandas_udf("array<struct<kind: string, start: bigint, end: bigint, plain: boolean>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts, found = batch.tolist(), []
            for a, b in slices(texts):
                for some in finder.spans(texts[a:b]):
                    found.append([{"kind": KINDS[k], "start": s, "end": e, "plain": p} for s, k, e, p in some])
            yield pd.Series(found, dtype=object)

    return documents.withColumn("personal_data", spans("text"))


def redact(documents: DataFrame, finder: Finder) -> DataFrame:
    """``documents`` with every found span of ``text`` replaced by its kind in brackets. Where spans
    overlap, the stretch that they cover is replaced as a whole, by the kind of the first."""
    marked = find(documents, finder)
    state = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("done"))

    def onward(done, span):
        kept = F.expr("substring(text, 1, 0)")  # typed empty text
        gap = F.substring("text", done["done"] + 1, F.greatest(span["start"] - done["done"], F.lit(0)))
        label = F.when(span["start"] >= done["done"], F.concat(F.lit("["), span["kind"], F.lit("]"))).otherwise(kept)
        return F.struct(F.concat(done["text"], gap, label).alias("text"), F.greatest(done["done"], span["end"]).alias("done"))

    replaced = F.aggregate(
        "personal_data", state, onward, lambda done: F.concat(done["text"], F.substring("text", done["done"] + 1, F.length("text")))
    )
    return marked.withColumn("text", replaced).drop("personal_data").select(*documents.columns)

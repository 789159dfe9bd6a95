"""Personal data in texts: exact formats first, then scored candidates.

Four kinds are told apart: email addresses, IPv4 addresses, payment card
numbers and phone numbers.  Spans in a kind's exact format always count.
Beyond them, deliberately loose patterns propose further spans, which may
overlap: addresses written out as "name at host dot com", phone numbers
without a country code, cards with unusual separators, IP addresses of eight
groups or with their dots in brackets.  Boosted trees score each candidate from
its format and its surroundings, and a threshold per kind, set for precision on
texts kept out of the fit, selects those to report.

No table labels personal data, so the trees learn from examples that this
module composes: values and look-alikes (order numbers, versions, dates, times,
amounts) in invented surroundings.
"""

from __future__ import annotations

import hashlib
import random
import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogkit.llm.tables import DOCUMENT_COLUMNS, text_or_empty

KINDS = ("email", "ip", "card", "phone")

#: What stands before the at sign, and the at sign with its domain.
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match starts where a run of digits does, so that a long run is read once, not from each digit.
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: (kind, pattern); several patterns of a kind can propose overlapping spans.
LOOSE = (
    ("email", re.compile(
        r"[A-Za-z0-9][A-Za-z0-9._+-]{1,40} ?(?:\(at\)|\[at\]) ?[A-Za-z0-9-]{1,40}"
        r"(?: ?(?:\(dot\)|\[dot\]| dot |\.) ?[A-Za-z0-9-]{2,20}){1,3}"
    )),
    ("email", re.compile(r"[A-Za-z0-9][A-Za-z0-9._+-]{1,40} at [A-Za-z0-9-]{1,40}(?: dot [A-Za-z0-9-]{2,20}){1,3}")),
    ("phone", re.compile(r"\(?[0-9]{2,5}\)?(?:[ ./-]{1,2}[0-9]{2,5}){1,5}")),
    ("phone", re.compile(r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])")),
    ("card", re.compile(r"[0-9]{4}(?:[ ._/-]{1,2}[0-9]{3,6}){2,4}")),
    ("card", re.compile(r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![0-9])")),
    ("ip", re.compile(r"(?<![0-9])[0-9]{1,3}(?: ?(?:\[\.\]|\(\.\)|\[dot\]|\(dot\)|dot) ?[0-9]{1,3}){3}(?![0-9])")),
)
#: IP addresses of eight groups, some of which "::" can leave out; searched from the second colon on.
GROUPS = re.compile(
    r"(?<![0-9A-Za-z:])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![0-9A-Za-z:])"
)
COLONS = re.compile(":[0-9A-Fa-f]{0,4}:")
DATE = re.compile(
    r"(?:19|20)[0-9]{2}[ ./-]{1,2}(?:0?[1-9]|1[0-2])[ ./-]{1,2}[0-3]?[0-9](?![0-9])"
    r"|[0-3]?[0-9][ ./-]{1,2}[0-3]?[0-9][ ./-]{1,2}(?:19|20)?[0-9]{2}(?![0-9])"
)

HINTS = {
    "ip": re.compile(r"(?i)\bip\b|address|host|server|login|client|from"),
    "email": re.compile(r"(?i)e-?mail|write|contact|mailto|reach"),
    "phone": re.compile(r"(?i)phone|tel|call|mobile|cell|fax|contact|reach|dial"),
    "card": re.compile(r"(?i)card|visa|master|amex|credit|debit|pay"),
}
AGAINST = re.compile(r"(?i)order|invoice|isbn|version|part|ref|no\.|item|serial|page|date|since|\$|€|sum|total")


def luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every span in its kind's exact format, sorted."""
    found = []
    end = 0
    if "@" in text:
        for m in DOMAIN.finditer(text):
            start = m.start()
            while start > end and text[start - 1] in LOCAL:
                start -= 1
            if start < m.start():
                end = m.end()
                found.append((start, 0, end))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(_digits(m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def candidates(text: str) -> Iterator[tuple[int, int, int]]:
    """Loosely matching spans, which may overlap each other."""
    digits = re.search("[0-9]{2}", text) is not None
    written = "(at)" in text or "[at]" in text or " dot " in text
    dots = "dot" in text or "[.]" in text or "(.)" in text
    wanted = {"email": written, "ip": dots, "card": digits, "phone": digits}
    for kind, pattern in LOOSE:
        if wanted[kind]:
            for m in pattern.finditer(text):
                yield m.start(), KINDS.index(kind), m.end()
    if COLONS.search(text):
        for m in GROUPS.finditer(text):
            yield m.start(), KINDS.index("ip"), m.end()


def span_features(text: str, start: int, kind: int, end: int) -> list[float]:
    """Format of a span and what stands near it."""
    span, before = text[start:end], text[max(0, start - 30) : start]
    digits = _digits(span)
    groups = re.findall("[0-9]+", span)
    return [
        float(len(span)),
        float(len(digits)),
        float(len(groups)),
        float(len(groups[0]) if groups else 0),
        float(len(groups[-1]) if groups else 0),
        float(sum(c in "()" for c in span)),
        float(sum(c == "." for c in span)),
        float(sum(c == "/" for c in span)),
        float(luhn(digits)) if len(digits) > 12 else 0.0,
        float(HINTS[KINDS[kind]].search(before) is not None),
        float(AGAINST.search(before) is not None),
        float(start > 0 and text[start - 1].isalnum()) + float(text[end : end + 1].isalnum()),
        float(bool(groups) and len(groups[0]) == 4 and groups[0][:2] in ("19", "20")),
        float(span[0] == "+"),
        float("dot" in span) + float(" at " in span or "(at)" in span or "[at]" in span),
        float(DATE.match(span) is not None),
        float(text[end : end + 1] in (":", "%")) + float(text[start - 1 : start] in (":", "$", "#")),
        float(all(len(g) < 4 and int(g) < 256 for g in groups)),
        float(span.count(":")),
        float(any(c.isdigit() for c in text[max(0, start - 2) : start])) + float(any(c.isdigit() for c in text[end : end + 2])),
    ]


def composed_examples(count: int, seed: int = 5) -> list[tuple[int, int, int, list[float]]]:
    """(text, kind, 1 for personal data or 0 for a look-alike, features) of `count` texts, all values invented."""
    draw = random.Random(seed)

    def word() -> str:
        return "".join(draw.choices("abcdefghilmnoprstu", k=draw.randint(2, 9)))

    def number(n: int) -> str:
        return "".join(draw.choices("0123456789", k=n))

    def groups(n: int) -> str:
        return ":".join(f"{draw.randrange(1, 65536):x}" for _ in range(n))

    out = []
    for number_of_text in range(count):
        kind = draw.choice((0, 1, 2, 3, 3))
        good = draw.random() < 0.5
        if kind == 0 and good:
            at, dot = draw.choice(((" at ", " dot "), ("(at)", "(dot)"), ("[at]", "[dot]"), (" (at) ", ".")))
            value = f"{word()}.{word()}{at}{word()}{dot}{draw.choice(('com', 'org', 'net', 'de'))}"
        elif kind == 0:
            value = draw.choice((f"{word()} at {word()} dot {word()}", f"{word()} (at) {word()}. {word()}"))
        elif kind == 1 and good:
            dot = draw.choice(("[.]", "(.)", "[dot]", " dot ", " [.] "))
            plain = dot.join(str(draw.randrange(1, 256)) for _ in range(4))
            value = draw.choice((plain, groups(8), f"{groups(draw.randint(2, 4))}::{groups(draw.randint(1, 2))}"))
        elif kind == 1:
            value = draw.choice((
                " dot ".join(str(draw.randrange(1, 12)) for _ in range(4)), "[.]".join(str(draw.randrange(300, 999)) for _ in range(4)),
                f"{''.join(draw.choices('abcdef', k=draw.randint(1, 4)))}::{''.join(draw.choices('abcdef', k=draw.randint(1, 4)))}",
            ))
        elif kind == 2 and good:
            head = "4" + number(14)
            check = next(d for d in "0123456789" if luhn(head + d))
            value = draw.choice((".", "/", "_", "  ", "", "")).join(re.findall("....", head + check))
        elif kind == 2:
            value = draw.choice(("-", ".", "/", "")).join(number(4) for _ in range(draw.randint(3, 5)))
        elif good:
            a, b, c = number(3), number(3), number(4)
            value = draw.choice((f"+{number(1)} ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"0{a} {b} {c}"))
        else:
            year, month, day = draw.randint(1950, 2035), draw.randint(1, 12), draw.randint(1, 31)
            clock = draw.choice(("", "", f" {draw.randint(0, 23):02}:{number(2)}", f" {draw.randint(0, 23):02}:{number(2)}:{number(2)}"))
            value = draw.choice((
                f"{year}-{month:02}-{day:02}{clock}", f"{day:02}.{month:02}.{year}{clock}", f"{year}/{month:02}/{day:02}{clock}",
                f"{month}/{day}/{year % 100:02}{clock}", f"{year}-{year + draw.randint(1, 9)}", f"{number(2)}.{number(2)}.{number(3)}",
                f"{number(3)}-{number(2)}", f"{number(5)}-{number(5)}", f"{number(3)} {number(3)}", f"{number(2)} {number(3)} {number(3)}",
                f"{number(2)}.{number(4)} {number(2)}.{number(4)}", f"978-{number(1)}-{number(2)}-{number(5)}-{number(1)}",
                " ".join(number(draw.randint(2, 5)) for _ in range(draw.randint(2, 7))),
            ))
        cue = {0: ("email", "contact"), 1: ("ip", "host", "server"), 2: ("card", "visa"), 3: ("phone", "call", "tel")}[kind]
        near = draw.choice(cue) if draw.random() < (0.8 if good else 0.1) else \
            draw.choice(("order", "version", "item", "total", word(), word())) if not good else word()
        after = draw.choice((word(), word(), number(16)))
        text = f"{word()} {word()} {near} {value} {after}"
        start = text.index(value)
        out += [
            (number_of_text, k, int(good and (s, e) == (start, start + len(value))), span_features(text, s, k, e))
            for s, k, e in candidates(text)
            if k == kind and s < start + len(value) and e > start
        ]
    return out


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees as arrays, and the least score that selects a span, by kind."""

    trees: list[tuple[float, list[tuple[int, float, int, int]]]]
    thresholds: dict[int, float]

    def score(self, features: list[float]) -> float:
        total = 0.0
        for weight, nodes in self.trees:
            at = 0
            while nodes[at][0] >= 0:
                feature, limit, left, right = nodes[at]
                at = left if features[feature] <= limit else right
            total += weight * nodes[at][1]
        return total


def _tree_nodes(root) -> list[tuple[int, float, int, int]]:
    """A fitted tree as rows (feature or -1, threshold or prediction, left row, right row)."""
    rows: list = []

    def add(node) -> int:
        at = len(rows)
        rows.append(None)
        if node.subtreeDepth() == 0:
            rows[at] = (-1, node.prediction(), 0, 0)
        else:
            split = node.split()
            rows[at] = (split.featureIndex(), split.threshold(), add(node.leftChild()), add(node.rightChild()))
        return at

    add(root)
    return rows


def least_score(scored: list[tuple[float, int]], precision: float) -> float:
    """The lowest score from which at least `precision` of the (score, 1 or 0) are 1, one more 0 assumed.

    Equal scores are selected or left together.
    """
    values, good = np.array(scored, float).reshape(-1, 2)[np.argsort([-s for s, _ in scored])].T
    share = np.cumsum(good) / np.arange(2, len(values) + 2)
    last = np.append(values[1:] != values[:-1], True)[: len(values)]
    enough = np.flatnonzero(last & (share >= precision))
    return float(values[enough[-1]]) if len(enough) else float("inf")


def learn_spans(spark: SparkSession, examples: int = 6000, precision: float = 0.99) -> SpanModel:
    """Fit the trees on two thirds of `examples` composed texts and set each kind's threshold on the others.

    A kind's threshold is the lowest score from which at least `precision` of
    the candidates in those others are personal data.
    """
    made = composed_examples(examples)
    frame = spark.createDataFrame(
        [(float(good), Vectors.dense([*x, float(kind)])) for text, kind, good, x in made if text % 3],
        ["label", "features"],
    )
    model = GBTClassifier(maxIter=12, maxDepth=5, seed=3).fit(frame.coalesce(1))
    trees = [
        (w, _tree_nodes(t._call_java("rootNode"))) for w, t in zip(model.treeWeights, model.trees, strict=True)
    ]
    plain = SpanModel(trees, {})
    scored: dict[int, list] = {kind: [] for kind in range(len(KINDS))}
    for text, kind, good, x in made:
        if text % 3 == 0:
            scored[kind].append((plain.score([*x, float(kind)]), good))
    return SpanModel(trees, {kind: least_score(some, precision) for kind, some in scored.items()})


def all_spans(text: str, base: list[tuple[int, int, int]], model: SpanModel) -> list[tuple[int, int, int]]:
    """The exact spans and, apart from them, the best of the selected candidates."""
    scored = []
    for start, kind, end in candidates(text):
        score = model.score([*span_features(text, start, kind, end), float(kind)])
        if score >= model.thresholds.get(kind, float("inf")):
            scored.append((-score, start, kind, end))
    if not scored:
        return base
    # Covered stretches of the text, apart from each other and in order.
    starts: list[int] = []
    ends: list[int] = []
    for start, _, end in base:
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    chosen = list(base)
    for _, start, kind, end in sorted(scored):
        at = bisect_right(starts, start)
        if (at == 0 or ends[at - 1] <= start) and (at == len(starts) or starts[at] >= end):
            starts.insert(at, start)
            ends.insert(at, end)
            chosen.append((start, kind, end))
    return sorted(chosen)


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


def find_private_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Spans of personal data in every whole text, one row per input row.

    Returns doc_id; n_email, n_ip, n_card and n_phone, the spans in exact
    format; base_sha256, the digest of those spans written as kind:start:end;
    spans, all spans written likewise.  Offsets count code points.  A null text
    counts as empty; repeated rows each keep their row.
    """

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            base = exact_spans(text)
            counts = [0, 0, 0, 0]
            for _, kind, _ in base:
                counts[kind] += 1
            digest = hashlib.sha256(_written(base).encode()).hexdigest()
            rows.append((*counts, digest, _written(all_spans(text, base, model))))
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return docs.select("doc_id", found(text_or_empty()).alias("_f")).select("doc_id", "_f.*")


def redact_private_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Documents with each span of personal data replaced by its kind, as in "[EMAIL]".

    Returns the columns of documents, with n_chars counted anew.  Null texts
    stay null.
    """

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        def one(text: str) -> str:
            parts, at = [], 0
            for start, kind, end in all_spans(text, exact_spans(text), model):
                if start >= at:
                    parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
                at = max(at, end)
            return "".join([*parts, text[at:]])

        return texts.map(one, na_action="ignore")

    others = [c for c in DOCUMENT_COLUMNS if c not in ("text", "n_chars")]
    return (
        docs.select(*others, redacted("text").alias("text"))
        .withColumn("n_chars", F.char_length("text").cast("long"))
        .select(*DOCUMENT_COLUMNS)
    )

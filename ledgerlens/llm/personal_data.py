"""Personal data in texts: exact base patterns, extended by weak supervision.

Base patterns find e-mail addresses, IP addresses, card numbers and phone
numbers.  Looser patterns propose further spans, such as national phone numbers,
spelled-out addresses and card numbers with a mistyped digit.  Labelers of
three sorts vote on every span: the form itself, gazetteers of domains, dialling
codes and card issuers, and the words before it.  Expectation-maximisation over
the counts of all vote patterns estimates how reliable each labeler is, and its
posteriors train a logistic span classifier, which accepts or drops the
proposals.  Base spans always stay.

A null, empty or harmless text has no spans.  Proposals that overlap a base span
or an earlier proposal are dropped.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone")
ACCEPT_FROM = 0.5

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_NATIONAL_PHONE = re.compile(r"(?<![\w.+-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-]|\.[0-9])")
_SPELLED_EMAIL = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:[\[(]dot[\])]|\.) ?[A-Za-z0-9-]{2,63}){1,4}", re.I)

#: Common mail domains and top-level domains, dialling codes, and first digits of card numbers.
MAIL_DOMAINS = ("com", "de", "es", "edu", "fr", "gov", "info", "io", "it", "net", "org", "uk")
DIALLING_CODES = ("1", "7", "20", "27", "30", "31", "32", "33", "34", "39", "41", "43", "44", "45", "46", "47", "48", "49", "52", "55", "61", "81", "82", "86", "91")
CARD_ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
#: Words that announce personal data of a kind, and words that announce other numbers.
ANNOUNCE = {
    "email": ("contact", "correo", "e-mail", "email", "mail", "write"),
    "ip": ("address", "host", "ip", "login", "server"),
    "card": ("amex", "card", "karte", "mastercard", "payment", "tarjeta", "visa"),
    "phone": ("call", "fax", "mobile", "phone", "tel", "telefon", "telephone"),
}
OTHER_NUMBERS = ("article", "doi", "id", "invoice", "isbn", "no", "order", "page", "section", "serial", "sku", "version")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _emails(text: str) -> Iterator[Span]:
    """Matches around each at sign: the characters before it back to the last match or other character."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and (m := _LOCAL_END.search(text, max(last, start - 64), start)):
            start = m.start()
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            yield "email", start, last
        at = text.find("@", max(at + 1, last))


def base_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Spans of the base patterns, and card-like numbers whose check digit is wrong."""
    spans = list(_emails(text)) if "@" in text else []
    mistyped: list[Span] = []
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
                spans.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m[0])) <= 19:
                (spans if luhn(digits) else mistyped).append(("card", *m.span()))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 9 <= len(_digits(m[0])) <= 15:
                    spans.append(("phone", *m.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]))), mistyped


def proposals(text: str, base: list[Span], mistyped: list[Span]) -> list[Span]:
    """Looser matches that overlap neither base spans nor each other."""
    found = list(mistyped)
    if _DIGIT.search(text):
        found += [("phone", *m.span()) for m in _NATIONAL_PHONE.finditer(text)]
    if any(sign in text for sign in ("at)", "at]", "AT)", "AT]")):
        found += [("email", *m.span()) for m in _SPELLED_EMAIL.finditer(text)]
    kept: list[Span] = []
    starts = [a for _, a, _ in base]
    reach = [0, *accumulate((b for _, _, b in base), max)]  # where all base spans so far have ended
    last = 0
    for span in sorted(found, key=lambda s: (s[1], -s[2])):
        if span[1] >= max(last, reach[bisect_left(starts, span[2])]):
            last = span[2]
            kept.append(span)
    return kept


def votes(text: str, span: Span, exact: bool) -> tuple[int, ...]:
    """Kind, then one vote for each labeler: 1 personal, 0 not, 2 none."""
    kind, start, end = span
    body = text[start:end]
    digits = _digits(body)
    before = re.findall(r"[a-z-]+", text[max(0, start - 40) : start].lower())[-3:]
    joined = text[start - 1 : start] in tuple("=/#_") or text[end : end + 1] in tuple("=/_")
    gazetteer = {
        "email": body.rsplit(".", 1)[-1].lower().strip(" )]") in MAIL_DOMAINS,
        "ip": digits[:3] not in ("000", "255"),
        "card": digits.startswith(CARD_ISSUERS),
        "phone": digits.startswith(DIALLING_CODES) if body[0] == "+" else digits[:1] not in "01",
    }[kind]
    return (
        KINDS.index(kind),
        int(exact),
        int(gazetteer),
        1 if any(w in ANNOUNCE[kind] for w in before) else 2,
        0 if any(w in OTHER_NUMBERS for w in before) else 2,
        0 if joined else 2,
        1 if re.search(r"[ ().-]", body) and kind == "phone" else 2,
    )


LABELERS = 6


def labeler_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern marks personal data, by expectation-maximisation over its labelers' reliabilities."""
    given = patterns[:, 1:, None] == np.arange(3)
    belief = np.clip((patterns[:, 1:] == 1).sum(1) - 1.5 * (patterns[:, 1:] == 0).sum(1), -2, 2) / 5 + 0.5
    for _ in range(rounds):
        logs = []
        for weight in (counts * (1 - belief), counts * belief):
            share = (np.einsum("p,plv->lv", weight, given) + 0.5) / (weight.sum() + 1.5)
            logs.append(np.log((weight.sum() + 1) / (counts.sum() + 2)) + np.einsum("plv,lv->p", given, np.log(share)))
        belief = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -30, 30)))
    return belief


def _features(patterns: np.ndarray) -> np.ndarray:
    votes_ = (patterns[:, 1:, None] == np.arange(2)).reshape(len(patterns), -1)
    return np.concatenate([np.ones((len(patterns), 1)), patterns[:, :1] == np.arange(len(KINDS)), votes_], axis=1).astype(float)


@dataclass(frozen=True)
class SpanModel:
    """Weights of the span classifier over its kind and votes."""

    weights: np.ndarray

    def accepts(self, pattern: tuple[int, ...]) -> bool:
        return float((_features(np.array([pattern])) @ self.weights)[0]) >= np.log(ACCEPT_FROM / (1 - ACCEPT_FROM))


def fit_patterns(counted: dict[tuple[int, ...], int]) -> SpanModel:
    """Reliabilities and classifier from the number of spans with each vote pattern; without any, only base spans stay."""
    if not counted:
        return SpanModel(np.array([-1.0, *np.zeros(len(KINDS) + 2 * LABELERS)]))
    patterns = np.array(sorted(counted))
    counts = np.array([counted[tuple(p)] for p in patterns.tolist()], float)
    belief = labeler_posteriors(patterns, counts)
    x, weights = _features(patterns), np.zeros(1 + len(KINDS) + 2 * LABELERS)
    share = np.sqrt(counts) / np.sqrt(counts).sum()  # frequent patterns shall not drown the rare ones
    for _ in range(40):  # Newton's method with a small penalty
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(weights))
        step = np.linalg.solve(hessian, x.T @ (share * (p - belief)) + 1e-3 * weights)
        weights -= step * min(1.0, 3.0 / (np.abs(step).max() + 1e-12))
    return SpanModel(weights)


PATTERNS = T.ArrayType(T.ArrayType(T.IntegerType()))


@F.arrow_udf(PATTERNS)
def vote_patterns(texts: pa.Array) -> pa.Array:
    """The vote pattern of every base span and proposal of a text."""
    out = []
    for text in texts.to_pylist():
        base, mistyped = base_spans(text) if text else ([], [])
        more = proposals(text, base, mistyped) if text else []
        out.append([list(votes(text, s, True)) for s in base] + [list(votes(text, s, False)) for s in more])
    return pa.array(out, pa.list_(pa.list_(pa.int32())))


def fit_personal_data(docs: DataFrame) -> SpanModel:
    """Fit on the votes over all spans of all texts; only the counts of distinct patterns reach the driver."""
    spans = docs.select(F.explode(vote_patterns("text")).alias("pattern"))
    rows = spans.groupBy("pattern").count().collect()
    return fit_patterns(Counter({tuple(r["pattern"]): r["count"] for r in rows}))


FOUND = T.ArrayType(
    T.StructType().add("kind", T.StringType()).add("start", T.IntegerType()).add("stop", T.IntegerType()).add("base", T.BooleanType())
)
_FOUND = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("base", pa.bool_())]))


def personal_data(model: SpanModel, text: Column) -> Column:
    """All spans of a text in order, with their kind and whether a base pattern found them."""

    @F.arrow_udf(FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[tuple[int, ...], bool] = {}
        for texts in batches:
            out = []
            for value in texts.to_pylist():
                base, mistyped = base_spans(value) if value else ([], [])
                spans = [(*s, True) for s in base]
                for s in proposals(value, base, mistyped) if value else []:
                    pattern = votes(value, s, False)
                    if pattern not in known:
                        known[pattern] = model.accepts(pattern)
                    if known[pattern]:
                        spans.append((*s, False))
                spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
                out.append([dict(zip(("kind", "start", "stop", "base"), s)) for s in spans])
            yield pa.array(out, _FOUND)

    return find(text)


@F.arrow_udf(T.StringType())
def masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts with each span, or each run of overlapping spans, replaced by its kind in angle brackets."""
    out = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        parts, last = [], 0
        for span in found or []:
            if span["start"] >= last:
                parts += [text[last : span["start"]], f"<{span['kind']}>"]
            last = max(last, span["stop"])
        out.append(text if not parts else "".join(parts) + text[last:])
    return pa.array(out, pa.string())

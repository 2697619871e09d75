"""Personal data in texts: exact patterns, and weakly supervised labelers for what they miss.

Four patterns give the base spans: e-mail addresses, IPv4 addresses, payment
card numbers with a valid check digit, and international phone numbers. Every
token with a digit between those spans is a candidate. Four labelers (format,
gazetteer, context and shape) vote on each candidate or abstain.
Expectation-maximisation over the counts of all vote combinations estimates how
reliable each labeler is and how likely each combination marks personal data. A
logistic classifier on the candidate's features, trained on those
probabilities, makes the decision.

Vote and feature combinations are few, so their counts over the whole corpus
are small whatever its size; no candidate text leaves the executors. Offsets
count code points, ends are exclusive. Null and empty texts have no spans.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Span = tuple[str, int, int]
BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "number", "secret"]

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# The look-behind only saves retries within a run of digits, which would fail as its start did.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")

# A token with a digit, joined with the groups of digits that follow it.
CANDIDATE = re.compile(r"(?<!\S)(?=[^\s0-9]*[0-9])\S+(?: \(?[0-9][0-9().-]*(?!\S))*")
MARKS = "\"'.,;:!?()[]{}<>"
# Formats of national ids, bank accounts, access keys, web tokens and long hexadecimal keys.
FORMATS = re.compile(
    r"[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}|AKIA[A-Z0-9]{16}|eyJ[\w-]+\.[\w-]+\.[\w-]+"
    r"|(?:\w+[=:])?[0-9a-fA-F]{16,}|\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}")
PLAIN_NUMBER = re.compile(r"[0-9]{1,4}(?:[.,:/-][0-9]{1,4}){0,2}(?:st|nd|rd|th|%)?")
KEY_BEGINNINGS = ("AKIA", "ASIA", "ghp_", "gho_", "sk_", "pk_", "xoxb-", "xoxp-", "AIza", "eyJ")
FIELDS = re.compile(
    r"password|passwd|pwd|token|secret|api.?key|ssn|iban|account|passport|card|phone|tel|mobile|call|mail", re.I)
HARMLESS = re.compile(r"version|license|licence|chapter|page|figure|table|section|copyright|isbn|©", re.I)


def luhn(digits: str) -> bool:
    total = 0
    for k, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + k % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def base_spans(text: str) -> list[Span]:
    """The spans of the four patterns, by start and kind."""
    spans: list[Span] = []
    begin, at = 0, text.find("@")
    while at >= 0:
        before = text[begin:at]
        size = len(before) - len(before.rstrip(LOCAL_PART))
        found = DOMAIN.match(text, at) if size else None
        if found:
            spans.append(("email", at - size, found.end()))
        begin = found.end() if found else at + 1
        at = text.find("@", begin)
    if DIGIT.search(text):
        spans += [("ip", *m.span()) for m in IP.finditer(text) if all(
            len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
        for match in CARD.finditer(text):
            if match.end() - match.start() >= 14:
                digits = match[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and luhn(digits):
                    spans.append(("card", *match.span()))
        if "+" in text:
            spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(spans, key=_order)


def _order(span: Span) -> tuple[int, int, int]:
    return span[1], KINDS.index(span[0]), span[2]


def candidates(text: str, taken: list[Span]) -> Iterator[tuple[Span, str]]:
    """Tokens with digits in the stretches between the taken spans, each with the text in front of it."""
    if not DIGIT.search(text):
        return
    at = 0
    for left, right in [*sorted((start, end) for _, start, end in taken), (len(text), len(text))]:
        for match in CANDIDATE.finditer(text[at:left]):
            token = match[0]
            start = at + match.start() + len(token) - len(token.lstrip(MARKS))
            end = at + match.end() - (len(token) - len(token.rstrip(MARKS)))
            kind = "number" if not re.search("[^\\W\\d_]", text[start:end]) else "secret"
            yield (kind, start, end), text[max(0, start - 24) : start]
        at = max(at, right)


def votes(token: str, before: str) -> tuple[int, int, int, int]:
    """What the four labelers say: 1 personal, -1 not, 0 no opinion."""
    digits = sum(map(str.isdigit, token))
    strict = 1 if FORMATS.fullmatch(token) else -1 if PLAIN_NUMBER.fullmatch(token) else 0
    known = 1 if token.startswith(KEY_BEGINNINGS) or FIELDS.match(token) else 0
    context = 1 if FIELDS.search(before) else -1 if HARMLESS.search(before) else 0
    shape = 1 if digits >= 9 or digits >= 4 and len(token) >= 14 else -1 if digits <= 4 and len(token) <= 8 else 0
    return strict, known, context, shape


def features(token: str, before: str) -> tuple[int, ...]:
    """Small categories that describe a candidate: digits, letters, length, inner marks and the words before it."""
    digits, letters = sum(map(str.isdigit, token)), sum(map(str.isalpha, token))
    return (min(digits // 3, 5), min(letters // 3, 4), min(len(token) // 5, 5), int(digits + letters < len(token)),
            1 if FIELDS.search(before + token) else 2 if HARMLESS.search(before) else 0)


WIDTHS = (6, 5, 6, 2, 3)


@dataclass
class SpanClassifier:
    """Reliabilities of the labelers (for reports) and the weights of the final classifier."""

    reliability: list[float]
    weights: np.ndarray

    def personal(self, token: str, before: str) -> bool:
        return float(_one_hot([features(token, before)]) @ self.weights) > 0

    def spans(self, text: str | None) -> list[Span]:
        """Base spans and the candidates that the classifier accepts, by start and kind."""
        if not text:
            return []
        base = base_spans(text)
        more = [span for span, before in candidates(text, base) if self.personal(text[span[1] : span[2]], before)]
        return sorted(base + more, key=_order) if more else base


def _one_hot(rows: list[tuple[int, ...]]) -> np.ndarray:
    out = np.zeros((len(rows), 1 + sum(WIDTHS)))
    out[:, 0] = 1
    starts = np.cumsum([1, *WIDTHS[:-1]])
    for k, row in enumerate(rows):
        out[k, starts + np.array(row)] = 1
    return out


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, list[float]]:
    """Expectation-maximisation for votes that are independent given the truth.

    Returns the probability that each vote pattern marks personal data, and each
    labeler's share of right votes where it has an opinion.
    """
    truth = 1 / (1 + np.exp(-1.5 * patterns.sum(axis=1)))
    for _ in range(rounds):
        prior = np.clip((truth @ counts + 1) / (counts.sum() + 2), 1e-6, 1 - 1e-6)
        odds = np.full(len(patterns), math.log(prior / (1 - prior)))
        for labeler in patterns.T:
            for vote in (-1, 0, 1):
                cast = labeler == vote
                yes = ((truth * counts)[cast].sum() + 1) / ((truth * counts).sum() + 3)
                no = (((1 - truth) * counts)[cast].sum() + 1) / (((1 - truth) * counts).sum() + 3)
                odds[cast] += math.log(yes / no)
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        done = np.abs(new - truth).max() < 1e-9
        truth = new
        if done:
            break
    right = [float(((labeler == 1) * truth + (labeler == -1) * (1 - truth)) @ counts / max((labeler != 0) @ counts, 1))
             for labeler in patterns.T]
    return truth, right


def train(docs: DataFrame, text_col: str = "text") -> SpanClassifier:
    """Count vote and feature combinations over all texts, estimate reliabilities and fit the classifier."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = []
            for text in batch[text_col]:
                if text:
                    for (_, start, end), before in candidates(text, base_spans(text)):
                        token = text[start:end]
                        codes.append(",".join(map(str, votes(token, before) + features(token, before))))
            yield pd.DataFrame({"code": pd.Series(codes, dtype=object)})

    seen = docs.select(text_col).mapInPandas(describe, "code string").groupBy("code").count().orderBy("code").collect()
    if not seen:
        return SpanClassifier([0.0] * 4, np.zeros(1 + sum(WIDTHS)))
    rows = np.array([[int(part) for part in row["code"].split(",")] for row in seen])
    counts = np.array([row["count"] for row in seen], dtype=float)
    truth, reliability = estimate(rows[:, :4], counts)
    design = _one_hot([tuple(row) for row in rows[:, 4:]])
    weights, scale = np.zeros(design.shape[1]), np.sqrt(counts)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        curve = design.T @ (design * (scale * p * (1 - p))[:, None]) + 0.1 * np.eye(len(weights))
        step = np.linalg.solve(curve, design.T @ (scale * (truth - p)) - 0.1 * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return SpanClassifier(reliability, weights)


SPAN_TYPE = "array<struct<kind: string, start: long, end: long>>"


def finder(docs: DataFrame, classifier: SpanClassifier) -> Callable[[Column], Column]:
    """A column function from whole texts to their spans."""
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    @F.pandas_udf(SPAN_TYPE)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"kind": kind, "start": start, "end": end} for kind, start, end in shared.value.spans(text)]
                             for text in texts], dtype=object)

    return find


def redact_text(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def redactor(docs: DataFrame, classifier: SpanClassifier) -> Callable[[Column], Column]:
    """A column function from whole texts to redacted texts; null stays null."""
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    @F.pandas_udf("string")
    def redact(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text and redact_text(text, shared.value.spans(text)) for text in texts], dtype=object)

    return redact

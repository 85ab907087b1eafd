"""Find and mask personal data by weak supervision.

Patterns propose spans; several simple labelers, none reliable by itself, vote on
each. Expectation-maximisation over the counts of vote patterns estimates how far
each labeler can be trusted, and a logistic span classifier learns from the resulting
probabilities. Spans in the four fixed formats (email, ip, card, phone) always count.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.session import checkpoint_root

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
BASE_KINDS = ["email", "ip", "card", "phone"]

# Looser patterns, whose spans count only if the classifier accepts them.
PROPOSALS = {
    "secret": re.compile(r"\b(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{20,}|(?<==)[A-Za-z0-9+/_-]{12,}|(?<==\x20\")[A-Za-z0-9+/_-]{12,}|(?<=:\x20)[A-Za-z0-9+/_-]{16,})(?![A-Za-z0-9])"),
    "local_phone": re.compile(r"(?<![0-9+.-])\(?[0-9]{2,4}\)?[\x20-][0-9]{3,4}[\x20-][0-9]{3,4}(?![0-9.-])"),
    "account": re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}\b"),
    "national_id": re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
}
KINDS = [*BASE_KINDS, *PROPOSALS]
SECRET_SIGNS = ("=", ":\x20", "AKIA", "ghp_", "gho_", "ghu_", "ghs_", "ghr_")  # each secret needs one of them
# Words that announce each kind of span, and beginnings that are typical of it.
CONTEXT = {
    "secret": "password passwd pwd secret token key apikey api_key credential auth",
    "local_phone": "phone tel telephone mobile cell fax call telefon téléphone teléfono",
    "account": "iban account konto compte cuenta bank",
    "national_id": "ssn social security",
}
GAZETTEER = {
    "secret": "AKIA ghp_ gho_ ghu_ ghs_ ghr_ sk- xox",
    "local_phone": "( 0",
    "account": "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE",
    "national_id": "0 1 2 3 4 5 6 7 8",
}
LABELERS = 4


def luhn(digits: str) -> bool:
    """Whether a number's last digit is the check digit of the others."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * v, 10)) for v in values[1::2]]) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the addresses, found from each @ outward, so that long words cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of the spans in the four fixed formats."""
    out = [(*span, "email") for span in emails(text)]
    out += [(*m.span(), "ip") for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = re.sub("[^0-9]", "", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                out.append((*m.span(), "card"))
    if "+" in text:
        out += [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= sum("0" <= c <= "9" for c in m[0]) <= 15]
    return sorted(out, key=lambda s: (s[0], BASE_KINDS.index(s[2])))


def votes(text: str, start: int, end: int, kind: str) -> str:
    """Votes of the labelers on a proposed span: + for, - against, 0 for none."""
    span = text[start:end]
    before = re.findall(r"\w+", text[max(0, start - 40) : start].lower())[-3:]
    digits = sum(c.isdigit() for c in span) / len(span)
    variety = len(set(span)) / len(span)
    return "".join((
        "+" if set(before) & set(CONTEXT[kind].split()) else "0",
        "+" if span.startswith(tuple(GAZETTEER[kind].split())) else "0" if kind == "secret" else "-",
        "+" if digits >= 0.2 else "-",
        "+" if variety >= 0.3 else "-",
    ))


def proposed_spans(text: str, taken: list[tuple[int, int, str]]) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and votes of the looser patterns' spans that touch no fixed-format span."""
    has_digit = any("0" <= c <= "9" for c in set(text))
    out = []
    covered = bytearray(len(text))
    for start, end, _ in taken:
        covered[start:end] = b"\1" * (end - start)
    for kind, pattern in PROPOSALS.items():
        # Secrets may be letters only, but follow a sign or have a fixed beginning; the others need digits.
        if not (any(s in text for s in SECRET_SIGNS) if kind == "secret" else has_digit):
            continue
        for m in pattern.finditer(text):
            if covered.find(1, *m.span()) < 0:
                covered[m.start() : m.end()] = b"\1" * (m.end() - m.start())
                out.append((*m.span(), kind, f"{kind}{votes(text, *m.span(), kind)}"))
    return out


def labeler_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that spans with each vote pattern are personal data.

    ``patterns`` holds +1, -1 or 0 per labeler. The labelers are taken as independent
    given the truth; expectation-maximisation starts from their majority.
    """
    p = np.clip(0.5 + patterns.sum(1) / (2 * patterns.shape[1]), 0.1, 0.9)
    for _ in range(rounds):
        true, false = p * counts, (1 - p) * counts
        odds = np.log((true.sum() + 1) / (false.sum() + 1)) * np.ones(len(p))
        for vote in (1, -1, 0):
            cast = patterns == vote
            given_true = (true @ cast + 1) / (true.sum() + 3)
            given_false = (false @ cast + 1) / (false.sum() + 3)
            odds += cast @ np.log(given_true / given_false)
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return p


def fit_classifier(features: np.ndarray, target: np.ndarray, weight: np.ndarray, steps: int = 25) -> np.ndarray:
    """Logistic regression on soft targets by Newton's method, with a small ridge."""
    x, w = np.column_stack([np.ones(len(features)), features]), np.zeros(features.shape[1] + 1)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (weight * (target - p)) - 0.1 * w
        w += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), gradient)
    return 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))


def accepted_patterns(spans: DataFrame) -> list[str]:
    """Kinds and votes that the trained classifier takes for personal data.

    ``spans`` has one row per document with an array ``proposed``. Only the counts of
    distinct patterns, a few dozen per kind whatever the input, come to the driver.
    """
    counted = spans.select(F.explode("proposed.votes").alias("votes")).groupBy("votes").count().orderBy("votes").collect()
    if not counted:
        return []
    keys = [r["votes"] for r in counted]
    cast = np.array([[{"+": 1, "-": -1, "0": 0}[c] for c in k[-LABELERS:]] for k in keys], float)
    kinds = np.array([[k[:-LABELERS] == kind for kind in PROPOSALS] for k in keys], float)
    counts = np.array([r["count"] for r in counted], float)
    soft = labeler_posteriors(cast, counts)
    chance = fit_classifier(np.column_stack([cast, kinds]), soft, counts / counts.sum() * 1000)
    return [k for k, p in zip(keys, chance) if p >= 0.5]


SPAN_COLUMNS = "start long, end long, kind string, votes string"


def _find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            text = text or ""
            base = base_spans(text)
            listed = ",".join(f"{k}:{s}:{e}" for s, e, k in base)
            rows.append((
                *(sum(k == kind for *_, k in base) for kind in BASE_KINDS),
                hashlib.sha256(listed.encode()).hexdigest(),
                [{"start": s, "end": e, "kind": k, "votes": None} for s, e, k in base],
                [{"start": s, "end": e, "kind": k, "votes": v} for s, e, k, v in proposed_spans(text, base)],
            ))
        found = pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "base", "proposed"])
        yield pd.concat([batch.drop(columns="text").reset_index(drop=True), found], axis=1)


def private_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every whole text, one row per input row.

    Returns the id, the number of spans in each fixed format, a digest of those spans,
    and ``spans``, an array of start, end (code points, end exclusive) and kind of all
    spans in order. A null or empty text has none. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    # The id travels as text, since pandas would turn whole numbers beside nulls into floats.
    kind = docs.select(id_col).schema[0].dataType
    found = (
        docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).alias("text"))
        .mapInPandas(_find, f"doc_id string, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, base array<struct<{SPAN_COLUMNS}>>, proposed array<struct<{SPAN_COLUMNS}>>")
        .checkpoint()
    )
    accepted = F.array(*map(F.lit, accepted_patterns(found))).cast("array<string>")
    order = F.array(*map(F.lit, KINDS))
    taken = F.filter("proposed", lambda s: F.array_contains(accepted, s["votes"]))
    keyed = F.transform(F.concat("base", taken), lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    spans = F.transform(F.array_sort(keyed), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return found.select(F.col("doc_id").cast(kind).alias("doc_id"), "n_email", "n_ip", "n_card", "n_phone", "base_sha256", spans.alias("spans"))


def mask_private_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows with every personal span of the text replaced by its kind in angle brackets.

    Null texts stay null; all other columns pass through unchanged.
    """
    checkpoint_root(docs.sparkSession)
    schema = "doc_id string, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, " f"base array<struct<{SPAN_COLUMNS}>>, proposed array<struct<{SPAN_COLUMNS}>>"
    texts = docs.select(F.lit("").alias("doc_id"), F.col(text_col).alias("text"))
    accepted = set(accepted_patterns(texts.mapInPandas(_find, schema)))

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> str | None:
            if text is None:
                return None
            base = base_spans(text)
            spans = sorted([*base, *(s[:3] for s in proposed_spans(text, base) if s[3] in accepted)])
            parts, at = [], 0
            for start, end, kind in spans:
                if end > at:  # spans of two kinds may overlap
                    parts += [text[at:start], f"<{kind}>"]
                    at = end
            return "".join([*parts, text[at:]])

        return texts.map(one)

    return docs.withColumn(text_col, mask(F.col(text_col)))

"""Find license notices by ordered signature rules over a text's words.

Each rule is a pattern over lower-cased words. A rule is tried only if the text has
all of the rule's keywords. Of overlapping detections, one that lies inside another
of the same or a higher priority is dropped.
"""

from __future__ import annotations

import bisect
import functools
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

# Phrases that always count, wherever their words stand in a row.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# label: names, versions. A name's first word must occur for its rules to be tried.
VERSIONED = {
    "gpl": ("gnu general public license|gnu gpl|gpl", "1 2 3"),
    "lgpl": ("gnu lesser general public license|gnu library general public license|gnu lgpl|lgpl", "2 2.1 3"),
    "agpl": ("gnu affero general public license|affero general public license|gnu agpl|agpl", "1 3"),
    "gfdl": ("gnu free documentation license|gfdl", "1.1 1.2 1.3"),
    "apache": ("apache license|apache software license|apache", "1 1.1 2"),
    "mpl": ("mozilla public license|mpl", "1 1.1 2"),
    "epl": ("eclipse public license|epl", "1 2"),
    "eupl": ("european union public licence|european union public license|eupl", "1 1.1 1.2"),
    "cddl": ("common development and distribution license|cddl", "1 1.1"),
    "cpl": ("common public license", "1"),
    "cecill": ("cecill", "1 1.1 2 2.1"),
    "osl": ("open software license", "1 1.1 2 2.1 3"),
    "afl": ("academic free license", "1.1 1.2 2 2.1 3"),
    "artistic": ("artistic license", "1 2"),
    "lppl": ("latex project public license|lppl", "1 1.1 1.2 1.3"),
    "ofl": ("sil open font license|open font license", "1 1.1"),
    "odbl": ("open database license|odbl", "1"),
    "ecl": ("educational community license", "1 2"),
    "apsl": ("apple public source license", "1 1.1 1.2 2"),
    "bsl": ("boost software license", "1"),
    "php": ("php license", "3 3.01"),
    "zpl": ("zope public license", "1.1 2 2.1"),
    "python": ("python software foundation license|psf license", "2"),
    "cc-by": ("cc by|creative commons attribution", "1 2 2.5 3 4"),
    "cc-by-sa": ("cc by sa|creative commons attribution sharealike|creative commons attribution share alike", "1 2 2.5 3 4"),
    "cc-by-nd": ("cc by nd|creative commons attribution noderivatives|creative commons attribution noderivs", "1 2 2.5 3 4"),
    "cc-by-nc": ("cc by nc|creative commons attribution noncommercial", "1 2 2.5 3 4"),
    "cc-by-nc-sa": ("cc by nc sa|creative commons attribution noncommercial sharealike", "1 2 2.5 3 4"),
    "cc-by-nc-nd": ("cc by nc nd|creative commons attribution noncommercial noderivatives", "1 2 2.5 3 4"),
}
PLAIN = {
    "mit": "mit license|mit licence|expat license",
    "isc": "isc license",
    "bsd": "bsd license|bsd licence|bsd style license",
    "bsd-2": "bsd 2 clause|2 clause bsd|simplified bsd license|freebsd license",
    "bsd-3": "bsd 3 clause|3 clause bsd|new bsd license|modified bsd license",
    "bsd-4": "bsd 4 clause|4 clause bsd|original bsd license",
    "zlib": "zlib license|zlib libpng license",
    "x11": "x11 license",
    "ncsa": "ncsa open source license",
    "openssl": "openssl license",
    "postgresql": "postgresql license",
    "unlicense": "the unlicense",
    "wtfpl": "wtfpl",
    "cc0": "cc0|creative commons zero",
    "public-domain": "in the public domain|into the public domain|dedicated to the public domain",
    "all-rights-reserved": "all rights reserved|tous droits réservés|alle rechte vorbehalten|todos los derechos reservados",
}
GRANTS = "licensed released distributed available published provided redistributed offered shared used"
# Certainty of a detection by priority: a bare name, a name with its version, a grant, a grant with version.
CERTAINTY = (0.5, 0.8, 0.9, 1.0)


class Rule(NamedTuple):
    label: str
    priority: int
    keywords: frozenset[bytes]
    pattern: re.Pattern[bytes]


@functools.cache
def rules() -> dict[bytes, list[Rule]]:
    """All rules by one of their keywords, highest priority first."""
    rarest = lambda words: max(words, key=lambda w: (len(w), w))
    out: dict[bytes, list[Rule]] = {rarest(phrase.encode().split()): [] for phrase in PHRASES}
    named = [(label, name, None) for label, names in PLAIN.items() for name in names.split("|")]
    for label, (names, versions) in VERSIONED.items():
        named += [(label, name, v) for name in names.split("|") for v in [None, *versions.split()]]
    for label, name, version in named:
        tail = "" if version is None else r"(?: license| licence| international| unported)?(?: version| v)? v?" + version.replace(".", " ") + ("" if "." in version else "(?: 0)?")
        full = label if version is None else f"{label}-{version}"
        keywords = {w.encode() for w in name.split()}
        for granted in (False, True):
            lead = rf"(?:{'|'.join(GRANTS.split())}) under (?:the )?(?:terms of (?:the )?)?" if granted else ""
            rule = Rule(full, 2 * granted + (version is not None), frozenset(keywords | ({b"under"} if granted else set())), re.compile(f"(?<= ){lead}{name}{tail}(?= )".encode()))
            out.setdefault(rarest(keywords), []).append(rule)
    return out


TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
KNOWN = [(f" {phrase} ".encode(), label) for phrase, label in PHRASES.items()]


def scan(text: str | None) -> tuple:
    """Words, places of the known phrases, first and last place, their labels, all labels, score."""
    words = (text or "").encode("utf-8").translate(TO_WORDS).split()
    index = rules()
    present = index.keys() & words
    if not present:
        return len(words), 0, None, None, "", "", 0.0
    joined = b" " + b" ".join(words) + b" "
    places, base = [], set()
    for phrase, label in KNOWN:
        at, before, place = joined.find(phrase), 0, 0
        while at >= 0:
            place += joined.count(b" ", before, at)
            places.append(place)
            base.add(label)
            before, at = at, joined.find(phrase, at + 1)
    all_words = set(words)
    found = sorted(
        ((-r.priority, m.start(), -m.end(), r.label) for key in present for r in index[key] if r.keywords <= all_words for m in r.pattern.finditer(joined)),
    )
    kept: list[tuple] = []
    outer: list[tuple[int, int]] = []  # kept detections that lie in no other: starts and ends both ascend
    for priority, start, negative_end, label in found:
        end, i = -negative_end, bisect.bisect_right(outer, start, key=lambda o: o[0])
        if i and outer[i - 1][1] >= end:
            continue
        kept.append((priority, label))
        j = i - 1 if i and outer[i - 1][0] == start else i
        last = bisect.bisect_right(outer, end, lo=i, key=lambda o: o[1])
        outer[j:last] = [(start, end)]
    score = max([CERTAINTY[-k[0]] for k in kept] + [CERTAINTY[2]] * bool(base), default=0.0)
    labels = base | {k[1] for k in kept}
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), score


def license_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License labels of every whole text, one row per input row.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the phrases
    that always count; ``labels`` adds what the rules found, and ``score`` is the
    certainty of the best detection. A null or empty text, or one without a notice,
    has no labels and a score of 0. Other columns are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [scan(t.as_py()) for t in batch.column(1)]
            columns = list(zip(*rows)) or [()] * 7
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
            )

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        find, f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )

"""Secrets in texts: known forms, and other strings that look random.

Known forms are assignments to names such as "token", access key ids and long hexadecimal strings. Any
other long run of letters and digits goes through a battery of randomness tests for the encoding that its
characters suggest, and is compared with a fixed model of ordinary text: the chance that ordinary text is
at least 2^b times likelier under the encoding than under the model is at most 2^-b, whatever its length.
Each run is judged by that chance alone, so the result for a text does not depend on other texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
NAMES = re.compile("passw|secret|token|api_?key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
RUN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
#: Alphabets of common encodings, narrowest first.
ENCODINGS = {
    "hex": "0123456789abcdef",
    "upper-case hex": "0123456789ABCDEF",
    "lower-case letters": "abcdefghijklmnopqrstuvwxyz",
    "upper-case letters": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "lower-case letters and digits": "abcdefghijklmnopqrstuvwxyz0123456789",
    "upper-case letters and digits": "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "letters": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
PLACES = {name: {c: i for i, c in enumerate(alphabet)} for name, alphabet in ENCODINGS.items()}
PLACES["base64"] |= {"-": 62, "_": 63}
#: Lowest result of the randomness tests; one random string in a thousand lies below.
LEAST_RANDOMNESS = 0.001
#: Ordinary long runs (paths, names, compound words) to be expected for each secret.
RUNS_PER_SECRET = 10_000
#: Bits that each letter a-z costs after a letter a-z, and in the last row at the start of a word, as
#: hexadecimal digits. Counted in the words of a multilingual vocabulary.
LETTER_BITS = (
    "95449758596343a5a343567858",
    "37872889469388389457389969",
    "3a6939a34a459a2995735aaa79",
    "39951969389677499557478969",
    "484356697a945386723486757a",
    "39983389299588388474499969",
    "48982753499574489356499969",
    "27882999399776389574599969",
    "5645465a99745236954395b8b7",
    "36662666566666366656366666",
    "47771767377674577645677767",
    "3884269a3a738937a955579a4a",
    "24982889399757339958599979",
    "4a43363949678559aa3266aa79",
    "7655866869644255b35435587a",
    "398729855a938934a354599a7a",
    "66666666666566666666166666",
    "396528693b665538a544569b59",
    "595928943a67784589324a7a69",
    "396928a32aa68948b3555a7959",
    "5555465a59934395a33399a889",
    "38881888288888488888888878",
    "28873883388784388557787878",
    "47474576477767627762667667",
    "56563777477444337635776777",
    "36662666466666466666565655",
    "44344455567545548434665b79",
)
#: Bits for going on with a lower-case letter, upper-case letter, digit or sign after each of them.
KIND_BITS = {"a": (0.2, 4.6, 4.3, 4.6), "A": (1.2, 1.2, 4.3, 4.3), "0": (3.6, 3.8, 0.6, 2.7), "-": (1.0, 2.3, 2.0, 4.3)}


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the known forms, in order."""
    found = []
    if NAMES.search(text.lower()):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _normal_tail(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(run: str) -> float:
    """Probability that a random string of the run's encoding looks less random; 0 for ordered or very short text."""
    places = next((p for p in PLACES.values() if all(c in p for c in run)), None)
    if places is None or len(run) < 8:
        return 0.0
    size, n = max(places.values()) + 1, len(run)
    values = [places[c] for c in run]
    # Chi-squared: the alphabet in equal parts, each expected five times or more.
    parts = max(2, min(16, n // 5))
    counts = [0] * parts
    for v in values:
        counts[v * parts // size] += 1
    shares = [(-(-(i + 1) * size // parts)) - (-(-i * size // parts)) for i in range(parts)]
    chi = sum((c - n * s / size) ** 2 / (n * s / size) for c, s in zip(counts, shares, strict=True))
    df = parts - 1
    spread = 2 / (9 * df)
    uniform = 0.5 * math.erfc(((chi / df) ** (1 / 3) - 1 + spread) / math.sqrt(2 * spread))
    # Runs above and below the middle of the alphabet.
    high = [2 * v >= size for v in values]
    ups = sum(high)
    if not 0 < ups < n:
        return 0.0
    changes = 1 + sum(a != b for a, b in zip(high, high[1:], strict=False))
    mean = 1 + 2 * ups * (n - ups) / n
    runs = _normal_tail((changes - mean) / math.sqrt(max(1e-9, (mean - 1) * (mean - 2) / (n - 1))))
    # Correlation of each character with the next.
    middle = sum(values) / n
    variance = sum((v - middle) ** 2 for v in values)
    serial = _normal_tail(sum((a - middle) * (b - middle) for a, b in zip(values, values[1:], strict=False)) / variance * math.sqrt(n))
    x = -sum(math.log(max(p, 1e-300)) for p in (uniform, runs, serial))
    return math.exp(-x) * (1 + x + x * x / 2)  # Fisher's combination of three tests


def text_bits(run: str) -> float:
    """Bits that a run costs as ordinary text: words, names, numbers and paths."""
    bits, kind, letter = 0.0, "-", 26
    for c in run:
        now = "a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "-"
        bits += KIND_BITS[kind]["aA0-".index(now)]
        if now in "aA":
            at = ord(c.lower()) - ord("a")
            bits += int(LETTER_BITS[26 if kind == "a" and now == "A" else letter][at], 16)
            letter = at
        else:
            bits, letter = bits + (math.log2(10) if now == "0" else 2), 26
        kind = now
    return bits


def chance_in_text(run: str) -> float:
    """Upper bound of the probability that ordinary text looks as much like the run's encoding."""
    places = next((p for p in PLACES.values() if all(c in p for c in run)), None)
    if places is None:
        return 1.0
    return 2.0 ** min(0.0, len(run) * math.log2(max(places.values()) + 1) - text_bits(run))


def random_strings(text: str, known: list[tuple[int, int, int]], false_share: float) -> list[tuple[int, int, int]]:
    """(start, kind, end) of random strings that touch no known form."""
    free = (m for m in RUN.finditer(text) if all(m.end() <= s or m.start() >= e for s, _, e in known))
    most = false_share / RUNS_PER_SECRET
    return [(m.start(), KINDS.index("random"), m.end()) for m in free if chance_in_text(m.group()) <= most and randomness(m.group()) >= LEAST_RANDOMNESS]


def find_secrets(docs: DataFrame, false_share: float = 0.05) -> DataFrame:
    """(doc_id, known, spans) for each row of docs, over its whole text.

    Spans are arrays of (start, kind, end) in code points, end exclusive, with kind a place in KINDS;
    ``known`` has those of the known forms, ``spans`` also the random strings. At most false_share
    ordinary runs are to be expected among RUNS_PER_SECRET. A null text is read as empty. Repeated rows are
    all returned, an empty table gives an empty result, and other columns are ignored.
    """
    span = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
    listed = lambda found: [{"start": s, "kind": k, "end": e} for s, k, e in found]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, spans = [], []
            for text in batch.column("text").to_pylist():
                found = known_secrets(text or "")
                known.append(listed(found))
                spans.append(listed(sorted(found + random_strings(text or "", found, false_share))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(known, span), pa.array(spans, span)], ["doc_id", "known", "spans"])

    kind = "array<struct<start int, kind int, end int>>"
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id long, known {kind}, spans {kind}")

"""Secret scan: credential patterns, plus strings that pass a battery of randomness tests.

Patterns find secrets that announce themselves.  Keys pasted without a label
only stand out by being random, so every long run of key characters is tested
for how evenly it uses the alphabet of its encoding (chi-squared), for the runs
its characters form above and below the middle of the alphabet, and for serial
correlation.  A run that looks random by all three is still an error if it is an
ordinary name that looks so by chance.  How likely that is depends on how well it
passed and falls with its length, and the Benjamini-Hochberg rule over a text's
candidates keeps the expected share of such errors below a level.
"""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np
from pyspark.sql import DataFrame

from tillroll.llm.common import per_row

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}")
KINDS = ("assign", "access", "hex", "random")

#: Alphabets of the encodings that keys are printed in, the narrowest first.
ENCODINGS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base62": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "+-/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz",
}
_SETS = {name: frozenset(letters) for name, letters in ENCODINGS.items()}


def _tail(z: float) -> float:
    """Two-sided tail of the normal distribution."""
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(run: str) -> float:
    """Smallest p-value of the three tests that the run is uniform noise in its encoding."""
    name = next((n for n, letters in _SETS.items() if letters.issuperset(run)), "base64")
    letters = ENCODINGS[name]
    x = np.array([letters.index(c) for c in run])
    n, k = len(x), len(letters)
    # Eight equal bins keep the expected count of a bin high enough for short runs.
    bins = min(8, k)
    seen = np.bincount(x * bins // k, minlength=bins)
    share = np.bincount(np.arange(k) * bins // k, minlength=bins) / k
    chi = float(((seen - n * share) ** 2 / (n * share)).sum())
    repeats = n * (n - 1) / 2 / k  # expected pairs of equal characters
    pairs = float((c := np.bincount(x, minlength=k)) @ (c - 1)) / 2
    # Wilson and Hilferty's normal form of the chi-squared tail, one-sided.
    z_chi = ((chi / (bins - 1)) ** (1 / 3) - 1 + 2 / (9 * (bins - 1))) / math.sqrt(2 / (9 * (bins - 1)))
    p_uniform = min(0.5 * math.erfc(z_chi / math.sqrt(2)), 0.5 * math.erfc((pairs - repeats) / math.sqrt(2 * repeats)))
    high = x >= k / 2
    a, b = int(high.sum()), int(n - high.sum())
    if not a or not b:
        return 0.0
    mean = 1 + 2 * a * b / n
    var = max((mean - 1) * (mean - 2) / (n - 1), 1e-9)
    p_runs = _tail((1 + int((high[1:] != high[:-1]).sum()) - mean) / math.sqrt(var))
    y = x - x.mean()
    p_serial = _tail(float(y[1:] @ y[:-1]) / max(float(y @ y), 1e-9) * math.sqrt(n))
    return min(p_uniform, p_runs, p_serial)


def chance(run_length: int, passed: float, exponent: float) -> float:
    """How likely an ordinary name of that length passes the tests that well.

    Fitted to 7,867 identifiers and paths with digits, of 20 characters and
    more, in the source files of a Python installation: at 22 characters 10% of
    them pass at 0.01 and 1.3% at 0.1, at 30 characters 3% and 0.1%.
    """
    return min(1.0, math.exp(-exponent * run_length) / (3 * passed))


def random_runs(text: str, level: float, error_rate: float, exponent: float) -> list[tuple[int, int]]:
    """Spans of runs that look random, with a bounded expected share of false finds."""
    found = []
    for m in CANDIDATE.finditer(text):
        run = m[0]
        digits = sum(map(str.isdigit, run))
        # Noise in any of the encodings holds both digits and letters; words, rules and paths don't.
        if not digits or digits == len(run) or len(set(run)) < 8 or (passed := randomness(run)) < level:
            continue
        found.append((chance(len(run), passed, exponent), m.start(), m.end()))
    found.sort()
    last = max((i for i, (p, *_) in enumerate(found, 1) if p <= error_rate * i / len(found)), default=0)
    return sorted((s, e) for _, s, e in found[:last])


def secret_spans(text: str | None, *, level: float = 0.001, error_rate: float = 0.05, exponent: float = 0.25) -> list[tuple[int, int, str]]:
    """All spans (start, end, kind) in code points, by start and kind; none for a missing text."""
    text = text or ""
    spans = []
    if ":" in text or "=" in text:
        spans += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    spans += [(s, e, "random") for s, e in random_runs(text, level, error_rate, exponent) if not any(a < e and s < b for a, b, _ in spans)]
    return sorted(spans, key=lambda x: (x[0], KINDS.index(x[2])))


def _listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text", **limits: float) -> DataFrame:
    """Secrets of every text: how many of each kind, a digest of the pattern finds, and all spans.

    ``limits`` are those of ``secret_spans``: the level of the randomness
    tests, the accepted share of false finds, and how fast (per character, as
    an exponent) ordinary text stops looking random.  Missing and empty texts
    give zero counts; repeated rows are reported as often as they occur.
    """

    def make():
        def row(value: str | None) -> tuple:
            spans = secret_spans(value, **limits)
            base = [s for s in spans if s[2] != "random"]
            counts = [sum(s[2] == kind for s in base) for kind in KINDS[:3]]
            return *counts, hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(spans)

        return row

    return per_row(docs, [key, text], "n_assign long, n_access long, n_hex long, base_sha256 string, spans string", make)


def redact(docs: DataFrame, text: str = "text", mark: str = "[secret]", **limits: float) -> DataFrame:
    """The same rows and columns with every secret in the text replaced by a mark.

    Missing and empty texts stay as they are; repeated rows are treated alike.
    """
    from pyspark.sql import functions as F

    @F.pandas_udf("string")
    def clean(values):
        def one(value):
            if value is None:
                return None
            out, at = [], 0
            for start, end, _ in secret_spans(value, **limits):
                if start >= at:
                    out += [value[at:start], mark]
                at = max(at, end)
            return "".join([*out, value[at:]])

        return values.map(one, na_action="ignore")

    return docs.withColumn(text, clean(docs[text]))

"""Quality rules from how well public vocabularies fit a text.

Ordinary prose of a language costs a steady number of tokens.  Text that the
vocabulary knows badly (symbol soup, broken encodings) needs more tokens per
character and falls back to bytes that are only part of one; text that repeats itself has little
token entropy.  All three are measured on whole texts, and a text is rejected
when one of them lies outside the band of its own language, which is taken from
all texts of that language.  Entropy rises with length, so it is compared only
among texts of similar length.  Counts of words, symbols and repetitions come
along, with two plain limits on them.
"""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import SPACES, per_row, shingle_hashes, stored
from tillroll.llm.tokens import byte_level, ranks

SYMBOLS = "#*$%&|<>"
_BLANK = SPACES.decode()
_COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_FIT = "chars_per_token double, byte_share double, token_entropy double"

#: Least half-width of each measure's band: as a share of the median, and as it is.
FLOORS = {"chars_per_token": (0.15, 0.0), "byte_share": (0.0, 0.25)}
#: The same for entropy, which has no upper limit.
ENTROPY_FLOOR = 0.05
#: Up to so many bands (languages times length classes) are sent to all tasks, so that a common language fills no single one.
SENT_BANDS = 20_000


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in repeated runs of eight."""
    words = text.encode("utf-8", "surrogatepass").split()
    _, run, seen = np.unique(shingle_hashes(words, 8), return_inverse=True, return_counts=True)
    # How many repeated runs begin (+1) and end (-1) at each word.
    edges = np.zeros(len(words) + 8, np.int64)
    at = np.flatnonzero(seen[run] > 1)
    edges[at] += 1
    edges[at + 8] -= 1
    lines = [x for x in text.split("\n") if x.strip(_BLANK)]
    return (
        len(words),
        len(text) - sum(map(text.count, _BLANK)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        int((edges.cumsum() > 0).sum()),
    )


def vocabulary_fit(text: str, ids: list[int], partial: np.ndarray) -> tuple[float | None, float | None, float | None]:
    """Characters per token, share of tokens that are single bytes of a longer character (``partial``), and entropy of the tokens in bits."""
    if not ids:
        return None, None, None
    tokens = np.array(ids)
    share = np.unique(tokens, return_counts=True)[1] / len(tokens)
    return len(text) / len(tokens), float(np.isin(tokens, partial).mean()), float(-(share * np.log2(share)).sum())


def judge(docs: DataFrame, tokenizer: str, *, width: float = 8.0, entropy_width: float = 2.0, key: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """Whether each text is kept, with everything the verdict rests on.

    ``base_failed`` is true below 20 words or when over 30% of the words are in
    repeated runs.  Other texts are kept if characters per token and the share
    of partial characters lie within ``width`` interquartile ranges of their
    language's median, or within the least widths in ``FLOORS``, and if entropy
    is at most ``entropy_width`` such ranges (or ``ENTROPY_FLOOR``) below the
    median of the language's texts whose token counts are in the same half of a
    doubling.  Texts without a language form a group of their own, and a
    missing or empty text fails.  Repeated rows are judged as often as they
    occur.
    """
    path = os.path.join(tokenizer, "byte_bpe_multi_50k.tiktoken") if os.path.isdir(tokenizer) else tokenizer

    def make():
        encode = byte_level(path)
        partial = np.array([i for token, i in ranks(path)[0].items() if len(token) == 1 and token[0] >= 0x80])

        def row(lang: str | None, value: str | None) -> tuple:
            value = value or ""
            ids = encode(value)
            return lang or "", int(2 * math.log2(max(len(ids), 1))), *text_counts(value), *vocabulary_fit(value, ids, partial)

        return row

    measured = stored(per_row(docs, [key, language, text], f"language string, length_class int, {_COUNTS}, {_FIT}", make), "quality")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    good = measured.filter(~failed)
    bands = good.groupBy("language").agg(*(_quartiles(m) for m in FLOORS))
    entropies = good.groupBy("language", "length_class").agg(_quartiles("token_entropy"))
    limits = stored(entropies.join(bands, "language"), "quality-bands")
    if limits.count() <= SENT_BANDS:
        limits = F.broadcast(limits)
    inside = _lowest(F.col("token_entropy_quartiles"), entropy_width, ENTROPY_FLOOR) <= F.col("token_entropy")
    for m, floor in FLOORS.items():
        inside &= _in_band(F.col(m), F.col(f"{m}_quartiles"), width, *floor)
    return (
        measured.join(limits, ["language", "length_class"], "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
        .select(key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *FLOORS, "token_entropy")
    )


def _quartiles(measure: str) -> Column:
    return F.percentile_approx(measure, [0.25, 0.5, 0.75], 10_000).alias(f"{measure}_quartiles")


def _lowest(quartiles: Column, width: float, share: float) -> Column:
    return quartiles[1] - F.greatest(width * (quartiles[2] - quartiles[0]), share * quartiles[1])


def _in_band(value: Column, quartiles: Column, width: float, share: float, least: float) -> Column:
    median = quartiles[1]
    return F.abs(value - median) <= F.greatest(width * (quartiles[2] - quartiles[0]), share * median, F.lit(least))

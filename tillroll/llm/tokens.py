"""Public byte-level tokenizers, loaded from vocabulary files that the caller names."""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Callable

import tiktoken

#: How byte-level vocabularies of this family split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longer runs of white space overflow the stack of the splitter, so they are cut out before.
LONG_BLANK = 100_000


def _printable_bytes() -> dict[str, int]:
    """Byte-level vocabularies in JSON print bytes as letters: visible ones as themselves, others from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def ranks(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token bytes and their ids from a ``.json`` or ``.tiktoken`` file, and the special tokens that a ``.json`` file names."""
    if path.endswith(".json"):
        with open(path, encoding="utf-8") as f:
            data = json.load(f)
        special = {t["content"]: t["id"] for t in data["added_tokens"]}
        letters = _printable_bytes()
        return {bytes(letters[c] for c in token): i for token, i in data["model"]["vocab"].items() if token not in special}, special
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}, {}


def byte_level(path: str) -> Callable[[str], list[int]]:
    """A function from text to token ids; the name of a special token in a text gives that token."""
    tokens, special = ranks(path)
    encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens=special)

    # White space as the splitter knows it.
    blank = re.compile(rf"[^\S\x1c-\x1f]{{{LONG_BLANK},}}")

    def encode_part(text: str) -> list[int]:
        if any(name in text for name in special):
            return encoding.encode(text, allowed_special="all")
        return encoding.encode_ordinary(text)

    def encode(text: str) -> list[int]:
        if len(text) < LONG_BLANK:
            return encode_part(text)
        ids, at = [], 0
        for run in blank.finditer(text):
            # The last character of a run belongs to what follows it, if anything does.
            end = run.end() - (run.end() < len(text))
            ids += encode_part(text[at : run.start()])
            ids += encoding._encode_single_piece(text[run.start() : end])
            at = end
        return ids + encode_part(text[at:])

    return encode

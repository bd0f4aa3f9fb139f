"""Find secrets in texts: known forms, and strings that a tokenizer's vocabulary covers badly.

Ordinary words and code take few tokens for their length. Random keys fall apart into tokens
of one or two characters, so a low number of characters per token gives them away, once
digests and identifiers, which look just as random, are set aside.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame

from shopfunnel.llm.batches import with_text_columns

#: The split pattern of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
#: A vocabulary file is sent to every worker, so it must stay small.
MAX_VOCABULARY_BYTES = 16 << 20

#: Known forms in their order: pattern, group that must be long enough, least length.
FORMS = {
    "assign": (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
#: Texts without these cannot hold an assignment.
NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
KINDS = [*FORMS, "random"]

#: Strings that may be keys: long, with a letter.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}")
#: Digests of the usual lengths (MD5, SHA-1, SHA-224, SHA-256, SHA-384, SHA-512).
DIGEST = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})", re.IGNORECASE)
UUID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")
#: Strings whose parts are each letters or a number (snake_case, paths, versions).
PARTS = re.compile(r"[-_/+=]*(?:[A-Za-z]+|[0-9]+)(?:[-_/+=]+(?:[A-Za-z]+|[0-9]+))*[-_/+=]*")
LETTERS = re.compile(r"[A-Za-z]+")

FOUND = "secrets array<struct<kind:string,start:long,end:long>>"


def read_vocabulary(folder: str | None = None) -> bytes:
    """The rank file in ``folder``, which defaults to the setting ``TOKENIZER_DIR``."""
    path = Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    return path.read_bytes()


@lru_cache(maxsize=2)
def encoding(ranks: bytes):
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's place, end) of each known form; matches that are too short are dropped."""
    found = []
    lowered = text.lower()
    for place, (kind, (pattern, group, least)) in enumerate(FORMS.items()):
        if kind == "assign" and not any(name in lowered for name in NAMES):
            continue
        found += [(m.start(), place, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return found


def is_identifier(word: str, ranks: bytes, ratio: float) -> bool:
    """Whether ``word`` is a UUID or a name made of words and numbers.

    Marks between the parts take a token each, so the parts are judged without them: each is
    one token, or together they have at least ``ratio`` characters per token.
    """
    if UUID.fullmatch(word):
        return True
    if not PARTS.fullmatch(word):
        return False
    parts = LETTERS.findall(word)
    tokens = sum(len(encoding(ranks).encode_ordinary(part)) for part in parts)
    return tokens == len(parts) or sum(map(len, parts)) >= ratio * tokens


def random_strings(text: str, ranks: bytes, ratio: float) -> list[tuple[int, int, int]]:
    """(start, kind's place, end) of strings with fewer than ``ratio`` characters per token."""
    found = []
    for m in CANDIDATE.finditer(text):
        word = m.group()
        if len(word) < ratio * len(encoding(ranks).encode_ordinary(word)) and not DIGEST.fullmatch(word) and not is_identifier(word, ranks, ratio):
            found.append((m.start(), len(FORMS), m.end()))
    return found


def find_secrets(
    docs: DataFrame, tokenizer_dir: str | None = None, ratio: float = 2.2, keep: list[str] | None = None, redact: str | None = None
) -> DataFrame:
    """``docs`` with the secrets that each whole text holds.

    Adds ``secrets``: kind (``assign``, ``access``, ``hex`` or ``random``), start and end in
    code points, by start and then kind. Spans of different kinds may overlap. A null or empty
    text has none. With ``redact``, each secret in ``text`` is replaced by that string. An
    input column named ``secrets`` is replaced.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_dir))
    added = FOUND if redact is None else f"{FOUND}, text string"

    def compute(texts: list[bytes]) -> list[list]:
        spans, clean = [], []
        for raw in texts:
            text = raw.decode("utf-8", "replace")
            found = sorted(known_forms(text) + random_strings(text, ranks.value, ratio))
            spans.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in found])
            if redact is not None:
                clean.append(without(text, found, redact))
        return [spans] if redact is None else [spans, clean]

    return with_text_columns(docs, compute, added, keep)


def without(text: str, found: list[tuple[int, int, int]], mark: str) -> str:
    """``text`` with each run of overlapping spans replaced by ``mark``."""
    parts, done = [], 0
    for start, _, end in found:
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]])

"""Synthetic text helpers for the corpus operator tests."""

import random
import re
import string

DOCS_SCHEMA = "doc_id bigint, text string"

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_words(seed: int, length: int, vocabulary: int = 5_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def extract_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))

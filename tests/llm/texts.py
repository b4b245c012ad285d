"""Synthetic test texts, including deliberate edge cases."""

import random

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c",
    "a",
    "A",
    "É",
    "é",
    "é",
    "İstanbul ΟΔΟΣ",
    "\x00a\x00",
    "12 345",
    "it's 'tis !!!'s",
    "a  b　 c \nd\x85 e",
    "日本語のテキスト。🍵🍵 \U0010ffff",
    "<|endoftext|>",
    "x<|endoftext|>, <|ENDOFTEXT|>.<|startoftext|> y",
    "a ≮ ́b, ,c.\n\n\nd  e",
]


def words(rng: random.Random, num_words: int, alphabet: str = "etaoinshr") -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    ]


def make_random_text(
    rng: random.Random, num_words: int, alphabet: str = "etaoinshr"
) -> str:
    return " ".join(words(rng, num_words, alphabet))

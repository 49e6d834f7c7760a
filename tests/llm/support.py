"""Synthetic test texts and reference implementations of the operators."""

import random
import re

import numpy as np

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    "",
    " ",
    "a",
    "\n\n \t",
    "It's THEY'RE we'll 'tis ''s I'd'm ' s",
    "  two  spaces   and a tail  ",
    "line\r\nbreaks\n\n\nand other blanks　\x1c\x85x",
    "<|endoftext|>",
    "before <|endoftext|>'s after<|endoftext|><|endoftext|>  <|startoftext|> <|endof",
    "naïve café ΟΔΟΣ İstanbul ǅ é ́x 你好，世界 🙂👩‍👩‍👧 ١٢٣ ²½",
    "nul\x00inside 1234567890 3.14",
    "a" * 301 + " " + "ab" * 200 + "!" * 99 + " " * 70 + "thethe" * 40,
]


def generate_words(seed, count, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(count)]


def generate_text(seed, count, alphabet="abcdefghijklmnopqrstuvwxyz"):
    return " ".join(generate_words(seed, count, alphabet))


def apply_random_edits(text, seed, num_edits):
    """Return the text with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split()
    for word in generate_words(f"edit {seed}", num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([[word], [], [words[pos], word]])
    return " ".join(words)


def split_words(text):
    lowercased = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def lcs_length(a, b):
    """Return the length of the longest common subsequence."""
    row, b = np.zeros(len(b) + 1, int), np.array(b)
    for symbol in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == symbol)))
    return int(row[-1])


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal and output columns."""
    names = "id row word bits version score kept spans found words n_words digest place _salt"
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in names.split()))

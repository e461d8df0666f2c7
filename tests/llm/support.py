"""Small synthetic test corpora and pure-Python reference implementations of the operators."""

import random
import re
from fractions import Fraction
from itertools import combinations

from coppice.sources.tables import create_small_table

DOCUMENT_SCHEMA = "doc_id long, text string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

SYLLABLES = (
    "an",
    "bé",
    "cor",
    "di",
    "el",
    "fu",
    "ga",
    "hö",
    "is",
    "ju",
    "ka",
    "lo",
    "mi",
    "ñe",
    "or",
    "pa",
)


def random_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_corpus():
    """Build a corpus of edge cases.

    Covers duplicates, shared passages, periodic and very long texts, unusual whitespace, and null and duplicate ids.
    """
    passage = random_text("passage", 60)
    base_text = random_text("story", 200)
    rows = [
        (5, base_text),
        (5, base_text),
        (-3, f"{random_text(1, 30)} {passage}"),
        (7, base_text),
        (8, base_text.upper()),
        (9, apply_random_edits(base_text, 1, 2)),
        (10, base_text.replace(" ", " \t\r\n\x0b\x0c")),
        (11, None),
        (12, ""),
        (13, " \n "),
        (14, "one"),
        (15, "One"),
        (16, "one two"),
        (17, "ONE  two"),
        (18, "a" * 3_000),
        (19, "a" * 2_000),
        (20, "la " * 500),
        (21, "la " * 20 + "\0\0     日本語 🙂" * 30),
        (22, "\0" * 80),
        (23, "\0" * 60 + "x"),
        (24, random_text(2, 40)),
        (24, f"{random_text(3, 40)} {random_text(2, 20)}"),
        (25, random_text("long", 30_000) + " " + passage),
        (26, f"{passage} {random_text(4, 5)} {passage}"),
        (None, base_text),
        (None, random_text("nameless", 50)),
        (None, None),
        (27, random_text("nameless", 50)),
        (2**62, random_text("long", 30_000)[-4_000:]),
    ]
    return rows + [
        (100 + n, f"{random_text(n + 50, n % 17)} {passage} {random_text(-n, n % 7)}")
        for n in range(60)
    ]


def make_mixed_script_texts():
    """Generate random texts from characters that tokenizers often handle differently."""
    parts = [*" \n\t\r\x01\x1c\x85\xa0\u2003\u2028\u3000\u0301'.,!7aZéà÷ΣİßЖ日🙂  "]
    parts += ["'s", "'LL", "the", "<|endoftext|>"]
    rng = random.Random(0)
    return ["".join(rng.choices(parts, k=rng.randint(1, 80))) for _ in range(400)]


def make_df(spark, rows, schema=DOCUMENT_SCHEMA, partitions=3):
    return create_small_table(spark, rows, schema).repartition(partitions)


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def words_of(text):
    return WORD_PATTERN.findall(text or "")


def duplicate_window_mask(sequences, window_size):
    """For each (id, sequence), yield a mask of the elements in windows that also occur under a smaller id."""
    min_id_by_window = {}
    for doc_id, sequence in sorted(
        (row for row in sequences if row[0] is not None), key=lambda row: row[0]
    ):
        for start in range(len(sequence) - window_size + 1):
            min_id_by_window.setdefault(sequence[start : start + window_size], doc_id)
    for doc_id, sequence in sequences:
        mask = [False] * len(sequence)
        for start in range(len(sequence) - window_size + 1):
            if (
                doc_id is not None
                and min_id_by_window[sequence[start : start + window_size]] < doc_id
            ):
                mask[start : start + window_size] = [True] * window_size
        yield mask


def mask_to_spans(mask):
    return [match.span() for match in re.finditer(b"\x01+", bytes(mask))]


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def jaccard_components(rows, shingle_size, threshold):
    """Return (id, shingle count, component id) for each row using brute-force pairwise Jaccard similarity."""

    def get_shingles(text):
        words = tuple(
            words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        )
        return {
            words[start : start + shingle_size]
            for start in range(max(len(words) - shingle_size + 1, 1))
        } - {()}

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    sets_with_ids = [
        (doc_id, shingles) for doc_id, shingles in shingle_sets if doc_id is not None
    ]
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(sets_with_ids, 2)
        if (overlap := len(left & right))
        and overlap * denominator >= numerator * (len(left) + len(right) - overlap)
    ]
    component_ids = reference_components([doc_id for doc_id, _ in sets_with_ids], edges)
    return [
        (doc_id, len(shingles), component_ids.get(doc_id))
        for doc_id, shingles in shingle_sets
    ]

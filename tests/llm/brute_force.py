"""Brute-force reference implementations for small inputs. Rows are (doc_id, text)."""

import base64
import hashlib
import os
import re
import zlib
from collections import defaultdict
from functools import cache
from itertools import combinations

import numpy as np
import tiktoken
from tokenizers import Tokenizer

_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def equal_groups(rows) -> list[tuple]:
    """Group exact duplicates and return (doc_id, keep_id, group_size, kept) for each row."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lower(text)].append(doc_id)
    result = []
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        result += [
            (doc_id, ids[0], len(ids), index == 0) for index, doc_id in enumerate(ids)
        ]
    return result


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    tokens = words(lower(text))
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return {tuple(tokens[start : start + width]) for start in starts}


def similar_groups(rows, width: int = 5, percent: int = 80) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id) per row, using all-pairs Jaccard similarity."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    groups = [{row} for row in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        union = len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        if overlap and 100 * overlap >= percent * union and groups[i] is not groups[j]:
            merged = groups[i] | groups[j]
            for row in merged:
                groups[row] = merged
    return [
        (
            doc_id,
            len(shingle_set),
            min({rows[row][0] for row in group} - {None}, default=None),
        )
        for (doc_id, _), shingle_set, group in zip(rows, shingle_sets, groups)
    ]


def without_repeats(rows, window: int = 50) -> list[tuple]:
    """Deduplicate passages by sliding window; return (doc_id, n_words, n_removed, text) rows."""
    rank = {doc_id: float("inf") if doc_id is None else doc_id for doc_id, _ in rows}
    first_seen_rank, result = {}, []
    for doc_id, text in sorted(rows, key=lambda row: rank[row[0]]):
        tokens, removed = words(text), set()
        for start in range(len(tokens) - window + 1):
            passage = " ".join(tokens[start : start + window])
            if first_seen_rank.setdefault(passage, rank[doc_id]) < rank[doc_id]:
                removed.update(range(start, start + window))
        remaining_words = [
            word for index, word in enumerate(tokens) if index not in removed
        ]
        result.append((doc_id, len(tokens), len(removed), " ".join(remaining_words)))
    return result


@cache
def tiktoken_encoding(name: str = "byte_bpe_multi_50k.tiktoken") -> tiktoken.Encoding:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)
        }
    return tiktoken.Encoding(
        name, pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def pieces(rows, name: str = "word_bpe_49k.json", capacity: int = 2048) -> list[tuple]:
    """Tokenize and chunk texts; return (doc_id, piece, start, length, ids_crc32) per chunk."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    result = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = np.array(ids[start : start + capacity], "<u4")
            result.append(
                (doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk.tobytes()))
            )
    return result


def _digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _is_card(match: re.Match) -> bool:
    digits = _digits(match)[::-1]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


_PII_PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    ("ip", r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m[0].split("."))) <= 255),
    ("card", r"[0-9]([\x20-]?[0-9])+", _is_card),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(_digits(m)) <= 15),
]
_SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[2]) >= 8,
    ),
    ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 32),
]


def _spans(text: str | None, patterns) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in patterns
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]


def personal_spans(text: str | None) -> list[tuple]:
    return _spans(text, _PII_PATTERNS)


def secret_spans(text: str | None) -> list[tuple]:
    return sorted(_spans(text, _SECRET_PATTERNS), key=lambda span: span[1])


def span_summary(spans: list[tuple], kinds: list[str]) -> tuple:
    """Return the span count for each kind, followed by a SHA-256 digest of all spans."""
    counts = [sum(span[0] == kind for span in spans) for kind in kinds]
    return *counts, sha256(
        ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    )

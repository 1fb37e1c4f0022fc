"""Secret detection using regex patterns and the characters-per-token ratio.

A byte-pair vocabulary averages three or more characters per token on natural language, but fewer than two on random
strings. Long contiguous strings with such a low ratio are reported, unless they are known digests or identifiers.
"""

import base64
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, concat_ws, transform

from wattshed.llm.batches import Kernel, append_kernel_columns
from wattshed.llm.columns import sanitise_text
from wattshed.llm.vocabularies import broadcast_vocabulary, default_vocabulary_path

VOCABULARY = "byte_bpe_50k.tiktoken"
KINDS = ("assign", "access", "hex", "random")

# The pre-tokenization pattern that the BPE rank files expect.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maps each kind to a regex whose capture group is the secret, and the secret's minimum length.
_SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

_HEX_DIGEST = "|".join(
    f"[0-9a-f]{{{bits // 4}}}" for bits in (128, 160, 224, 256, 384, 512)
)
_IDENTIFIER_PART = r"(?>[A-Z]?[a-z]{1,30}(?:[A-Z][a-z]{2,30})*|[A-Z]{1,30})?[0-9]*+"
_ALLOWLIST_PATTERN = re.compile(
    rf"""
    (?i:(?:0x)?(?:{_HEX_DIGEST}))                   # MD5 or SHA digest
    | (?i:md5|sha(?:1|224|256|384|512))-.*          # integrity attribute
    | Qm[1-9A-HJ-NP-Za-km-z]{{44}}                  # content identifier
    | [0-7][0-9A-HJKMNP-TV-Z]{{25}}                 # ULID
    | {_IDENTIFIER_PART}(?:[-_/+]{_IDENTIFIER_PART})*+          # word, number, name in code, path
    """,
    re.VERBOSE,
)
_UUID = re.compile(r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")
_DIGEST_LABEL = re.compile(
    r"(?i)(?:md5|sha-?[0-9]+|checksum|digest|etag|commit|;base64)\W{1,4}\Z"
)
_LABEL_LOOKBEHIND_CHARS = 16

# BPE merging is superlinear in word length, so very long strings are tokenized in chunks.
_CHUNK_CHARS = 512

# Excludes placeholders such as 'QzQzQz', which also tokenize poorly but have few distinct characters.
_MIN_DISTINCT_CHARS = 8

Span = tuple[int, int]


def _load_encoding(ranks_bytes: bytes) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks_bytes.splitlines())
    }
    return tiktoken.Encoding(
        "secret-scan", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) for every match, prefiltering the texts with Arrow's regex engine."""
    compiled = re.compile(pattern, re.ASCII)
    for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)).tolist():
        for match in compiled.finditer(texts[row].as_py()):
            yield row, match


def _is_allowlisted(match: re.Match) -> bool:
    label_match = _DIGEST_LABEL.search(
        match.string, max(0, match.start() - _LABEL_LOOKBEHIND_CHARS), match.start()
    )
    return bool(
        label_match or _ALLOWLIST_PATTERN.fullmatch(_UUID.sub("", match[0].rstrip("=")))
    )


def _scan_texts(
    texts: pa.Array, min_length: int, is_random: Callable[[str], bool], with_names: bool
) -> list[list[dict]]:
    # For each row, map each secret's span to its (kind, reported start offset) pairs.
    findings: list[dict[Span, list[tuple[str, int]]]] = [{} for _ in range(len(texts))]
    for kind, (pattern, min_secret_length) in _SECRET_PATTERNS.items():
        for row, match in _iter_matches(texts, pattern):
            if len(match[1]) >= min_secret_length:
                findings[row].setdefault(match.span(1), []).append(
                    (kind, match.start(0 if with_names else 1))
                )
    for row, match in _iter_matches(
        texts, rf"[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}"
    ):
        if (
            match.span() not in findings[row]
            and not _is_allowlisted(match)
            and is_random(match[0])
        ):
            findings[row][match.span()] = [("random", match.start())]

    def to_sorted_records(spans: dict[Span, list[tuple[str, int]]]) -> list[dict]:
        records = [
            {"kind": kind, "start": start, "end": end}
            for (_, end), kinds in spans.items()
            for kind, start in kinds
        ]
        return sorted(
            records, key=lambda span: (span["start"], KINDS.index(span["kind"]))
        )

    return list(map(to_sorted_records, findings))


def find_secrets(
    docs_df: DataFrame,
    text_col: str = "text",
    *,
    vocabulary: str | None = None,
    min_length: int = 20,
    max_chars_per_token: float = 1.9,
    with_names: bool = False,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a ``secrets`` array of (``kind``, ``start``, ``end``) spans, sorted by start and then kind.

    Offsets are in code points and ``end`` is exclusive. The kinds are 'assign' (a value assigned to a password,
    secret, token or API key), 'access' (an access key ID), 'hex' (24 or more lowercase hex digits) and 'random' (any
    other string of at least ``min_length`` characters with a low characters-per-token ratio under the tiktoken rank
    file ``vocabulary``). Spans of different kinds may overlap. ``with_names`` extends an 'assign' span to the whole
    assignment, from the name to the end of the value.

    Null and empty texts have no secrets, and texts are never truncated. All rows are returned, including duplicates,
    with their ``keep`` columns (all by default). An existing ``secrets`` column is overwritten. No shuffle is needed.
    """
    ranks_broadcast = broadcast_vocabulary(
        docs_df.sparkSession, vocabulary or default_vocabulary_path(VOCABULARY)
    )

    def create_kernel() -> Kernel:
        encoding = _load_encoding(ranks_broadcast.value)

        def is_random(candidate: str) -> bool:
            if len(set(candidate)) < _MIN_DISTINCT_CHARS:
                return False
            chunks = (
                candidate[start : start + _CHUNK_CHARS]
                for start in range(0, len(candidate), _CHUNK_CHARS)
            )
            return len(candidate) <= max_chars_per_token * sum(
                len(encoding.encode_ordinary(chunk)) for chunk in chunks
            )

        return lambda texts: [_scan_texts(texts, min_length, is_random, with_names)]

    return append_kernel_columns(
        docs_df,
        [sanitise_text(text_col)],
        "secrets array<struct<kind string, start long, end long>>",
        create_kernel,
        keep,
    )


def format_spans(secrets: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(
            secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )

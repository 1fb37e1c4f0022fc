"""Line-level quality filtering: remove lines that fail a rule and reject documents that lose too much text.

All logic uses row-level Spark expressions, so there is no shuffle and no Python runs on the executors. A word is a
run of characters other than space and U+0009 to U+000D, matching Spark's definition of ``\\S``.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from wattshed.llm.columns import (
    column,
    evaluate_once,
    get_passthrough_columns,
    sanitise_text,
)

WINDOW_WORDS = 5

# Boilerplate phrases from notices and footers, and navigation link labels that appear alone on a line.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "cookie settings",
    "use cookies",
    "uses cookies",
    "use of cookies",
    "privacy policy",
    "terms of use",
    "terms of service",
    "enable javascript",
    "lorem ipsum",
    "subscribe to our newsletter",
    "follow us on",
    "share this",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
)
NAVIGATION_LABELS = (
    "home",
    "menu",
    "log in",
    "sign in",
    "sign up",
    "next page",
    "previous page",
    "read more",
    "click here",
    "back to top",
    "skip to content",
)

_SYMBOL = r"[#*$%&|<>]"
_NOISE = r"[#*$%&<>!?=~^]{2,}"
_SEPARATOR = r"[|»›·•]|\s>\s"
_SENTENCE_END = r"""(?:[.!?…:][\p{Pe}\p{Pf}\p{Pi}"']*+(?!\S)|[。！？؟।])"""
_POSITION_BITS = 31

_OUTPUT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "n_navigation_lines",
    "n_boilerplate_lines",
    "n_punctuation_lines",
    "lost_share",
    "clean_text",
)


@dataclass(frozen=True)
class QualityRules:
    """Document-level and line-level quality thresholds."""

    min_words: int = 10
    max_repeated_percent: int = 20
    max_lost_share: float = 0.3
    max_words_per_menu_item: int = 3
    max_noise_per_word: float = 0.3
    max_notice_chars: int = 200
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    return "(?iu:{})".format("|".join(rf"\Q{phrase}\E" for phrase in phrases) or "(?!)")


def first_failed_line_rule(
    line: Column, rules: QualityRules = QualityRules()
) -> Column:
    """Return the name of the first rule a line fails, or null if it passes. Blank lines always pass.

    'navigation': short items between separators, or a standalone link label. 'boilerplate': a short line containing a
    boilerplate phrase. 'punctuation': too many symbol runs per word, or no sentence terminator in the second half.
    """
    word_count = regexp_count(line, lit(r"\S+"))
    separator_count, noise_count = (
        regexp_count(line, lit(pattern)) for pattern in (_SEPARATOR, _NOISE)
    )
    is_menu = line.rlike(_SEPARATOR) & (
        word_count - separator_count
        <= (separator_count + 1) * rules.max_words_per_menu_item
    )
    is_label = line.rlike(
        rf"\A\W*+{_build_phrase_pattern(rules.navigation_labels)}\W*+\z"
    )
    is_boilerplate = (length(line) <= rules.max_notice_chars) & line.rlike(
        rf"\b{_build_phrase_pattern(rules.boilerplate_phrases)}\b"
    )
    is_noisy = line.rlike(_NOISE) & (
        noise_count > word_count * rules.max_noise_per_word
    )
    second_half = substr(line, (length(rtrim(line)) / 2).cast("int"))
    has_sentence_end = line.endswith(".") | second_half.rlike(_SENTENCE_END)
    return (
        when(~line.rlike(r"\S"), None)
        .when(is_menu | is_label, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(is_noisy | ~has_sentence_end, "punctuation")
    )


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items whose key occurs more than once. Sorting the items must make equal keys adjacent."""

    def select_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return (key(item) == key(get(sorted_items, index - 1))) | (
                key(item) == key(get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return evaluate_once(sort_array(items), select_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. Candidates are found by hash, then verified by exact comparison."""

    def get_ngram(start: Column) -> list[Column]:
        return [
            words[start + offset if offset else start] for offset in range(WINDOW_WORDS)
        ]

    def pack_position(ngram_hash: Column, start: Column) -> Column:
        return shiftleft(ngram_hash, _POSITION_BITS).bitwiseOR(start.cast("long"))

    def resolve_ngram(candidate: Column) -> Column:
        start = candidate.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, index: least(
                start - get(starts, index - 1), lit(WINDOW_WORDS)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        candidates = _find_duplicates(
            transform(hashes, pack_position),
            lambda item: shiftright(item, _POSITION_BITS),
        )
        duplicates = _find_duplicates(
            transform(candidates, resolve_ngram), lambda item: item["words"]
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            evaluate_once(sort_array(duplicates["start"]), count_covered_words)
        )

    hashes = transform(
        sequence(lit(0), size(words) - WINDOW_WORDS),
        lambda start: xxhash64(*get_ngram(start)),
    )
    return when(
        size(words) > WINDOW_WORDS, evaluate_once(hashes, count_from_hashes)
    ).otherwise(0)


def _compute_word_stats(words: Column) -> Column:
    return struct(
        size(words).cast("long").alias("count"),
        length(concat_ws("", words)).cast("long").alias("chars"),
        _count_repeated_words(words).cast("long").alias("repeated"),
    )


def _evaluate_document(
    text: Column, word_stats: Column, lines: Column, rules: QualityRules
) -> Column:
    non_blank_lines = F.filter(lines["text"], lambda line: line.rlike(r"\S"))
    removed_lines = F.filter(lines, lambda line: line.fault.isNotNull())["text"]
    removed_ratio = length(concat_ws("", removed_lines)) / greatest(
        length(text) - size(lines) + 1, lit(1)
    )
    remaining_words = word_stats["count"] - regexp_count(
        concat_ws(" ", removed_lines), lit(r"\S+")
    )
    is_repetitive = (
        100 * word_stats["repeated"] > rules.max_repeated_percent * word_stats["count"]
    )
    base_failed = (word_stats["count"] < rules.min_words) | is_repetitive

    def count_failed_lines(rule: str) -> Column:
        return size(
            F.filter(lines["fault"], lambda failed_rule: failed_rule == rule)
        ).cast("long")

    values = (
        word_stats["count"],
        word_stats["chars"],
        regexp_count(text, lit(_SYMBOL)).cast("long"),
        evaluate_once(
            non_blank_lines, lambda items: size(items) - size(array_distinct(items))
        ).cast("long"),
        word_stats["repeated"],
        base_failed,
        ~base_failed
        & (removed_ratio <= rules.max_lost_share)
        & (remaining_words >= rules.min_words),
        *map(count_failed_lines, ("navigation", "boilerplate", "punctuation")),
        removed_ratio,
        concat_ws("\n", F.filter(lines, lambda line: line.fault.isNull())["text"]),
    )
    return struct(
        *[
            value.alias(name)
            for name, value in zip(_OUTPUT_COLUMNS, values, strict=True)
        ]
    )


def apply_quality_rules(
    docs_df: DataFrame, text_col: str = "text", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, ``clean_text`` with failing lines removed, and a ``kept`` flag to each document.

    Metrics on the original text are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line) and ``n_repeat_words`` (words covered by a duplicate 5-gram). ``base_failed`` flags text
    that is too short or too repetitive. Other documents are kept unless the cleaned text is too short or the fraction
    of characters removed (``lost_share``) is too high. The ``n_<rule>_lines`` columns count the lines removed per
    rule, as reported by ``first_failed_line_rule``.

    Null and empty texts have no words and are not kept. Runtime is O(n log n) in text length. All rows are returned,
    including duplicates, and input columns that share a name with an output column are overwritten.
    """

    def evaluate_line(line: Column) -> Column:
        return struct(
            line.alias("text"), first_failed_line_rule(line, rules).alias("fault")
        )

    def evaluate_text(text: Column) -> Column:
        word_stats = evaluate_once(
            array_remove(split(regexp_replace(text, r"[\t-\r]", " "), " "), ""),
            _compute_word_stats,
        )
        features = struct(
            word_stats.alias("words"),
            transform(split(text, "\n"), evaluate_line).alias("lines"),
        )
        return evaluate_once(
            features,
            lambda doc: _evaluate_document(text, doc["words"], doc["lines"], rules),
        )

    # Use a generator expression so that a downstream filter on the result does not recompute it.
    quality_cols = inline(transform(array(sanitise_text(text_col)), evaluate_text))
    return docs_df.select(
        *map(column, get_passthrough_columns(docs_df, _OUTPUT_COLUMNS)), quality_cols
    )

"""Per-document text statistics as built-in column expressions, each at most O(n log n)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    arrays_zip,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from tallymill.functions.columns import make_struct, bind_once

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5


def words(text: Column) -> Column:
    return array_remove(split(text, WHITESPACE_PATTERN), "")


def compute_text_stats(text: Column) -> Column:
    """Return a struct of `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`."""
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    without_symbols = regexp_replace(text, f"[{SYMBOLS}]+", "")

    def build_stats(all_words: Column) -> Column:
        counts = {
            "n_words": size(all_words),
            "word_chars": length(concat_ws("", all_words)),
            "n_symbols": octet_length(text) - octet_length(without_symbols),
            "n_dup_lines": bind_once(non_blank_lines, _count_duplicates),
            "n_repeat_words": _count_words_in_repeated_windows(all_words),
        }
        return make_struct(
            **{name: value.cast("long") for name, value in counts.items()}
        )

    return bind_once(words(text), build_stats)


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _count_words_in_repeated_windows(all_words: Column) -> Column:
    """Count the words covered by repeated windows.

    A hash check rules out repeats for most texts. The rest are verified by comparing the words.
    """
    n_windows = greatest(size(all_words) - (REPEAT_WINDOW - 1), lit(0))
    shifted = [
        F.slice(all_words, shift + 1, n_windows) for shift in range(REPEAT_WINDOW)
    ]

    def count_repeated_words(windows: Column) -> Column:
        may_repeat = (
            _count_duplicates(transform(windows, lambda window: xxhash64(window))) > 0
        )
        indexed_windows = transform(
            windows,
            lambda window, i: make_struct(hash=xxhash64(window), window=window, at=i),
        )
        starts = bind_once(sort_array(indexed_windows), _find_repeated_window_starts)
        return when(may_repeat, bind_once(starts, _count_covered_words)).otherwise(0)

    return bind_once(arrays_zip(*shifted), count_repeated_words)


def _find_repeated_window_starts(ordered: Column) -> Column:
    """Return the start positions of repeated windows, which are adjacent in the sorted input."""

    def is_repeated(entry: Column, i: Column) -> Column:
        previous = get(ordered, i - 1)
        following = get(ordered, i + 1)
        return (entry["window"] == previous["window"]) | (
            entry["window"] == following["window"]
        )

    return sort_array(F.filter(ordered, is_repeated)["at"])


def _count_covered_words(starts: Column) -> Column:
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)

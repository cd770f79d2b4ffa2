"""Quality rules: remove boilerplate lines repeated within a host and filter low-quality documents.

Lines are normalised and hashed map-side, so only hashes are shuffled. Counts are partially
aggregated before the shuffle, so a hot host or line does not skew a single task. Uses only
built-in Spark SQL functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    inline,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    trim,
    when,
    xxhash64,
)

from tallymill.functions.columns import with_columns_no_pushdown, make_struct, bind_once
from tallymill.llm.frames import (
    nest_documents,
    materialize_lookup,
    row_key,
    materialize,
    unnest_documents,
)
from tallymill.llm.text_stats import WHITESPACE_PATTERN, compute_text_stats
from tallymill.operators.skew import prepare_skew_join_lookup


@dataclass(frozen=True)
class LineRules:
    """Thresholds for boilerplate removal and document filtering.

    A line is boilerplate if it appears in more than `max_documents` of its host's documents,
    regardless of host size. Exact duplicates count as one document; otherwise every copy could be
    dropped here, leaving none for deduplication to keep.

    A document is dropped if less than `min_kept_share` of its characters or fewer than `min_words`
    words remain after cleaning. It fails the base rules if it had fewer than `min_words` words
    before cleaning, or more than `max_repeat_percent` of them in repeated windows.
    """

    max_documents: int = 5
    min_kept_share: float = 0.3
    min_words: int = 10
    max_repeat_percent: int = 20
    host_column: str = "source"


def evaluate_rules(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Return quality metrics and pass/fail flags for each row of (`doc_id`, `text`, host).

    Output columns: `doc_id`, the fields of `text_stats.compute_text_stats`, `base_failed`, `kept`,
    `n_removed_lines` and `n_removed_words`. Null or empty text has zero counts and fails. Null
    hosts are grouped as one host, and duplicate rows get the same result. A count equal to a
    threshold passes.
    """
    return _apply_rules(docs, rules).select(
        "row_key.doc_id",
        "stats.*",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Return the full rows that pass `evaluate_rules`, with boilerplate removed from `text`."""
    results = _apply_rules(docs, rules).where("NOT kept OR n_removed_lines > 0")
    removed = when(col("kept"), col("removed")).alias("removed")
    changes = results.select("row_key", "kept", removed)
    rows = nest_documents(docs, row_key(rules.host_column, "text"))
    rows = rows.join(
        materialize_lookup(changes.distinct(), "line-verdicts"), "row_key", "left"
    )

    def remove_boilerplate(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return array_join(transform(kept_indices, lambda index: lines[index]), "\n")

    cleaned = when(col("kept"), bind_once(split("doc.text", "\n"), remove_boilerplate))
    return unnest_documents(rows.where("kept IS NOT FALSE"), cleaned)


def normalised(line: Column) -> Column:
    """Lowercase the line, replace each run of digits with 0, and collapse and trim whitespace."""
    digits_masked = regexp_replace(lower(line), "[0-9]+", "0")
    return trim(regexp_replace(digits_masked, f"{WHITESPACE_PATTERN}+", " "))


def _apply_rules(docs: DataFrame, rules: LineRules) -> DataFrame:
    profiles = materialize(
        _compute_text_profiles(docs, rules.host_column), "line-profiles"
    )
    lines = profiles.select("row_key", inline("lines"))
    removal_stats = (
        lines.join(
            materialize_lookup(
                _find_boilerplate_hashes(profiles, rules), "boilerplate"
            ),
            "line",
            "left_semi",
        )
        .distinct()
        .groupBy("row_key")
        .agg(
            sort_array(collect_list("number")).alias("removed"),
            count("*").alias("n_removed_lines"),
            F.sum("words").alias("n_removed_words"),
            F.sum("chars").alias("n_removed_chars"),
        )
    )
    metrics = profiles.select("row_key", "stats", "n_chars")
    metrics = metrics.join(
        prepare_skew_join_lookup(removal_stats), "row_key", "left"
    ).fillna(0)

    n_words = col("stats.n_words")
    n_chars = col("n_chars")
    is_repetitive = (
        100 * col("stats.n_repeat_words") > rules.max_repeat_percent * n_words
    )
    base_failed = (n_words < rules.min_words) | is_repetitive
    too_little_text = (n_words - col("n_removed_words") < rules.min_words) | (
        n_chars - col("n_removed_chars") < rules.min_kept_share * n_chars
    )
    return metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~too_little_text}
    )


def _compute_text_profiles(docs: DataFrame, host_column: str) -> DataFrame:
    """Compute the text statistics and line hashes that the rules need, in a single pass."""
    text = coalesce("text", lit(""))
    host_hash = xxhash64(host_column)

    def profile_line(line: Column, index: Column) -> Column:
        chars = length(replace(line, lit(" ")))
        words = length(line) - chars + 1
        return make_struct(
            number=index, line=xxhash64(host_hash, line), words=words, chars=chars
        )

    lines = transform(transform(split(text, "\n"), normalised), profile_line)
    profiles = docs.select(
        row_key(host_column, "text"),
        compute_text_stats(text).alias("stats"),
        F.filter(lines, lambda line: line["chars"] > 0).alias("lines"),
    )
    n_chars = aggregate("lines.chars", lit(0), lambda total, chars: total + chars)
    return with_columns_no_pushdown(profiles, lines="lines").withColumn(
        "n_chars", n_chars
    )


def _find_boilerplate_hashes(profiles: DataFrame, rules: LineRules) -> DataFrame:
    """Return the (host, line) hashes found in more than `max_documents` distinct documents."""
    return (
        profiles.select("row_key", explode("lines.line").alias("line"))
        .groupBy("line")
        .agg(count_distinct("row_key.digest").alias("documents"))
        .where(col("documents") > rules.max_documents)
        .select("line")
    )

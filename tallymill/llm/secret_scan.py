"""Detect credentials in text, including multi-part credentials whose parts look harmless alone.

Strong patterns are reported wherever they match. A user name, a short password or a server address
is only a weak candidate. It is reported if an interval join finds a complementary candidate in
the same scope: a secret for an identifier or endpoint, and either of those for a secret. A scope
ends at a blank line or a `[section]` header. Only built-in Spark SQL functions are used.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    inline,
    lag,
    lead,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    when,
    zip_with,
)

from tallymill.functions.columns import make_struct, bind_once, integer_divide
from tallymill.llm.frames import (
    nest_documents,
    materialize_lookup,
    row_key,
    materialize,
    unnest_documents,
)

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
# A `reach` longer than any text, so candidates can link anywhere within a scope.
WHOLE_SCOPE = 2**31


@dataclass(frozen=True)
class SecretPattern:
    """A detection rule. The reported span is capture group `group`, which must end the match.

    Spans shorter than `min_length` are dropped. `clues` is a substring prefilter: every match
    contains one of them, so texts that contain none are skipped.
    """

    kind: str
    role: str | None
    regex: str
    group: int = 0
    min_length: int = 1
    clues: tuple[str, ...] = ()


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")
_BASE64_CHAR_PATTERN = "[A-Za-z0-9+/]"

STRONG_PATTERNS = (
    SecretPattern(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
        clues=_ASSIGNMENT_OPERATORS,
    ),
    SecretPattern(
        "access", IDENTIFIER, r"AKIA[A-Z0-9]+", min_length=16, clues=("AKIA",)
    ),
    SecretPattern("hex", SECRET, r"[0-9a-f]{32,}"),
)
WEAK_PATTERNS = (
    SecretPattern(
        "account",
        IDENTIFIER,
        r"(?i)(?:user(?:_?name)?|login|(?:account|app|client|key|user)_?(?:id|name|sid))"
        rf"{_ASSIGNMENT_PATTERN}([\w@.+-]+)",
        group=1,
        min_length=2,
        clues=_ASSIGNMENT_OPERATORS,
    ),
    SecretPattern(
        "session_access", IDENTIFIER, r"(?<!\w)ASIA[A-Z0-9]{16}(?!\w)", clues=("ASIA",)
    ),
    SecretPattern(
        "url_user",
        IDENTIFIER,
        r"://([\w.%+-]++)(?=:[^\s/@]++@)",
        group=1,
        clues=("://",),
    ),
    SecretPattern(
        "passphrase",
        SECRET,
        r"(?i)(?:pass(?:word|wd|phrase)|pwd|secret|(?:access|account|private|secret)_?key)"
        rf"""{_ASSIGNMENT_PATTERN}([^\s"',;]+)""",
        group=1,
        min_length=4,
        clues=_ASSIGNMENT_OPERATORS,
    ),
    SecretPattern(
        "url_password",
        SECRET,
        r"://[\w.%+-]*+:([^\s/@]++)(?=@)",
        group=1,
        clues=("://",),
    ),
    SecretPattern(
        "random_key",
        SECRET,
        rf"(?<!{_BASE64_CHAR_PATTERN})(?={_BASE64_CHAR_PATTERN}{{40}}(?!{_BASE64_CHAR_PATTERN}))(?={_BASE64_CHAR_PATTERN}*[A-Z])(?={_BASE64_CHAR_PATTERN}*[a-z])"
        rf"(?={_BASE64_CHAR_PATTERN}*[0-9]){_BASE64_CHAR_PATTERN}{{40}}",
    ),
    SecretPattern(
        "url_host",
        ENDPOINT,
        r"://(?:[^\s/@]++@)?([A-Za-z0-9](?:[\w.-]*\w)?(?::\d+)?)",
        group=1,
        clues=("://",),
    ),
    SecretPattern(
        "host",
        ENDPOINT,
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?!\w++://)([A-Za-z0-9][\w.-]*\w(?::\d+)?)",
        group=1,
        clues=_ASSIGNMENT_OPERATORS,
    ),
)
FINDING_KINDS = [pattern.kind for pattern in STRONG_PATTERNS + WEAK_PATTERNS]

_SCOPE_END_PATTERN = SecretPattern(
    "scope_end", None, r"\n[ \t\r]*+(?=\n|\[[\w .-]++\][ \t\r]*+\n)"
)


def scan(docs: DataFrame, reach: int = WHOLE_SCOPE) -> DataFrame:
    """Scan the full `text` of each row and return (`doc_id`, `findings`).

    A finding has `start` and `end` (zero-based code points, end exclusive), `kind`, `strong`, and
    `linked`: whether its scope has a complementary candidate, within `reach` characters if given.
    `match_start` is the start of the full match, including any prefix such as `token=`.
    Findings are sorted by start, then in `FINDING_KINDS` order. Weak candidates inside a strong
    finding are omitted. Null or empty texts have no findings. Duplicate rows and rows with a null
    id each get their own output row.
    """
    joined = docs.select(row_key("text")).join(
        _compute_findings(docs, reach), "row_key", "left"
    )
    return joined.select(
        "row_key.doc_id", coalesce("findings", array()).alias("findings")
    )


def redact(
    docs: DataFrame, marker: str = "[REDACTED]", reach: int = WHOLE_SCOPE
) -> DataFrame:
    """Replace each merged span of findings with `marker`, preserving all rows and columns."""
    joined = nest_documents(docs, row_key("text")).join(
        _compute_findings(docs, reach), "row_key", "left"
    )

    def replace_spans(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        starts = array_prepend("stretch_ends", 0)
        ends = array_append("stretch_starts", size(characters))
        return array_join(zip_with(starts, ends, slice_text), marker)

    redacted = bind_once(split("doc.text", ""), replace_spans)
    return unnest_documents(joined, when(col("stretch_starts").isNotNull(), redacted))


def _compute_findings(docs: DataFrame, reach: int) -> DataFrame:
    """Return the findings and their merged spans for each `row_key` that has findings."""
    if reach < 1:
        raise ValueError("reach must be positive.")
    reported = _link_nearby_candidates(
        materialize(_extract_candidates(docs), "credential-parts"), reach
    ).where("strong OR linked")
    window = Window.partitionBy("row_key").orderBy("start", "rank")
    reported = reported.withColumn("covered_to", F.max("end").over(window)).withColumns(
        {
            "opens": col("start") > lag("covered_to", default=-1).over(window),
            "closes": coalesce(
                lead("start").over(window) > col("covered_to"), lit(True)
            ),
        }
    )
    detail_fields = ("end", "strong", "linked", "match_start")
    findings = transform(
        sort_array(collect_list(struct("start", "rank", *detail_fields))),
        lambda finding: make_struct(
            kind=lit(FINDING_KINDS)[finding["rank"]],
            **{field: finding[field] for field in ("start", *detail_fields)},
        ),
    )

    def collect_boundaries(flag_col: str, offset_col: str) -> Column:
        return sort_array(collect_list(when(col(flag_col), col(offset_col))))

    aggregated = reported.groupBy("row_key").agg(
        findings.alias("findings"),
        collect_boundaries("opens", "start").alias("stretch_starts"),
        collect_boundaries("closes", "covered_to").alias("stretch_ends"),
    )
    return materialize_lookup(aggregated, "findings")


def _find_matches(pattern: SecretPattern, rank: int) -> Column:
    """Return each match's length, span length and end offset from the previous match's end."""
    text = col("text")
    regex = lit(pattern.regex)
    rank_lit = lit(rank)

    def measure_matches(full_matches: Column) -> Column:
        spans = (
            regexp_extract_all(text, regex, pattern.group)
            if pattern.group
            else full_matches
        )
        deltas = zip_with(
            full_matches, split(text, regex), lambda a, b: length(a) + length(b)
        )
        sizes = zip_with(
            deltas,
            spans,
            lambda delta, span: make_struct(step=delta, size=length(span)),
        )
        sizes = zip_with(
            sizes, full_matches, lambda x, match: x.withField("length", length(match))
        )
        indexed = transform(
            sizes, lambda x, n: x.withField("n", n).withField("rank", rank_lit)
        )
        return when(size(full_matches) > 0, indexed)

    matches = bind_once(regexp_extract_all(text, regex, 0), measure_matches)
    if pattern.clues:
        matches = when(reduce(or_, map(text.contains, pattern.clues)), matches)
    return coalesce(matches, array())


def _extract_candidates(docs: DataFrame) -> DataFrame:
    """Extract candidates with span and scope. Only these narrow rows are shuffled, not the text."""
    patterns = [*STRONG_PATTERNS, *WEAK_PATTERNS, _SCOPE_END_PATTERN]
    *candidates, scope_ends = [
        _find_matches(pattern, rank) for rank, pattern in enumerate(patterns)
    ]
    matches = bind_once(
        concat(*candidates), lambda hits: when(size(hits) > 0, concat(hits, scope_ends))
    )

    def get_pattern_field(field: str) -> Column:
        return lit([getattr(pattern, field) for pattern in patterns])[col("rank")]

    doc_window = Window.partitionBy("row_key")
    ordered_window = doc_window.orderBy("start", "rank")
    return (
        docs.select(row_key("text"), matches.alias("matches"))
        .select("row_key", inline("matches"))
        .distinct()
        .repartition("row_key")
        .withColumn(
            "end",
            F.sum("step").over(Window.partitionBy("row_key", "rank").orderBy("n")),
        )
        .where(col("size") >= get_pattern_field("min_length"))
        .select(
            "row_key",
            "rank",
            (col("end") - col("size")).cast("int").alias("start"),
            (col("end") - col("length")).cast("int").alias("match_start"),
            col("end").cast("int"),
            get_pattern_field("role").alias("role"),
            (col("rank") < len(STRONG_PATTERNS)).alias("strong"),
        )
        .withColumn("scope", count_if(col("role").isNull()).over(ordered_window))
        .withColumn(
            "strong_end", F.max(when(col("strong"), col("end"))).over(ordered_window)
        )
        .where("role IS NOT NULL AND (strong OR end > coalesce(strong_end, 0))")
        .drop("strong_end")
    )


def _link_nearby_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """Add the `linked` column using an interval join on buckets of `reach` characters.

    The `reach` characters on either side of a candidate cover the end of one bucket and the start
    of the next. Each bucket's minimum and maximum boundary therefore show whether any of its
    candidates is in range, and a candidate joins at most four bucket aggregates, however many
    matches its text has. With `WHOLE_SCOPE`, all candidates in a scope fall in one bucket.
    """
    is_secret = col("role") == SECRET
    boundary = stack(lit(2), lit("before"), "end", lit("after"), "start")
    bucket_bounds = (
        candidates.select("*", boundary.alias("side", "at"))
        .groupBy(
            "row_key",
            "scope",
            "side",
            integer_divide("at", lit(reach)).alias("cell"),
            (~is_secret).alias("seeker_is_secret"),
        )
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
    )
    search_ranges = array(
        make_struct(side=lit("before"), low=col("start") - reach, high="start"),
        make_struct(side=lit("after"), low="end", high=col("end") + reach),
    )
    bucket_ids = sequence(
        *[integer_divide(bound, lit(reach)) for bound in ("low", "high")]
    )
    low, high = col("low"), col("high")
    in_range = col("first").between(low, high) | col("last").between(low, high)
    return (
        candidates.select(
            "*", is_secret.alias("seeker_is_secret"), inline(search_ranges)
        )
        .withColumn("cell", explode(bucket_ids))
        .join(
            bucket_bounds,
            ["row_key", "scope", "side", "cell", "seeker_is_secret"],
            "left",
        )
        .groupBy("row_key", "rank", "start", "match_start", "end", "strong")
        .agg((count_if(in_range) > 0).alias("linked"))
    )

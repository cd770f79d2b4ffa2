"""Small synthetic corpora for the tests."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """doc row_key row key weight count kept lines line host stats ids id part start end
    score digest new_text findings removed held_out place node n_tokens stretch_starts""".split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: int, count: int, syllables: str = "ba ne ri to lu ka mi so de fa"
) -> str:
    """Generate `count` synthetic words, with shorter words repeating most often."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(count)
    )


def split_words(text: str | None, lower: bool = True) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(_ASCII_LOWERCASE_TABLE) if lower else text
    )


EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, None),
    (3, " \t\r\n\x0b\x0c ", "en", "a"),
    (4, "One", None, "a"),
    (5, generate_text(5, 60), "en", None),
    (5, generate_text(5, 60), "en", None),
    (6, generate_text(6, 40), "en", "a"),
    (6, generate_text(7, 50), "en", "a"),
    (None, generate_text(8, 30), "en", "a"),
    (
        -(2**63),
        "ÄÖ äö İ ß 日本語 😀\u00a0x\u2028y\x00z \x1f <|endoftext|> it's 12,5\n\n",
        "xx",
        "b",
    ),
    (2**63 - 1, generate_text(9, 60_000), "en", "b"),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame of (doc_id, text[, lang[, source]]) plus `n_chars` and `CONFLICTING_COLUMNS`."""
    padded_rows = [(*row, *("en", "site")[len(row) - 2 :]) for row in rows]
    docs = spark.createDataFrame(
        padded_rows, "doc_id long, text string, lang string, source string"
    )
    docs = docs.withColumn("n_chars", length("text").cast("long"))
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def to_sorted_tuples(rows) -> list[tuple]:
    """Convert rows to tuples and sort them in a null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))

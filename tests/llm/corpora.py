"""Small test corpora. All texts are synthetic, including any credentials they contain."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from pharmaloom.operators.frames import literal_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "en": "the th er on an re ing ly st wh".split(),
    "de": "der ung sch ch ei ü keit be tz pf".split(),
    "ru": "по ст на ов ен ко ра ли ть ы".split(),
}


def generate_text(seed: int, n_words: int = 120, lang: str = "en") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  words ",
    "ÉCOLE école 💊 a\x00b \x85 \xa0   \x1c İ ſ K",
    "12 34 -- !!",
    "same line\nsame line\n\n \nsame line\r\nsame line",
    "a b a b a b c d e",
    "#*$%&|<> " * 60,
    "x" * 70_000,
    generate_text(1, 150_000),
    generate_text(2),
    generate_text(2),
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "_result _redacted _range _cell doc key tie size draw cell stream start identity file folder "
    "Score fingerprint secrets kept slot shard license token_ids label bucket"
).split()


def make_texts_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return literal_table(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).coalesce(3)


def collect_sorted_by_id(df: DataFrame, column: str) -> list:
    return [value for _, value in sorted(df.select("doc_id", column).collect())]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls in every base column, a duplicate row and a duplicate id.

    Extra columns cover conflicting names, a dotted name and a map type.
    """
    rows = [
        (
            doc_id,
            text,
            ("en", None)[doc_id % 2],
            ("a", "b", None)[doc_id % 3],
            text and len(text),
        )
        for doc_id, text in enumerate(text for text in EDGE_CASE_TEXTS if text != "")
    ]
    rows += [
        rows[3],
        (None, generate_text(3), "en", "a", None),
        (4, "", None, None, 0),
        (None,) * 5,
    ]
    extra_columns = {name: lit("theirs") for name in CONFLICTING_COLUMN_NAMES}
    extra_columns |= {"a.b": lit(1), "tags": create_map(lit("k"), lit(1))}
    return (
        literal_table(spark, rows, DOCUMENT_SCHEMA)
        .coalesce(3)
        .withColumns(extra_columns)
    )

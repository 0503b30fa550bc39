"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.runtime import create_small_dataframe

_SYLLABLES = "ka lo mi ren tu sa vel no di pra é ña ßo the of".split()
_RANDOM = random.Random(0)
WORDS = sorted(
    {"".join(_RANDOM.choices(_SYLLABLES, k=_RANDOM.randint(1, 4))) for _ in range(1500)}
)
WORDS.sort(key=len)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Two  WORDS",
    " \t lead and trail \r\n",
    "it's <|endoftext|> they'll 12345 ... x\x00y \x1c z\x0b\x0cw",
    "no break  em 　 wide\u0085 next ​ É é é ΟΔΟΣ İ",
    "漢字かな混じり文、句読点。 🙂🙂 \U0001d400",
    "a\n\n b\n\nc \n d\t\te!?' 's",
]
# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = "id key key_ row numbers fields length salt rank doc label ids score fingerprint n_removed start".split()


def prose(seed: int, n_words: int = 60) -> str:
    """Generate sentences with a realistic, Zipf-like word frequency distribution."""
    rng = random.Random(seed)
    words = rng.choices(
        WORDS, [1 / (rank + 3) for rank in range(len(WORDS))], k=n_words
    )
    return " ".join(
        word + rng.choice([""] * 8 + [",", "."]) for word in words
    ).capitalize()


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_small_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("theirs")
            for name in [*CONFLICTING_COLUMNS, "a.b"]
            if name not in df.columns
        }
    )

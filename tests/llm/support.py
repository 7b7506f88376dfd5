"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wü zé".split()
# Names that the operators use for their internal columns, and one that needs quoting.
CLASHING_COLUMNS = (
    "key key_0 KEY_1 cell cell_0 count offset offset_0 row rows runs_0 score score_0 leaks_0 is_copy_0 node root "
    "anchor content copies start length bytes value_0 tokens topic factor side place fork a.b "
    "id value record record_0 copies_0 copy partition earlier digest _hash"
).split()


def words(count: int, seed: int) -> list[str]:
    """Generate random words with a skewed frequency distribution, as in real prose."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(word_count: int, seed: int) -> str:
    return " ".join(words(word_count, seed))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!",
    "one",
    "a\x00b \U0001f600 İß",
    "x" * 30_000,
    "ha " * 5000,
    generate_text(40_000, 99),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential doc_id values starting at zero."""
    return create_df(spark, "doc_id bigint, text string", enumerate(texts)).repartition(
        3
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def preserves_clashing_columns(df: DataFrame) -> bool:
    return all(row[name] == name for row in df.collect() for name in CLASHING_COLUMNS)


def collect_ordered_by_id(
    df: DataFrame, column: str, id_column: str = "doc_id"
) -> list:
    """Collect one column's values, ordered by the id column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[id_column])]

"""Small test corpora with edge-case rows. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally but that may also appear in the input.
CONFLICTING_COLUMN_NAMES = """
    address block bucket contaminated count digest doc end ids is_training keep kept key label
    length n_words node offset piece rank row score secrets sequence_id start weight words
""".split()

EDGE_CASE_ROWS = [
    (1_001, None),
    (1_002, ""),
    (1_003, " \t\n "),
    (1_004, "one"),
    (1_005, "Ünï çödé 漢字 😀 İ K no break \x00 \x1f"),
    (-(2**63), "the lowest possible id"),
    (2**63 - 2, "a very high id"),
]


def generate_text(seed: int, n_words: int, n_distinct: int = 5_000) -> str:
    """Generate text of ``n_words`` random words, each a few syllables long."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu yé za".split()

    def make_word(word_id: int) -> str:
        return syllables[word_id % 17] + (
            make_word(word_id // 17) if word_id >= 17 else ""
        )

    return " ".join(make_word(rng.randrange(n_distinct)) for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced by new ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, adding ``n_chars`` and conflicting columns."""
    texts = [text for _, text in rows]
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array(texts, pa.string()),
            "n_chars": pa.array(
                [len(text) if text else None for text in texts], pa.int64()
            ),
            **{
                name: pa.array(["theirs"] * len(rows), pa.string())
                for name in CONFLICTING_COLUMN_NAMES
            },
        }
    )
    return spark.createDataFrame(table).repartition(n_partitions)


def sort_rows(rows) -> list[tuple]:
    """Sort rows in a deterministic, null-safe order for comparison."""
    return sorted(map(tuple, rows), key=repr)


def nulls_last_key(doc_id: int | None) -> tuple:
    """Return a sort key that orders IDs ascending with nulls last."""
    return doc_id is None, doc_id or 0


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan runs entirely in the JVM, with no Python UDFs."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))

"""Small synthetic corpora for tests."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "kept",
    "spans",
    "score",
    "labels",
    "ids",
    "node",
    "members",
    "size",
    "offset",
    "a.b",
)


def random_text(num_words: int, seed: int, alphabet: str = "abcdefghijklmnoéü") -> str:
    """Generate a text of random words, nearly all distinct."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def replace_words(text: str, num_replacements: int, seed: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    """Return documents with null, empty and very long texts, null and duplicate ids, duplicate rows and unusual characters."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, None),
        (5, "one"),
        (6, "ONE\x0b"),
        (None, random_text(60, 1)),
        (None, random_text(60, 2)),
        (None, None),
        (7, random_text(60, 1)),
        (8, random_text(70, 3)),
        (8, random_text(70, 3)),
        (8, random_text(70, 4)),
        (9, random_text(70, 4).replace(" ", "\n ")),
        (-10, "É \xa0 é   漢字 😀 \x00 \x1c İ K <|endoftext|> it's"),
        (11, random_text(30_000, 5)),
        (12, "a" * 20_000),
        (2**62, "1234 ... !!!"),
    ]


def make_document_table(rows: Sequence[Document]) -> pa.Table:
    """Build an Arrow table with the standard document columns plus ``CONFLICTING_COLUMNS``."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    nulls = pa.nulls(len(rows), pa.string())
    placeholders = pa.repeat("extra", len(rows))
    standard_columns = {
        "doc_id": ids,
        "text": texts,
        "lang": nulls,
        "source": nulls,
        "n_chars": nulls.cast(pa.int64()),
    }
    return pa.table(
        {**standard_columns, **dict.fromkeys(CONFLICTING_COLUMNS, placeholders)}
    )


def documents(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    """Return ``make_document_table(rows)`` as a Spark DataFrame."""
    return spark.createDataFrame(make_document_table(rows))


def write_data_dir(data_dir: str, **tables: pa.Table) -> str:
    """Write tables as Parquet files in the layout that the queries expect."""
    for name, table in tables.items():
        pq.write_table(table, f"{data_dir}/{name}.parquet")
    return data_dir


def read_documents(data_dir: str) -> list[Document]:
    """Read the documents in a data directory as ``(doc_id, text)`` pairs."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def min_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum non-null id in each row's connected component. ``edges`` are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for row in merged:
                components[row] = merged
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]

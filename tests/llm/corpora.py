"""Small synthetic corpora for tests."""

import hashlib
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None, str | None]

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "version",
        "row",
        "to",
        "block",
        "content",
        "start",
        "count",
        "digest",
        "line",
        "site",
    ),
    *(
        "words",
        "training",
        "position",
        "others",
        "n_words",
        "n_tokens",
        "n_lines",
        "kept",
        "rule",
    ),
)
_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ne",
    "su",
    "ta",
    "ré",
    "vo",
    "ßi",
    "pu",
    "do",
    "ga",
    "ル",
)


def words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return words((text or "").encode().lower().decode())


def sha256(content: str | bytes) -> str:
    """Return the SHA-256 hex digest."""
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def rank(doc_id: int | None) -> float:
    """Return a sort key that orders null IDs last."""
    return float("inf") if doc_id is None else doc_id


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate synthetic words with random sentence and line breaks."""
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        + rng.choices([" ", ". ", ".\n"], [12, 1, 1])[0]
        for _ in range(num_words)
    ).strip()


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random word replacements to ``text``."""
    parts = text.split(" ")
    for _ in range(num_edits):
        parts[rng.randrange(len(parts))] = f"edit{rng.randrange(10**6)}"
    return " ".join(parts)


def make_edge_case_documents() -> list[Document]:
    """Build edge cases: nulls, blanks, long text, shared passages, duplicate text, rows and IDs."""
    rng = random.Random(7)
    story, passage, shared_body, long_text = (
        generate_text(rng, n) for n in (150, 30, 40, 30_000)
    )
    texts = [
        *(
            None,
            "",
            " \t\n\r\v\f",
            "one",
            "ONE",
            "o n e",
            "É é",
            "no\u00a0gap\u2003here \x1c\x00",
        ),
        *(
            story,
            story,
            story.replace(" ", " \t"),
            story.upper(),
            replace_random_words(rng, story, 1),
        ),
        *(
            replace_random_words(rng, story, 9),
            story[:300],
            story[200:],
            f"{passage} {passage}",
        ),
        *(
            f"{generate_text(rng, 20)} {passage}\n{generate_text(rng, 20)}"
            for _ in range(4)
        ),
        *(
            long_text,
            f"{long_text[5000:9000]} {generate_text(rng, 9)}",
            "a" * 3000,
            "a" * 70,
        ),
        *("la " * 400, "la " * 20),
        *(f"{char}{shared_body}{char}" for char in "éè©😀😁"),
        *(
            f"Menu | Home\n{generate_text(rng, 15)}\r\n\n  Sign in \r\nMenu | Home"
            for _ in range(11)
        ),
    ]
    ids = rng.sample(range(-3, 200), len(texts))
    rows = [(i, text, f"site{n % 12}") for n, (i, text) in enumerate(zip(ids, texts))]
    duplicate_text = generate_text(rng, 40)
    null_id_text = generate_text(rng, 40)
    return [
        *rows,
        *[(300, duplicate_text, None)] * 2,
        (300, generate_text(rng, 25), None),
        (2**40, duplicate_text, ""),
        (None, story, "site0"),
        *[(None, null_id_text, None)] * 2,
        (None, None, None),
    ]


def to_arrow_table(rows: list[Document]) -> pa.Table:
    """Convert documents to an Arrow table, adding each column in ``CONFLICTING_COLUMNS``."""
    column_types = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    columns = {
        name: pa.array([row[index] for row in rows], dtype)
        for index, (name, dtype) in enumerate(column_types.items())
    }
    conflicting = {
        name: pa.array([name] * len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return pa.table(columns | conflicting)


def create_documents_df(
    spark: SparkSession, rows: list[Document], num_partitions: int = 2
) -> DataFrame:
    """Create a DataFrame of documents with the given number of partitions."""
    return spark.createDataFrame(to_arrow_table(rows)).repartition(num_partitions)


def make_documents(texts: list[str]) -> list[Document]:
    """Build documents from a single site, with shuffled IDs."""
    ids = random.Random(0).sample(range(len(texts)), len(texts))
    return [(doc_id, text, "site") for doc_id, text in zip(ids, texts)]


def create_corpus_dir(
    data_dir: Path, rows: list[Document], labels: list[tuple] = ()
) -> str:
    """Write documents and (``doc_id``, ``quality``) labels to ``data_dir`` and return its path."""
    pq.write_table(to_arrow_table(rows), data_dir / "documents.parquet")
    columns = [
        pa.array([label[index] for label in labels], pa.int64()) for index in (0, 1)
    ]
    pq.write_table(
        pa.table(columns, ["doc_id", "quality"]), data_dir / "labels.parquet"
    )
    return str(data_dir)


def stored_documents(data_dir: str) -> list[Document]:
    """Read the documents in ``data_dir``."""
    table = pq.read_table(Path(data_dir, "documents.parquet"))
    return list(
        zip(*(table[name].to_pylist() for name in ("doc_id", "text", "source")))
    )

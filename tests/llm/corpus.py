"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}

# Added to every table to catch name collisions with the columns that operators create.
CONFLICTING_COLUMNS = (
    "block component component_id count digest fingerprint hash held_out kept key length lot path "
    "place rank removed replaced row score shard slot start token_ids value weight words"
).split()

_SYLLABLES = "ba de ki lo mu na pe ri so tu va é ñu ße the ing".split()


def generate_text(seed, num_words: int = 60, syllables=_SYLLABLES) -> str:
    rng = random.Random(seed)
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) + rng.choice(separators)
        for _ in range(num_words)
    )


def make_edge_case_texts() -> list[str | None]:
    """Return null, blank, duplicate, near-duplicate, overlapping, non-Latin and very long texts."""
    base = generate_text("base", 400)
    passage = generate_text("passage", 70)
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "x",
        "Two Words",
        "ÉCOLE İstanbul STRASSE ǅ no\u00a0break space \x00 \x1c",
        "日本語のテキスト、区切りなし。🙂🙃" * 40,
        "it's <|endoftext|>  we'll\n\n<|endoftext|>'ve 3.14,×.÷, Привет, мир. αβγ, ς.",
        "a" * 700,
        "tick tock " * 90,
        base,
        base,
        base.upper(),
        base[:900] + "edited" + base[900:],
        *(
            generate_text(seed, 30) + passage + generate_text(-seed - 1, 5)
            for seed in range(6)
        ),
        generate_text("long", 60_000) + passage,
        None,
    ]


def make_documents(texts) -> list[dict]:
    """Build document rows with unordered IDs that may be negative."""
    ids = random.Random(0).sample(range(-len(texts), 3 * len(texts)), len(texts))
    return [
        {"doc_id": doc_id * 2**33 + 7, "text": text} for doc_id, text in zip(ids, texts)
    ]


def texts_by_id(rows: list[dict]) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or "" for row in rows if row["doc_id"] is not None
    }


def write_corpus(folder: Path, **tables: list[dict]) -> str:
    """Write each table as three Parquet files; omitted tables are empty, omitted columns null."""
    for name, column_types in TABLE_SCHEMAS.items():
        schema = pa.schema(
            column_types | dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
        )
        rows = [
            dict.fromkeys(CONFLICTING_COLUMNS, "clash") | row
            for row in tables.get(name, [])
        ]
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            table = pa.Table.from_pylist(rows[part::3], schema)
            pq.write_table(table, folder / f"{name}.parquet" / f"{part}.parquet")
    return str(folder)

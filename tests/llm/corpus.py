"""Small test corpora and brute-force reference implementations. All texts are synthetic."""

import os
import random
import re
from collections.abc import Hashable, Iterable, Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lagline.arrow import create_local_dataframe
from tests.support import collect_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Ünï cödé 語 🙂 \x00 no\xa0break\u2003em\u3000wide\x1c\x85",
    "it's we'll I'M  two  blanks \n\n trailing ",
    "<|endoftext|> and<|endoftext|>joined <|endoftext",
]
# Column names that the operators also use for their own columns.
CONFLICTING_COLUMN_NAMES = (
    "block bucket start rank row count copies rate score predicted spans redacted token_ids decoded kept unwanted size "
    "keys tokens word feature domain n_bytes node root group vector n form output restored lang_pred margin language "
    "part words digest n_words is_copy"
).split()


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def generate_words(
    rng: random.Random,
    num_words: int,
    syllables: str = "ka lo mi nu pe ra si to vu ze an el",
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edited_words = list(words)
    for index in rng.sample(range(len(edited_words)), num_edits):
        edited_words[index] = f"edit{rng.getrandbits(20)}"
    return edited_words


def assign_random_ids(
    texts: Iterable[str | None], seed: int = 0
) -> dict[int, str | None]:
    """Return the texts keyed by random IDs, including negative and very large ones."""
    texts = list(texts)
    return dict(
        zip(
            random.Random(seed).sample(range(-(2**40), 2**62), len(texts) - 1) + [-7],
            texts,
        )
    )


def create_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()]
    return create_local_dataframe(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("theirs")))


def create_dirty_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Return the documents plus a duplicate row, a duplicate ID with null text, a null ID and conflicting columns."""
    non_empty_texts = {doc_id: text for doc_id, text in texts.items() if text}
    first_id, second_id, third_id = list(non_empty_texts)[:3]
    dirty_df = create_documents_df(
        spark,
        {
            first_id: non_empty_texts[first_id],
            second_id: None,
            None: non_empty_texts[third_id],
        },
    )
    return with_conflicting_columns(
        create_documents_df(spark, texts).unionByName(dirty_df)
    )


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict[int, dict]:
    rows = collect_rows(df)
    rows_by_id = {row.pop(id_column): row for row in rows}
    assert len(rows_by_id) == len(rows), "an id repeats"
    return rows_by_id


def shingle_set(text: str | None, shingle_size: int = 5) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}

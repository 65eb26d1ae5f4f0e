"""Corpus table loading and preprocessing helpers shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    length,
    lit,
    make_valid_utf8,
    row_number,
    sequence,
    struct,
    substring,
    to_json,
)

from lagline.functions.draws import Draws
from lagline.workspace import materialize


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def utf8_text() -> Column:
    """Return the text for character-based operators, with invalid UTF-8 bytes converted to replacement characters."""
    return make_valid_utf8(text_or_empty())


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep one row per id: the one whose text sorts last.

    The ids are checked first, so texts are shuffled only if there are duplicate ids.
    """
    valid_docs = documents.where(col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return valid_docs
    tiebreaker = to_json(col("row"))
    window = Window.partitionBy("row.doc_id").orderBy(
        col("row.text").desc(), tiebreaker
    )
    ranked = valid_docs.select(struct("*").alias("row")).withColumn(
        "rank", row_number().over(window)
    )
    return ranked.where("rank = 1").select("row.*")


def get_unique_id_texts(documents: DataFrame) -> DataFrame:
    """Return each unique ``doc_id`` with its ``text`` as binary. Neither column contains nulls."""
    return deduplicate_by_id(documents).select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )


def drop_documents(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Deduplicate ``documents`` by id and drop those whose ``doc_id`` is in ``ids``, preserving all columns.

    The ids are materialized first so that Spark knows their size and, if they are few, can broadcast them instead of
    shuffling the texts.
    """
    unique_docs = deduplicate_by_id(documents)
    excluded_ids = materialize(ids.select(col("doc_id").alias("unwanted")))
    return unique_docs.join(
        excluded_ids, unique_docs["doc_id"] == excluded_ids["unwanted"], "left_anti"
    )


def sample_rows(df: DataFrame, draws: Draws, sample_size: int) -> DataFrame:
    """Randomly sample up to ``sample_size`` rows. A map-side filter drops most rows before the global sort."""
    fraction = (2 * sample_size + 100) / max(df.count(), 1)
    return (
        df.where(draws.uniform() < fraction)
        .orderBy(draws.uniform(), *df.columns)
        .limit(sample_size)
    )


def split_into_chunks(
    texts: DataFrame, chunk_bytes: int, overlap: int = 0
) -> DataFrame:
    """Split each binary ``text`` into one row per ``chunk_bytes`` bytes, extending ``overlap`` bytes into the next chunk.

    ``start`` is the chunk's byte offset and ``n_bytes`` is the length of the full text. An empty text yields one chunk.
    """
    n_bytes = length("text")
    starts = explode(
        sequence(lit(0), greatest(n_bytes - overlap - 1, lit(0)), lit(chunk_bytes))
    )
    chunk = substring("text", col("start") + 1, chunk_bytes + overlap)
    return (
        texts.withColumn("n_bytes", n_bytes)
        .withColumn("start", starts)
        .withColumn("text", chunk)
    )

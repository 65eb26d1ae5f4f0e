"""Pipeline from raw documents to training token ids: quality filtering, exact and near deduplication, mixing, tokenising.

Each stage takes the session, the previous stage's output and the data directory. Every stage except the last returns
rows of its input with the schema unchanged, including any extra columns. The first stage drops texts that are null or
have no words; the second drops rows with a null id and deduplicates by id. Empty input produces empty output. Very
long texts are not split; near deduplication, the most memory-intensive stage, needs about twenty times the size of
such a text in a single task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, lit, sequence

from lagline.llm.documents import drop_documents, read_corpus_table
from lagline.llm.exact_dedup import exact_dedup
from lagline.llm.jaccard import jaccard_join
from lagline.llm.jobs import train_quality_model, summarize_token_round_trip
from lagline.llm.mixing import apply_mix, fit_domain_model, mix_domains
from lagline.llm.quality import QUALITY_THRESHOLD, quality_score
from lagline.session import ensure_scan_parallelism
from lagline.workspace import materialize, releases_scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return ensure_scan_parallelism(docs).where(
        quality_score(spark, train_quality_model(spark, sf_dir)) >= QUALITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the highest id."""
    return drop_documents(docs, exact_dedup(docs).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the lowest id in each cluster."""
    return drop_documents(
        docs, jaccard_join(docs, count_links=False).where("doc_id != component_id")
    )


def balance_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that every ``lang`` has the same expected token count.

    Unknown languages are inferred from the document's words. If no document has a language, every document that
    contains words is kept once.
    """
    return apply_mix(docs, mix_domains(docs, fit_domain_model(docs, "lang")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text.

    A repeated document is encoded only once, and ``copy`` numbers its rows from 1.
    """
    encoded_df = summarize_token_round_trip(
        docs.groupBy("doc_id", "text").agg(count("*").alias("copy")), "copy"
    )
    return encoded_df.withColumn("copy", explode(sequence(lit(1), "copy")))


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", balance_languages),
    ("bpe", tokenize),
]


@releases_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)

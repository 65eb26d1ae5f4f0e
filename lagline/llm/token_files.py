"""Write a corpus as an ordered stream of token ids in compressed shards, and read it back."""

import json
import math
import os
import uuid
from array import array
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from tokenizers import Tokenizer

from lagline.llm.documents import deduplicate_by_id, utf8_text
from lagline.llm.pieces import (
    PieceEncoder,
    is_plain_byte_level,
    cache_per_worker,
    read_tokenizer,
)
from lagline.llm.ragged import Ragged, portions
from lagline.llm.token_shards import PLANES, ShardReader, ShardWriter
from lagline.session import shuffle_partitions
from lagline.sources.named_files import resolve_filesystem
from lagline.workspace import Storage, save_table


def write_token_files(
    documents_df: DataFrame,
    output_dir: str,
    tokenizer_path: str | None = None,
    eos_token_id: int = 2,
    planes: str = "byte",
    block_ids: int = 2**17,
    level: int = 1,
    shard_text_bytes: int = 2**25,
) -> DataFrame:
    """Tokenize each document with ``tokenizers``, append ``eos_token_id``, and write the ids in ``doc_id`` order.

    Writes shards (see :mod:`lagline.llm.token_shards`) with ``"byte"`` or ``"bit"`` planes and a ``manifest`` table to
    ``output_dir``. Returns the manifest, which has one row per shard: ``file``, ``first_id``, ``last_id``,
    ``n_documents``, ``n_tokens`` and ``start`` (the global token offset).

    Null or empty text produces only the EOS token. Rows with a null id are dropped, and duplicate ids are resolved by
    keeping the maximum text value. Empty input produces an empty manifest. Even a very long document is tokenized by a
    single task, which holds all of its words and token ids in memory.

    Each task attempt writes a unique file, and only files listed in the manifest are considered committed, so executor
    failures and reruns never mix versions. A rerun overwrites the manifest and leaves the previous shard directory in
    place.
    """
    if planes not in PLANES:
        raise ValueError(f"Planes must be one of {', '.join(PLANES)}, got {planes!r}")
    spark = documents_df.sparkSession
    root = Storage(spark, output_dir).make_folder(output_dir)
    shard_dir = f"shards-{uuid.uuid4().hex[:8]}"
    get_encoder = cache_per_worker(
        spark, read_tokenizer(tokenizer_path), _build_encoder
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (batch := next(batches, None)) is None:
            return
        fs, base_path = resolve_filesystem(root)
        fs.create_dir(f"{base_path}/{shard_dir}")
        shard_path = f"{shard_dir}/from{batch['doc_id'][0].as_py()}-{uuid.uuid4().hex[:8]}.tokens"
        with fs.open_output_stream(
            f"{base_path}/{shard_path}", buffer_size=2**20
        ) as stream:
            writer = ShardWriter(stream, block_ids, planes, level)
            while batch is not None:
                for row_slice in portions(Ragged.of(batch["text"]).offsets, 2**22):
                    ids, offsets = get_encoder()(batch["text"][row_slice])
                    ids_with_eos = Ragged(
                        np.insert(ids, offsets[1:], eos_token_id),
                        offsets + np.arange(len(offsets)),
                    )
                    writer.add(batch["doc_id"][row_slice].to_numpy(), ids_with_eos)
                batch = next(batches, None)
            shard_stats = writer.finish()
        yield pa.RecordBatch.from_pylist([{"file": shard_path, **shard_stats}])

    texts_df = deduplicate_by_id(documents_df).select(
        col("doc_id").cast("long"), "text"
    )
    total_text_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = max(
        math.ceil(total_text_bytes / shard_text_bytes),
        spark.sparkContext.defaultParallelism,
    )
    sorted_df = texts_df.repartitionByRange(
        num_partitions, "doc_id"
    ).sortWithinPartitions("doc_id")
    schema = "file string, first_id long, last_id long, n_documents long, n_tokens long"
    shards_df = sorted_df.withColumn("text", utf8_text()).mapInArrow(
        write_shard, schema
    )
    # The only unpartitioned window runs over the manifest, which has one row per task.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("first_id"))
    return save_table(
        shards_df.withColumn("start", cumulative_tokens - col("n_tokens")),
        f"{root}/manifest",
    )


def read_token_files(
    spark: SparkSession, input_dir: str, packed: bool = False
) -> DataFrame:
    """Return each stored document's ``doc_id``, global token offset ``start``, and ``token_ids`` including EOS.

    ``token_ids`` is an array, or a binary value of little-endian unsigned 32-bit integers if ``packed`` is true.
    """
    manifest_df = spark.read.parquet(f"{input_dir}/manifest").select("file", "start")
    root = Storage(spark, input_dir).make_folder(input_dir)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve_filesystem(root)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{base_path}/{entry['file']}") as stream:
                reader = ShardReader(stream)
                for row_slice in portions(reader.starts, 2**21):
                    offsets = reader.starts[row_slice.start : row_slice.stop + 1]
                    ids = Ragged(
                        reader.tokens(offsets[0], offsets[-1]).view(np.int32),
                        offsets - offsets[0],
                    )
                    starts, ids = offsets[:-1] + entry["start"], (
                        ids.as_binary() if packed else ids.as_lists()
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": reader.doc_ids[row_slice],
                            "start": starts,
                            "token_ids": ids,
                        }
                    )

    shards_df = manifest_df.repartition(
        max(manifest_df.count(), shuffle_partitions(spark))
    )
    return shards_df.mapInArrow(
        read_shards,
        f"doc_id long, start long, token_ids {'binary' if packed else 'array<int>'}",
    )


def _build_encoder(text: str) -> Callable[[pa.Array], Ragged]:
    # Disable tokenizer parallelism so it does not use more than the task's allocated core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    config = json.loads(text)
    tokenizer = Tokenizer.from_str(text)
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode_batch(texts: list[str]) -> list[bytes]:
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("i", encoding.ids).tobytes() for encoding in encodings]

    def encode_documents(texts: pa.Array) -> Ragged:
        packed = Ragged.of(pa.array(encode_batch(texts.to_pylist()), pa.large_binary()))
        return Ragged(packed.values.view(np.int32), packed.offsets // 4)

    return (
        PieceEncoder(config, encode_batch)
        if is_plain_byte_level(config)
        else encode_documents
    )

"""Read and write a corpus as a single token id stream, stored in compressed bit or byte planes.

    <folder>/chunks   one Parquet row per block: its Zstandard `planes` and document spans
    <folder>/index    each chunk's stream offset (`start`) and file location; written last

The stream is split into consecutive segments that are written in parallel. All blocks have the same
number of ids except the last in each segment. Spark writes the files, so a failed task leaves no
partial output.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm.arrays import Batches, flatten_bytes, rebatch_by_text_size
from orderloom.llm.corpus import sanitized_text
from orderloom.llm.planes import from_planes, to_planes
from orderloom.llm.runtime import SMALL_ROW_GROUPS, prepare_session, store
from orderloom.llm.tokenizer import TOKEN_ID_DTYPE, ByteBpe, broadcast_tokenizer


class _DocumentSpan(NamedTuple):
    """A document's token range, starting at offset `first` within its segment."""

    doc_id: int | None
    first: int
    n_tokens: int


_CHUNK_SCHEMA = pa.schema(
    {
        "first": pa.int64(),
        "n_ids": pa.int64(),
        "planes": pa.list_(pa.binary()),
        "plane_bytes": pa.list_(pa.int32()),
        "documents": pa.list_(
            pa.struct(dict.fromkeys(_DocumentSpan._fields, pa.int64()))
        ),
    }
)
_FRAGMENT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("doc_id", "start", "n_tokens", "first"), pa.int64()),
        "ids": pa.binary(),
    }
)


def write_token_files(
    documents: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    block_ids: int = 1 << 16,
    plane_bits: int = 8,
) -> None:
    """Tokenize each `text`, append `end_id`, and write the ids to a new folder in `doc_id` order.

    `plane_bits` is 8 for byte planes or 1 for bit planes. Null or empty text produces only
    `end_id`. Null document ids sort first, ties are broken by text hash, and duplicate rows are
    preserved. Empty input produces files with no chunks.
    """
    if plane_bits not in (1, 8) or block_ids < 1:
        raise ValueError("planes must be 1 or 8 bits wide, and blocks must hold ids")
    spark = prepare_session(documents.sparkSession)
    pack = partial(
        _pack_segment,
        tokenizer=broadcast_tokenizer(spark, tokenizer_path),
        end_id=end_id,
        block_ids=block_ids,
        plane_bits=plane_bits,
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    (
        documents.select(F.col("doc_id").cast("bigint"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", sanitized_text())
        .mapInArrow(pack, from_arrow_schema(_CHUNK_SCHEMA))
        .withColumn("segment", F.spark_partition_id())
        .write.options(compression="none", **SMALL_ROW_GROUPS)
        .parquet(f"{folder}/chunks")
    )

    chunks = spark.read.parquet(f"{folder}/chunks").select(
        "segment",
        "first",
        "n_ids",
        "plane_bytes",
        "_metadata.file_name",
        "_metadata.row_index",
    )
    segments = chunks.groupBy("segment").agg(F.sum("n_ids").alias("ids"))
    segment_offset = F.sum("ids").over(Window.orderBy("segment")) - F.col("ids")
    with_offsets = chunks.join(
        segments.select("segment", segment_offset.alias("before")), "segment"
    )
    index = with_offsets.withColumn("start", F.col("before") + F.col("first")).drop(
        "before"
    )
    index.write.parquet(f"{folder}/index")


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored `doc_id` with its stream offset `start`, `n_tokens` and packed `ids`.

    Only documents that span multiple chunks are shuffled.
    """
    index = prepare_session(spark).read.parquet(f"{folder}/index")
    segments = store(index.where(F.col("first") == 0).select("segment", "start"))
    chunks = spark.read.parquet(f"{folder}/chunks").join(segments, "segment")

    def read_fragments(whole: bool) -> DataFrame:
        return chunks.mapInArrow(
            partial(_unpack_chunks, whole=whole), from_arrow_schema(_FRAGMENT_SCHEMA)
        )

    concatenated_ids = F.expr("listagg(ids) WITHIN GROUP (ORDER BY first)").alias("ids")
    reassembled = (
        read_fragments(whole=False)
        .groupBy("doc_id", "start", "n_tokens")
        .agg(concatenated_ids)
    )
    return read_fragments(whole=True).drop("first").union(reassembled)


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the token range [`start`, `stop`) as rows of packed `ids` with their `start` offsets.

    Uses the index to decompress only the chunks that overlap the range.
    """
    index = prepare_session(spark).read.parquet(f"{folder}/index")
    low = F.greatest("start", F.lit(start))
    high = F.least(F.col("start") + F.col("n_ids"), F.lit(stop))
    overlapping = index.where(low < high).select("segment", "first", "start")
    segment_range = overlapping.agg(F.min("segment"), F.max("segment")).first()
    chunks = spark.read.parquet(f"{folder}/chunks").where(
        F.col("segment").between(*segment_range)
    )

    @F.arrow_udf("binary")
    def decode_blocks(planes: pa.Array, sizes: pa.Array) -> pa.Array:
        blocks = map(from_planes, planes.to_pylist(), sizes.to_pylist())
        return pa.array([ids.tobytes() for ids in blocks], pa.binary())

    offset = (low - F.col("start")) * TOKEN_ID_DTYPE.itemsize
    length = (high - low) * TOKEN_ID_DTYPE.itemsize
    ids = decode_blocks("planes", "n_ids").substr(
        (offset + 1).cast("int"), length.cast("int")
    )
    return (
        chunks.join(overlapping, ["segment", "first"])
        .select(low, ids)
        .toDF("start", "ids")
    )


def _pack_segment(
    batches: Batches,
    tokenizer: Callable[[], ByteBpe],
    end_id: int,
    block_ids: int,
    plane_bits: int,
) -> Iterator[pa.RecordBatch]:
    n_written, buffer, spans = 0, np.empty(0, TOKEN_ID_DTYPE), []

    def flush_chunk() -> pa.RecordBatch:
        nonlocal n_written, buffer, spans
        block, buffer = buffer[:block_ids], buffer[block_ids:]
        block_start, n_written = n_written, n_written + len(block)
        block_spans = [span for span in spans if span.first < n_written]
        spans = [span for span in spans if span.first + span.n_tokens > n_written]
        planes = to_planes(block, plane_bits)
        row = (block_start, len(block), planes, list(map(len, planes)), block_spans)
        return pa.record_batch([[value] for value in row], schema=_CHUNK_SCHEMA)

    for batch in rebatch_by_text_size(batches):
        packed, offsets = flatten_bytes(tokenizer().encode(batch["text"]))
        offsets //= TOKEN_ID_DTYPE.itemsize
        starts = n_written + len(buffer) + offsets[:-1] + np.arange(len(batch))
        lengths = np.diff(offsets) + 1
        spans += map(
            _DocumentSpan,
            batch["doc_id"].to_pylist(),
            starts.tolist(),
            lengths.tolist(),
        )
        buffer = np.concatenate(
            [buffer, np.insert(packed.view(TOKEN_ID_DTYPE), offsets[1:], end_id)]
        )
        while len(buffer) >= block_ids:
            yield flush_chunk()
    if len(buffer):
        yield flush_chunk()


def _unpack_chunks(batches: Batches, whole: bool) -> Iterator[pa.RecordBatch]:
    """Yield single-chunk documents if `whole`, otherwise fragments of multi-chunk documents."""
    for chunk in (chunk for batch in batches for chunk in batch.to_pylist()):
        block = from_planes(chunk["planes"], chunk["n_ids"])
        block_start = chunk["first"]
        fragments = []
        for span in chunk["documents"]:
            offset = span["first"] - block_start
            ids = block[max(offset, 0) : offset + span["n_tokens"]]
            if (len(ids) == span["n_tokens"]) == whole:
                start = chunk["start"] + span["first"]
                fragments.append(
                    span | {"start": start, "first": block_start, "ids": ids.tobytes()}
                )
        yield pa.RecordBatch.from_pylist(fragments, _FRAGMENT_SCHEMA)

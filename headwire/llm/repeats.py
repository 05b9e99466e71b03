"""Exact substring deduplication using sharded suffix arrays.

1. Assign each suffix an anchor, such that suffixes with equal windows have equal anchors. A suffix
   whose anchor is unique in the corpus cannot start a repeat, so its text is never shuffled.
2. Partition the remaining suffixes by anchor, first splitting hot anchors using longer ones.
3. In each partition, build suffix arrays block by block using a difference cover, and mark adjacent
   suffixes that match over a full window.

Hashes are only used to route the work; repeats are confirmed by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count,
    get,
    inline,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from headwire.llm.arrays import chunks, expand_run_lengths
from headwire.llm.columns import (
    ROW_KEY,
    limit_arrow_batch_bytes,
    let,
    unpack_row,
    row_key,
    get_shuffle_partitions,
    pack_row,
)
from headwire.llm.stretches import split_into_segments
from headwire.llm.suffix_array import mark_repeated_positions
from headwire.operators.skew import dimension_join, salted_join, split_by_keys
from headwire.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

MIN_LENGTH = 400
_SEGMENTS_PER_BLOCK = 3_000

# An anchor is hot if it has more segments than the per-partition average, clamped to these bounds.
_NEVER_CROWDED, _ALWAYS_CROWDED = 500, 8_000
_SPLIT_FACTOR = 8


def with_repeated_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_anchor_stretches: int = _ALWAYS_CROWDED,
) -> DataFrame:
    """Add ``spans``, the maximal UTF-8 byte ranges ``[start, end)`` of ``text`` covered by
    substrings of ``min_length`` bytes that occur more than once in the corpus.

    All occurrences are marked, including the first, overlapping ones and those within a single
    document. Matches never cross document boundaries. Null, empty and short texts have no spans.
    Duplicate rows count as repeats, and ``doc_id`` may be null or non-unique. Texts may be any
    length, and empty input gives empty output. An existing ``spans`` column is replaced; other
    columns pass through unchanged.

    ``max_anchor_stretches`` caps the segments per anchor to bound task memory. It never affects
    the result.
    """
    return unpack_row(
        _find_spans(docs, min_length, max_anchor_stretches), spans=col("spans")
    )


def remove_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove the spans found by :func:`with_repeated_spans` from ``text``.

    Characters only partly covered by a span are kept. Documents whose entire text is removed are
    dropped, while those that were already null or empty are kept. Other columns are unchanged.
    """

    def strip_spans(data: Column) -> Column:
        aligned_spans = transform(
            "spans", lambda span: _align_to_char_boundaries(data, span)
        )
        return remove_spans(data, aligned_spans).cast("string")

    text = col("row.text")
    first_span = get("spans", 0)
    is_fully_repeated = coalesce(
        first_span["end"] - first_span["start"] == octet_length(text), lit(False)
    )
    remaining = when(first_span.isNull(), text).otherwise(
        let(text.cast("binary"), strip_spans)
    )
    retained = _find_spans(docs, min_length, _ALWAYS_CROWDED).where(~is_fully_repeated)
    return unpack_row(
        retained.select(col("row").withField("text", remaining).alias("row"))
    )


def _find_spans(docs: DataFrame, length: int, max_anchor_stretches: int) -> DataFrame:
    """Return each input ``row`` with its ``spans``. Rows with no shared anchor skip all shuffles."""
    if length < 16:
        raise ValueError("A repeat must have at least 16 bytes.")
    limit_arrow_batch_bytes(docs.sparkSession)
    candidates, metrics = materialize_with_metrics(
        _find_shared_anchor_segments(docs, length),
        total=count("*"),
        largest=zeroifnull(F.max("size")),
        n_rows=approx_count_distinct(xxhash64(*ROW_KEY)),
    )
    keyed = docs.select(*row_key("text"), pack_row())
    matched, unmatched = split_by_keys(keyed, candidates, ROW_KEY, metrics["n_rows"])

    segments_per_partition = metrics["total"] // get_shuffle_partitions(
        docs.sparkSession
    )
    hot_threshold = min(
        max_anchor_stretches, max(_NEVER_CROWDED, segments_per_partition)
    )
    to_sort = [
        _attach_segment_bytes(matched, candidates.where(col("size") <= hot_threshold))
    ]
    spans = []
    if metrics["largest"] > hot_threshold:
        hot = candidates.where(col("size") > hot_threshold)
        hot_rows, _ = split_by_keys(keyed, hot, ROW_KEY, metrics["n_rows"])
        for rebalanced, duplicate_spans in _split_hot_anchors(
            _attach_segment_bytes(hot_rows, hot), length, hot_threshold
        ):
            to_sort.append(rebalanced)
            spans.append(duplicate_spans)

    partitioned = reduce(DataFrame.unionByName, to_sort).repartition("anchor")
    marked = partitioned.sortWithinPartitions("anchor").mapInArrow(
        partial(_mark_repeats, length=length),
        "id_key long, content_key long, start long, end long",
    )
    spans_per_row = (
        reduce(DataFrame.unionByName, spans, marked)
        .groupBy(ROW_KEY)
        .agg(collect_set(struct("start", "end")).alias("spans"))
    )
    with_spans = matched.join(spans_per_row, ROW_KEY, "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    return with_spans.select(
        "row", _merge_spans(coalesce("spans", array())).alias("spans")
    )


def _find_shared_anchor_segments(docs: DataFrame, length: int) -> DataFrame:
    """Return segments with a non-unique anchor, without bytes. ``size`` is the anchor's frequency."""
    segment_array = split_into_segments(col("text"), length, length // _SPLIT_FACTOR)
    segments, n_segments = materialize_with_count(
        docs.select(*row_key("text"), inline(segment_array))
    )
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum(1 + col("recurs").cast("int")).alias("size")
    )
    shared_anchors = materialize(anchor_counts.where("size > 1"))
    return salted_join(segments, shared_anchors, ["anchor"], "inner", n_segments)


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove ``spans`` from the binary ``data``. The spans must be sorted and disjoint."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(data).cast("long"))
    gaps = zip_with(starts, ends, lambda a, b: data.substr(a + 1, b - a).cast("string"))
    return array_join(gaps, "").cast("binary")


def _align_to_char_boundaries(data: Column, span: Column) -> Column:
    def nearest_boundary(position: Column, step: int) -> Column:
        def is_boundary(offset: Column) -> Column:
            return ~data.substr(offset + 1, lit(1)).between(lit(b"\x80"), lit(b"\xbf"))

        boundaries = F.filter(sequence(position, position + 3 * step), is_boundary)
        return coalesce(get(boundaries, 0), position)

    start = nearest_boundary(span["start"], 1)
    end = nearest_boundary(span["end"], -1)
    return struct(start.alias("start"), end.alias("end"))


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans.

    With starts and ends sorted independently, any gap lies between end i and start i + 1.
    """

    def merge_sorted(endpoints: Column) -> Column:
        starts = endpoints["starts"]
        ends = endpoints["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (get(ends, i - 1) < start)
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: struct(a.alias("start"), b.alias("end")),
        )

    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    return let(struct(starts.alias("starts"), ends.alias("ends")), merge_sorted)


def _explode_segments(data: Column, segments: Column, base_offset: Column) -> Column:
    """Return one row per segment of ``data``, which starts at ``base_offset`` in its document."""

    def extract_segment(text_bytes: Column, segment: Column) -> Column:
        return struct(
            (base_offset + segment["start"]).cast("long").alias("start"),
            segment["anchor"].alias("anchor"),
            text_bytes.substr(segment["start"] + 1, segment["n_bytes"]).alias("data"),
        )

    return inline(
        let(
            data,
            lambda text_bytes: transform(
                segments, lambda s: extract_segment(text_bytes, s)
            ),
        )
    )


def _attach_segment_bytes(rows: DataFrame, segments: DataFrame) -> DataFrame:
    segment_set = collect_set(struct("start", "n_bytes", "anchor")).alias("wanted")
    joined = rows.join(segments.groupBy(ROW_KEY).agg(segment_set), ROW_KEY)
    data = col("row.text").cast("binary")
    return joined.select(*ROW_KEY, _explode_segments(data, col("wanted"), lit(0)))


def _split_hot_anchors(
    hot_segments: DataFrame, length: int, hot_threshold: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Split hot anchors iteratively, yielding rebalanced segments and duplicate spans each round.

    Two copies of each identical segment are kept per salt, which is enough to detect the repeat.
    Further copies are emitted as spans without suffix sorting. The retained segments are split
    again using progressively longer anchors, up to a full window.
    """
    salt = pmod(
        F.hash(*ROW_KEY, "start"),
        lit(get_shuffle_partitions(hot_segments.sparkSession)),
    )
    copy_no = row_number().over(
        Window.partitionBy("data", "salt").orderBy(*ROW_KEY, "start")
    )
    end = (col("start") + F.length("data")).alias("end")
    slack = length
    while True:
        numbered = materialize(
            hot_segments.withColumn("salt", salt).withColumn("copy_no", copy_no)
        )
        duplicate_spans = numbered.where("copy_no > 2").select(*ROW_KEY, "start", end)
        retained = numbered.where("copy_no <= 2").drop("salt", "copy_no")
        if not slack:
            yield retained, duplicate_spans
            return

        slack //= _SPLIT_FACTOR
        resegmented = retained.withColumn(
            "finer", split_into_segments(col("data"), length, length - slack)
        )
        exploded = _explode_segments(col("data"), col("finer"), col("start"))
        subsegments = materialize(resegmented).select(*ROW_KEY, exploded)
        anchor_counts = subsegments.groupBy("anchor").count()
        hot_anchors, n_hot_anchors = materialize_with_count(
            anchor_counts.where(col("count") > hot_threshold)
        )
        yield dimension_join(
            subsegments, hot_anchors, ["anchor"], "left_anti", n_hot_anchors
        ), duplicate_spans
        if not n_hot_anchors:
            return
        hot_segments = dimension_join(
            subsegments, hot_anchors, ["anchor"], "left_semi", n_hot_anchors
        )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch segments so that no anchor spans two blocks. The input must be sorted by anchor."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) > _SEGMENTS_PER_BLOCK:
            anchors = buffer["anchor"].to_numpy()
            split_index = np.searchsorted(
                anchors, anchors[_SEGMENTS_PER_BLOCK], "right"
            )
            if split_index == len(buffer):
                break
            yield buffer[:split_index]
            buffer = buffer[split_index:]
    if buffer:
        yield buffer


def _mark_repeats(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for block in _rebatch_by_anchor(batches):
        ((data, bounds),) = chunks(block["data"], block.nbytes)
        segment_index, offset = expand_run_lengths(np.diff(bounds) - length + 1)
        is_repeated = mark_repeated_positions(
            data, bounds[segment_index] + offset, length
        )
        starts, ends = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )
        segment_index = np.searchsorted(bounds, starts, "right") - 1
        shift = block["start"].to_numpy()[segment_index] - bounds[segment_index]
        keys = {name: block[name].take(segment_index) for name in ROW_KEY}
        yield pa.record_batch(
            keys | {"start": starts + shift, "end": ends + shift + length - 1}
        )

"""Detect documents that contain exact or near-exact copies of benchmark items.

Texts are normalised to case-folded words separated by single spaces, so matching ignores case, punctuation and
layout. Long items are split into overlapping passages so that partial copies are detected too. Passages are broadcast
in blocks of bounded size; the corpus is scanned once per block and never shuffled.

Documents require `doc_id` and `text`, and benchmark items require `item_id` and `text`; other columns are ignored.
Null and empty texts never match. Rows with the same id are treated as one document or item with multiple texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    length,
    lit,
    sequence,
    struct,
    substring,
)

from platewatch.llm.batches import (
    Columns,
    map_slices,
    sanitize_text,
    with_arrow_columns,
)
from platewatch.llm.characters import UTF_32
from platewatch.llm.qgram_filter import PassageFinder, normalise
from platewatch.llm.tables import filter_documents
from platewatch.operators.rows import create_small_df
from platewatch.session import materialize

_LEAK_SCHEMA = "doc_id bigint, item_id bigint, edits int, start bigint, stop bigint"


@dataclass(frozen=True)
class LeakSettings:
    """Leak detection settings. A passage matches if the edit distance is at most `edit_percent` percent of its length.

    Items longer than `passage_chars` are split into passages of that length with at least 50% overlap. Items
    shorter than `min_chars` are skipped because they occur in clean text by chance. `block_passages` limits the
    broadcast size and does not affect results.
    """

    edit_percent: int = 10
    passage_chars: int = 200
    min_chars: int = 30
    block_passages: int = 10_000

    def __post_init__(self) -> None:
        if (
            not 0 <= self.edit_percent < 50
            or not 2 <= self.min_chars <= self.passage_chars
        ):
            raise ValueError(
                "edit_percent must be below 50, and min_chars from 2 to passage_chars"
            )


@dataclass(frozen=True)
class _PassageBlock:
    """A block of passages and their item ids. Each Python worker builds its own search index."""

    item_ids: tuple[int | None, ...]
    passages: tuple[str, ...]
    edit_percent: int

    @cached_property
    def finder(self) -> PassageFinder:
        return PassageFinder(self.passages, self.edit_percent)


def build_benchmark_passages(
    benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return the distinct pairs of `item_id` and normalised `passage` to search for."""

    def normalise_texts(texts: pa.Array) -> Columns:
        code_points, offsets, _ = normalise(texts)
        return [
            [
                part.tobytes().decode(UTF_32).rstrip(" ")
                for part in np.split(code_points, offsets[1:-1])
            ]
        ]

    items = with_arrow_columns(
        benchmark.select("item_id", "text"),
        sanitize_text("text"),
        normalise_texts,
        "text string",
    )
    max_offset = greatest(length("text") - settings.passage_chars, lit(0))
    n_steps = ceil(2 * max_offset / settings.passage_chars)
    start = floor(col("step") * max_offset / greatest(n_steps, lit(1))).cast("int") + 1
    return (
        items.filter(length("text") >= settings.min_chars)
        .withColumn("step", explode(sequence(lit(0), n_steps)))
        .select(
            "item_id", substring("text", start, settings.passage_chars).alias("passage")
        )
        .distinct()
    )


def _iter_passage_blocks(
    benchmark: DataFrame, settings: LeakSettings
) -> Iterator[_PassageBlock]:
    """Iterate over passages in blocks of `block_passages`, fetching one block to the driver at a time."""
    passages = materialize(build_benchmark_passages(benchmark, settings))
    rows: Iterator[Row] = passages.repartition(
        passages.count() // settings.block_passages + 1
    ).toLocalIterator()
    return (
        _PassageBlock(*zip(*block), settings.edit_percent)
        for block in batched(rows, settings.block_passages)
    )


def _find_block_leaks(texts: DataFrame, block: _PassageBlock) -> DataFrame:
    broadcast_block = texts.sparkSession.sparkContext.broadcast(block)

    def search_batch(batch: pa.RecordBatch) -> Columns:
        matches = broadcast_block.value.finder.find(batch["text"])
        item_ids = [
            broadcast_block.value.item_ids[passage_index]
            for passage_index in matches.passages.tolist()
        ]
        return (
            batch["doc_id"].take(matches.texts),
            item_ids,
            matches.edits,
            matches.starts,
            matches.stops,
        )

    leaks = materialize(map_slices(texts, "text", search_batch, _LEAK_SCHEMA))
    broadcast_block.unpersist()
    return leaks


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per `doc_id` and leaked `item_id`, with the `edits`, `start` and `stop` of the closest match.

    `start` and `stop` are zero-based code point offsets into the original document text, with `stop` exclusive.
    Ties on `edits` are broken by the earliest span.
    """
    texts = documents.select("doc_id", sanitize_text("text").alias("text"))
    leaks = create_small_df(documents.sparkSession, [], _LEAK_SCHEMA)
    for block in _iter_passage_blocks(benchmark, settings):
        leaks = leaks.union(_find_block_leaks(texts, block))
    closest_match = F.min(struct("edits", "start", "stop")).alias("closest")
    return (
        leaks.groupBy("doc_id", "item_id")
        .agg(closest_match)
        .select("doc_id", "item_id", "closest.*")
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per `doc_id` with a `contaminated` flag, the leaked item count (`n_items`) and `min_edits`."""
    leaks = find_leaks(documents, benchmark, settings).select("doc_id", "edits")
    return (
        leaks.unionByName(documents.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            (count("edits") > 0).alias("contaminated"),
            count("edits").alias("n_items"),
            F.min("edits").alias("min_edits"),
        )
    )


def _drop_block_matches(documents: DataFrame, block: _PassageBlock) -> DataFrame:
    broadcast_block = documents.sparkSession.sparkContext.broadcast(block)

    def is_clean(texts: pa.Array) -> Columns:
        return [
            np.bincount(
                broadcast_block.value.finder.find(texts).texts, minlength=len(texts)
            )
            == 0
        ]

    return filter_documents(
        documents,
        lambda df: with_arrow_columns(
            df, sanitize_text("text"), is_clean, "is_clean boolean"
        ).filter("is_clean"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop rows whose text contains a benchmark passage, preserving the schema. Rows are evaluated independently."""
    for block_index, block in enumerate(_iter_passage_blocks(benchmark, settings)):
        documents = _drop_block_matches(
            materialize(documents) if block_index else documents, block
        )
    return documents

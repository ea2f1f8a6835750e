"""Mix sources to target weights, both overall and within every shard.

The mix consists of blocks with a fixed word count. Sainte-Laguë apportionment assigns each
successive block to the source with the highest quotient. A shard is a fixed number of consecutive
blocks, so it has an integer quota per source. Each source fills its quotas from its *stream*: its
documents in seeded shuffle order, repeated for multiple epochs if needed and split into blocks. As
a result, no document repeats until all others in its source have been used, and only a source's
last document can be partially allocated. The mixed corpus includes or drops that document whole.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    asc_nulls_last,
    broadcast,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)

from curbledger.llm.apportionment import allocate_capped_shares, apportion_sainte_lague
from curbledger.llm.batches import Words, iter_text_slices
from curbledger.llm.corpus import (
    DOC_KEY,
    nest_with_doc_key,
    text_or_empty,
    unnest_with_results,
)
from curbledger.operators.joins import lookup_join
from curbledger.operators.scans import with_running_total
from curbledger.session import get_shuffle_partitions
from curbledger.storage.scratch import materialize

# Sources are a bounded, user-weighted list, so one row per source is collected and broadcast.
MAX_SOURCES = 100_000

# Takes the source names sorted by code point, nulls last, and returns a weight for each.
SourceWeightFn = Callable[[list[str | None]], Sequence[float]]

SOURCES_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "source_no": pa.int64(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "source_taken": pa.int64(),
    }
)


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``share`` of the corpus's words, each used up to ``max_epochs`` times."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 64
    shard_blocks: int = 2**16
    seed: int = 0


def _sized(docs: DataFrame) -> DataFrame:
    """Return each row's ``DOC_KEY``, ``doc_id`` and ``source``, with its word count as ``size``."""

    @arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    Words.of(texts[text_slice]).counts
                    for text_slice in iter_text_slices(texts)
                ]
            )
        )

    word_count = count_words(text_or_empty("row.text")).alias("size")
    return materialize(
        nest_with_doc_key(docs).select(*DOC_KEY, "row.doc_id", "row.source", word_count)
    )


class MixPlan:
    """Plan for mixing ``docs`` by their ``source`` column. Building it scans all texts once.

    A null source is treated as a separate source. Documents with no words are never selected.
    Duplicate rows all count and are sampled identically. See ``corpus`` for other edge cases. The
    mix is deterministic for a given seed, regardless of input partitioning.
    """

    def __init__(
        self,
        docs: DataFrame,
        weight_fn: SourceWeightFn,
        settings: MixSettings = MixSettings(),
    ):
        self.docs = docs
        self.settings = settings
        self._sized = _sized(docs)
        totals = self._sized.groupBy("source").agg(expr("sum(size) AS words"))
        source_rows = (
            totals.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
        )
        if len(source_rows) > MAX_SOURCES:
            raise ValueError(
                f"there are more than {MAX_SOURCES} sources; group them first"
            )
        names = [row.source for row in source_rows]
        sizes = np.int64([row.words for row in source_rows])
        max_words = settings.max_epochs * sizes
        targets = allocate_capped_shares(
            np.float64(weight_fn(names)), settings.share * sizes.sum(), max_words
        )
        self._targets = targets
        self._most_blocks = -(-max_words // settings.block_words)
        self._blocks = round(targets.sum() / settings.block_words)
        self.shards = math.ceil(self._blocks / settings.shard_blocks)
        allocated_blocks = apportion_sainte_lague(
            targets, self._blocks, self._most_blocks
        )
        allocated_words = np.minimum(allocated_blocks * settings.block_words, max_words)
        sources = pa.table(
            [names, np.arange(len(names)), sizes, targets, allocated_words],
            SOURCES_SCHEMA,
        )
        self._sources = broadcast(docs.sparkSession.createDataFrame(sources))

    def quotas(self) -> DataFrame:
        """Return the ``blocks`` quota and ``first_block`` stream offset per shard and source."""
        targets = self._targets
        max_blocks = self._most_blocks
        total_blocks = self._blocks
        shard_blocks = self.settings.shard_blocks

        def apportion(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in (
                shard for batch in batches for shard in batch["id"].to_pylist()
            ):
                starts, ends = (
                    apportion_sainte_lague(
                        targets,
                        min(num_shards * shard_blocks, total_blocks),
                        max_blocks,
                    )
                    for num_shards in (shard, shard + 1)
                )
                source_ids = np.flatnonzero(ends > starts)
                columns = [
                    np.full(len(source_ids), shard),
                    source_ids,
                    starts[source_ids],
                    (ends - starts)[source_ids],
                ]
                yield pa.record_batch(
                    columns, ["shard", "source_no", "first_block", "blocks"]
                )

        shard_ids = self.docs.sparkSession.range(self.shards)
        schema = "shard long, source_no long, first_block long, blocks long"
        return shard_ids.mapInArrow(apportion, schema).join(self._sources, "source_no")

    def _with_sources(self, df: DataFrame) -> DataFrame:
        join_condition = df["source"].eqNullSafe(self._sources["source"])
        return df.join(self._sources, join_condition).drop(self._sources["source"])

    def pieces(self) -> DataFrame:
        """Return the word range (``start``, ``words``) used per document, ``shard`` and ``epoch``.

        A document's duplicate ``rows`` are treated as one concatenated text. Documents and quotas
        are both ranges within a stream, so they are matched with a binned range join. Each bin
        (``stripe``) is about as wide as the source's average quota.
        """
        block_words = self.settings.block_words
        chunk_bits = get_shuffle_partitions(self.docs.sparkSession).bit_length()
        shuffle_hash = xxhash64(lit(self.settings.seed), *DOC_KEY).alias("draw")
        deduplicated = self._sized.filter("size > 0").groupBy(*self._sized.columns)
        documents = self._with_sources(deduplicated.agg(expr("count(*) AS rows")))
        with_sort_key = documents.withColumn("turn", struct(shuffle_hash, *DOC_KEY))
        streams = with_running_total(
            with_sort_key.withColumn("length", expr("size * rows")),
            "length",
            "through",
            group=["source_no"],
            chunk=f"shiftright(turn.draw, {64 - chunk_bits})",
            order="turn",
        )
        bin_width = f"(source_taken div {max(self.shards, 1)} + {block_words})"

        def explode_bins(df: DataFrame, begin_col: str, end_col: str) -> DataFrame:
            bins = expr(
                f"sequence({begin_col} div {bin_width}, ({end_col} - 1) div {bin_width})"
            )
            return df.withColumn("stripe", explode(bins))

        doc_ranges = (
            streams.selectExpr(
                "*", f"explode(sequence(0, {self.settings.max_epochs - 1})) epoch"
            )
            .selectExpr(
                "*", "epoch * source_size + through AS end", "end - length AS begin"
            )
            .filter("begin < source_taken")
        )
        quota_ranges = self.quotas().selectExpr(
            "*",
            f"first_block * {block_words} AS due_begin",
            f"due_begin + blocks * {block_words} AS due_end",
        )
        quota_ranges = explode_bins(quota_ranges, "due_begin", "due_end").select(
            "source_no", "stripe", "shard", "due_begin", "due_end"
        )
        joined = lookup_join(
            explode_bins(doc_ranges, "begin", "end"),
            quota_ranges,
            ["source_no", "stripe"],
            "inner",
        )
        deduplicated = joined.filter(
            f"greatest(begin, due_begin) div {bin_width} = stripe"
        )
        return deduplicated.selectExpr(
            *DOC_KEY,
            "doc_id",
            "source",
            "source_no",
            "size",
            "rows",
            "shard",
            "epoch",
            "greatest(due_begin - begin, 0) AS start",
            "least(end, due_end) - greatest(begin, due_begin) AS words",
        ).filter("words > 0")

    def _with_taken(self, df: DataFrame, how: str) -> DataFrame:
        join_keys = [*DOC_KEY, "source_no"]
        allocations = (
            self.pieces()
            .groupBy(*join_keys)
            .agg(expr("sum(words) div max(rows) AS taken"), expr("max(size) AS whole"))
        )
        return lookup_join(self._with_sources(df), allocations, join_keys, how)

    def report(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, source ``target`` and ``taken``."""
        return self._with_taken(self._sized, "left").selectExpr(
            "doc_id", "size", "source_size", "target", "coalesce(taken, 0) AS taken"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with one full-text copy of a row for each time it is selected.

        A source's last document is included if at least half of it is allocated. The source's word
        count therefore differs from ``report`` by at most half of that document, including its
        duplicate rows.
        """
        selected = self._with_taken(
            nest_with_doc_key(self.docs).select("*", "row.source"), "inner"
        )
        num_copies = expr("int((2 * taken + whole) div (2 * whole))")
        return unnest_with_results(
            selected.withColumn("use", explode(array_repeat(lit(0), num_copies)))
        )

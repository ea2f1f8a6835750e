"""Deduplicate repeated runs of lines, such as footers, licences and quoted posts."""

import re
from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    isnotnull,
    lit,
    md5,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from curbledger.llm.corpus import (
    DOC_KEY,
    WORD_PATTERN,
    nest_with_doc_key,
    text_or_empty,
    unnest_with_results,
)
from curbledger.llm.suffix_array import BLOCK_SLOTS, find_longest_previous_factors
from curbledger.operators.joins import lookup_join
from curbledger.storage.scratch import materialize, releasing_shuffles

RUN_TYPE = pa.struct([("start", pa.int32()), ("length", pa.int32())])
DEDUP_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("n_removed", pa.int64()), ("runs", pa.list_(RUN_TYPE))]
)


def _hash_lines(keyed_docs: DataFrame) -> DataFrame:
    """Return one row per line of each distinct document, with a 128-bit digest as ``symbol``."""
    lines = split(text_or_empty("row.text"), "\n")
    digests = transform(lines, lambda line: unhex(md5(line))).alias("digests")
    distinct_docs = materialize(
        keyed_docs.select(*DOC_KEY, digests).dropDuplicates(list(DOC_KEY))
    )
    return distinct_docs.select(
        *DOC_KEY, posexplode("digests").alias("place", "symbol")
    )


def _delete_runs(
    text: str, repeats: list[dict], min_lines: int, min_chars: int
) -> dict:
    lines = text.split("\n")
    cum_chars = list(accumulate(map(len, lines), initial=0))
    cum_nonblank = list(
        accumulate((bool(re.search(WORD_PATTERN, line)) for line in lines), initial=0)
    )
    keep_mask = [True] * len(lines)
    removed_runs = []
    last_stop = 0
    for repeat in repeats:
        start = repeat["start"]
        stop = repeat["start"] + repeat["length"]
        long_enough = (
            stop - start >= min_lines
            and cum_chars[stop] - cum_chars[start] >= min_chars
        )
        if (
            stop > last_stop
            and cum_nonblank[stop] > cum_nonblank[start]
            and long_enough
        ):
            delete_from = max(start, last_stop)
            keep_mask[delete_from:stop] = [False] * (stop - delete_from)
            removed_runs.append(repeat)
            last_stop = stop
    return {
        "text": "\n".join(compress(lines, keep_mask)),
        "n_removed": keep_mask.count(False),
        "runs": removed_runs,
    }


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 1,
    min_chars: int = 0,
    block_slots: int = BLOCK_SLOTS,
) -> DataFrame:
    """Remove every run of lines that also starts earlier in the corpus, unless it is all blank.

    Lines are split on ``\\n`` and compared exactly. "Earlier" means in a document with a smaller
    id, or at a lower line number in the same document; different texts with the same id are
    ordered by hash. Blank lines (empty or only ASCII whitespace) just separate paragraphs, so they
    are removed only as part of a duplicate run that contains words. Raise ``min_lines`` or
    ``min_chars`` to keep short runs. Runs are detected on the original input, and the first
    occurrence of every line is kept.

    Returns every row with its deduplicated ``text``, ``n_lines``, ``n_removed`` and
    ``removed_runs``, the maximal runs as zero-based ``(start, length)`` line ranges. Null text
    stays null; null and empty texts have zero lines. See ``corpus`` for other edge cases.
    """

    @arrow_udf(from_arrow_type(DEDUP_RESULT_TYPE))
    def delete_runs(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        results = [
            _delete_runs(text.as_py(), runs, min_lines, min_chars) if runs else None
            for text, runs in zip(texts, repeats.to_pylist())
        ]
        return pa.array(results, DEDUP_RESULT_TYPE)

    keyed_docs = nest_with_doc_key(docs)
    text = col("row.text")
    with releasing_shuffles(docs.sparkSession):
        repeats = find_longest_previous_factors(
            _hash_lines(keyed_docs.where(text != "")), block_slots
        )
        run = struct(col("place").alias("start"), col("repeat").alias("length"))
        sorted_runs = sort_array(collect_list(run))
        runs_by_doc = materialize(
            repeats.groupBy(*DOC_KEY).agg(sorted_runs.alias("repeats"))
        )
    affected_text = when(isnotnull("repeats"), text)
    deduplicated = lookup_join(keyed_docs, runs_by_doc, DOC_KEY).withColumn(
        "cut", delete_runs(affected_text, "repeats")
    )
    return unnest_with_results(
        deduplicated,
        text=coalesce("cut.text", text),
        n_lines=when(text != "", size(split(text, "\n"))).otherwise(0).cast("long"),
        n_removed=coalesce("cut.n_removed", lit(0)),
        removed_runs=coalesce("cut.runs", array()),
    )

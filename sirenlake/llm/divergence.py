"""Vocabulary divergence between the sources of a language, and each source's distinctive terms.

Spark counts terms and assigns vocabulary ids per language by descending frequency. Term ids are
partitioned into segments and sources into tiles. Each task loads one segment for two tiles as a
forest of hash-consed trees, and scores each source pair by traversing both trees together. Task
size is therefore bounded regardless of the size of a source, a language or the vocabulary.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenlake.llm import arrays
from sirenlake.llm.arrays import Texts
from sirenlake.llm.corpus import int_div, repartition_for_compute
from sirenlake.llm.count_trees import CountForest
from sirenlake.operators.frames import union_by_name, totals
from sirenlake.operators.lookup import Lookup
from sirenlake.operators.materialize import spool
from sirenlake.operators.ranking import top_per_group
from sirenlake.operators.running import running_total

# Probabilities are fixed-point integers, so results are exact and independent of summation order.
SCALE = 1_000_000_000

_COUNT_CHUNK_BYTES = 4 * 1024 * 1024
_TERM_COUNT_SCHEMA = "lang string, source string, term string, count long, docs long"
_PAIR_SCORE_SCHEMA = "lang string, one string, other string, value long"


def audit_sources(
    docs: DataFrame,
    *,
    min_docs: int = 10,
    smoothing: int = 2,
    top_terms: int = 10,
    segment_terms: int = 16_384,
    tile_sources: int = 64,
) -> DataFrame:
    """Compare each `source` with the other sources in its `lang`, and with the language overall.

    A term is a run of lowercased ASCII letters and non-ASCII characters. A language's vocabulary is
    the V terms that occur in at least `min_docs` of its documents. For a source or language with N
    occurrences of those terms, each has probability p = 1 + floor(SCALE * (count + smoothing) /
    (N + smoothing * V)). The distance between two probabilities is floor((p - q)**2 / (p + q)),
    and its sum over all terms is the triangular discrimination.

    Returns `lang`, `source`, `part`, `item`, `value` and `rank`. For part 'pair', the item is
    another source and the value is that sum. For part 'term', the item is one of the `top_terms`
    overrepresented in the source relative to its language. Rows are ranked by descending value,
    with ties broken by item in UTF-8 order.

    A null text, language or source is treated as ''. Sources without terms are still compared, and
    all values are 0 for a language with an empty vocabulary. Texts are never truncated, and rows
    are not deduplicated. Other columns are ignored, and empty input gives empty output.
    `segment_terms` and `tile_sources` only bound task size and do not affect the results.
    """
    texts = docs.select("text", "lang", "source").fillna("")
    grouped = texts.mapInArrow(_count_terms, _TERM_COUNT_SCHEMA).groupBy(
        "lang", "source", "term"
    )
    counts, _ = spool(grouped.agg(*totals("count", "docs")))

    vocabulary, _ = spool(_build_vocabulary(counts, min_docs))
    vocab_counts, _ = spool(counts.drop("docs").join(vocabulary, ["lang", "term"]))
    groups = Lookup.of(_compute_group_stats(counts, vocab_counts))
    term_stats = groups.join(
        vocab_counts.withColumn("group", F.struct("lang", "source"))
    )

    pairs = _score_source_pairs(
        term_stats, groups.table, smoothing, segment_terms, tile_sources
    )
    group = ["lang", "source"]
    order = [F.desc("value"), "item"]
    ranked_pairs = running_total(pairs, F.lit(1), group=group, order=order, name="rank")
    ranked_terms = top_per_group(
        _score_terms(term_stats, smoothing), group, order, top_terms
    )
    parts = {
        "pair": ranked_pairs,
        "term": ranked_terms.withColumnRenamed("position", "rank"),
    }
    return union_by_name(
        df.withColumn("part", F.lit(part)) for part, df in parts.items()
    ).select("lang", "source", "part", "item", "value", F.col("rank").cast("int"))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield term and document frequencies per language and source for each chunk.

    Each group also emits an empty term with zero counts, so that groups without terms are retained.
    """
    for batch in arrays.iter_chunks(batches, _COUNT_CHUNK_BYTES):
        langs, sources = (
            pc.dictionary_encode(batch[name]).indices for name in ("lang", "source")
        )
        group_keys = langs.to_numpy().astype(np.int64) * len(batch) + sources.to_numpy()
        _, first_rows, groups = np.unique(
            group_keys, return_index=True, return_inverse=True
        )
        by_group = np.argsort(groups)
        terms, offsets = _tokenize(batch["text"].take(by_group))

        term_doc_keys = np.sort(
            terms.indices.to_numpy() * np.int64(len(batch))
            + arrays.offsets_to_segment_ids(offsets)
        )
        term_ids = term_doc_keys // len(batch)
        group_ids = groups[by_group][term_doc_keys % len(batch)]
        starts = np.flatnonzero(arrays.run_start_mask(term_ids, group_ids))
        run_offsets = np.append(starts, len(term_doc_keys))
        zeros = np.zeros(len(first_rows), np.int64)
        row_indices = np.append(first_rows[group_ids[starts]], first_rows)
        term_values = [
            terms.dictionary.take(term_ids[starts]),
            pa.repeat(b"", len(first_rows)),
        ]
        yield pa.record_batch(
            {
                "lang": batch["lang"].take(row_indices),
                "source": batch["source"].take(row_indices),
                "term": pa.concat_arrays(term_values).view(pa.string()),
                "count": np.append(np.diff(run_offsets), zeros),
                "docs": np.append(
                    arrays.segment_sums(
                        arrays.run_start_mask(term_doc_keys), run_offsets
                    ),
                    zeros,
                ),
            }
        )


def _tokenize(raw_texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded terms in order, and each text's offset into them."""
    texts = Texts.of(raw_texts).ascii_lower()
    in_term = (texts.data - np.uint8(ord("a")) < 26) | (texts.data >= 0x80)
    words = Texts(
        np.where(in_term, texts.data, np.uint8(ord(" "))), texts.bounds
    ).words()
    return pc.dictionary_encode(words.take(np.arange(len(words.starts)))), words.bounds


def _build_vocabulary(counts: DataFrame, min_docs: int) -> DataFrame:
    """Return the vocabulary terms with their `lang_count` and a zero-based `id`. Terms of equal
    frequency get adjacent ids, which is what allows subtrees to be shared."""
    terms = (
        counts.filter("docs > 0")
        .groupBy("lang", "term")
        .agg(F.sum("count").alias("lang_count"), *totals("docs"))
        .filter(F.col("docs") >= min_docs)
    )
    order = [F.desc("lang_count"), "term"]
    numbered = running_total(
        spool(terms)[0], F.lit(1), group=["lang"], order=order, name="id"
    )
    return numbered.selectExpr("lang", "term", "lang_count", "id - 1 AS id")


def _compute_group_stats(counts: DataFrame, vocab_counts: DataFrame) -> DataFrame:
    """Return each `group` with its zero-based `number` and its `total`, plus its language's
    `lang_total`, vocabulary size (`terms`) and source count (`sources`)."""
    by_source = union_by_name([vocab_counts, counts.filter("docs = 0")]).groupBy(
        "lang", "source"
    )
    by_source, _ = spool(
        by_source.agg(F.sum("count").alias("total"), F.max("id").alias("last_id"))
    )
    lang_stats = by_source.groupBy("lang").agg(
        F.sum("total").alias("lang_total"),
        F.zeroifnull(F.max("last_id") + 1).alias("terms"),
        F.count("*").alias("sources"),
    )
    numbered = running_total(
        by_source, F.lit(1), group=["lang"], order=["source"], name="number"
    )
    joined = Lookup.of(lang_stats).join(numbered)
    return joined.selectExpr(
        "struct(lang, source) AS group",
        "number - 1 AS number",
        "total",
        *lang_stats.columns[1:],
    )


def _score_terms(term_stats: DataFrame, smoothing: int) -> DataFrame:
    def smoothed_prob(count_col: str, total_col: str) -> Column:
        scaled = (F.col(count_col) + smoothing).cast("decimal(20, 0)") * SCALE
        return int_div(scaled, F.col(total_col) + smoothing * F.col("terms")) + 1

    probs = {
        "p": smoothed_prob("count", "total"),
        "q": smoothed_prob("lang_count", "lang_total"),
    }
    overrepresented = term_stats.withColumns(probs).filter("p > q")
    return overrepresented.selectExpr(
        "lang", "source", "term AS item", "(p - q) * (p - q) div (p + q) AS value"
    )


def _score_source_pairs(
    term_stats: DataFrame,
    groups: DataFrame,
    smoothing: int,
    segment_terms: int,
    tile_sources: int,
) -> DataFrame:
    """Sum the divergence over all segments for each ordered pair of sources in a language."""
    last_segment = int_div(F.greatest(F.col("terms") - 1, F.lit(0)), segment_terms)
    # Replicate each group to every segment, since it has probabilities even where it has no counts.
    group_rows = groups.withColumn(
        "segment", F.explode(F.sequence(F.lit(0), last_segment))
    )
    group_rows = group_rows.select(
        "group.*", "number", "sources", "segment", "total", "terms"
    )
    leaves = term_stats.select("lang", "number", "sources", "id", "count")
    leaves = leaves.withColumn("segment", int_div("id", segment_terms))

    source_tile = int_div("number", tile_sources)
    paired_tile = F.explode(
        F.sequence(F.lit(0), int_div(F.col("sources") - 1, tile_sources))
    )
    task_keys = "lang", "segment", "low", "high"
    task_rows = (
        union_by_name([group_rows, leaves])
        .filter("sources > 1")
        .withColumn("met", paired_tile)
        .withColumns(
            {"low": F.least(source_tile, "met"), "high": F.greatest(source_tile, "met")}
        )
        .drop("met", "sources")
    )

    def score_task(rows: pa.Table) -> pa.Table:
        return _score_segment(rows, smoothing, segment_terms, tile_sources)

    scores = (
        repartition_for_compute(task_rows, *task_keys)
        .groupBy(*task_keys)
        .applyInArrow(score_task, _PAIR_SCORE_SCHEMA)
    )
    pair_totals, _ = spool(scores.groupBy("lang", "one", "other").agg(*totals("value")))
    both_directions = (
        "inline(array((one AS source, other AS item), (other AS source, one AS item)))"
    )
    return pair_totals.selectExpr("lang", both_directions, "value")


def _score_segment(
    rows: pa.Table, smoothing: int, segment_terms: int, tile_sources: int
) -> pa.Table:
    """Compute one segment's divergence for every pair with one source from each of two tiles."""
    groups = rows.filter(pc.is_null(rows["id"])).sort_by("number").to_pylist()
    leaves = rows.filter(pc.is_valid(rows["id"]))
    task = groups[0]
    first_id = task["segment"] * segment_terms
    source_ids = [group["number"] for group in groups]
    matrix = np.zeros(
        (len(groups), min(task["terms"] - first_id, segment_terms)), np.int64
    )
    indices = (
        np.searchsorted(source_ids, leaves["number"].to_numpy()),
        leaves["id"].to_numpy() - first_id,
    )
    matrix[indices] = leaves["count"].to_numpy()
    forest = CountForest.of(matrix)

    # Use Python integers to avoid overflow; only one is needed per distinct count.
    scaled = (forest.counts.astype(object) + smoothing) * SCALE
    denominators = [group["total"] + smoothing * task["terms"] for group in groups]
    probs = [
        (scaled // denominator + 1).astype(np.int64) for denominator in denominators
    ]

    def compute_distances(
        left: int, right: int, left_indices: np.ndarray, right_indices: np.ndarray
    ) -> np.ndarray:
        p = probs[left][left_indices]
        q = probs[right][right_indices]
        return (p - q) ** 2 // (p + q)

    tiles = [source_id // tile_sources for source_id in source_ids]
    return pa.Table.from_pylist(
        [
            {
                "lang": task["lang"],
                "one": groups[left]["source"],
                "other": groups[right]["source"],
                "value": forest.total(
                    left, right, partial(compute_distances, left, right)
                ),
            }
            for left, right in combinations(range(len(groups)), 2)
            if (tiles[left], tiles[right]) == (task["low"], task["high"])
        ],
        pa.schema(
            {
                **dict.fromkeys(("lang", "one", "other"), pa.string()),
                "value": pa.int64(),
            }
        ),
    )

"""Remove exact and near-duplicate lines across a corpus using only DataFrame operations.

Candidate pairs are generated by blocking on fingerprints and verified by edit distance. Candidate
search shuffles only numeric columns; text is fetched only for the lines that need verification.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenlake.llm.corpus import (
    shuffle_cleanup,
    repartition_for_compute,
    text_compression,
    unique_column_name,
)
from sirenlake.llm.edit_similarity import find_similar_pairs, within_edits
from sirenlake.llm.groups import connected_components, extend_components, with_component
from sirenlake.llm.line_blocks import generate_candidates
from sirenlake.llm.line_crowds import (
    is_unresolved_pair,
    select_leader_pairs,
    build_unresolved_bundles,
)
from sirenlake.llm.line_forms import normalize_lines
from sirenlake.llm.line_prints import Fingerprinter, line_digest
from sirenlake.operators.frames import count_by, union_by_name, with_pushdown_barrier
from sirenlake.operators.lookup import Lookup
from sirenlake.operators.materialize import (
    as_lookup,
    discarding_spools,
    spool,
    spool_with_metrics,
)

_MIN_CHARS_PER_PASS = 128 * 1024 * 1024


def dedup_lines(
    docs: DataFrame,
    *,
    min_similarity: float = 0.8,
    fingerprints: int = 4,
    counted: bool = True,
) -> DataFrame:
    """Deduplicate similar lines, keeping each group's first occurrence by `doc_id` and position.

    Lines are normalized to lowercase runs of letters and digits, separated by single spaces. Two
    lines match only if `1 - edit_distance / max_length` is at least `min_similarity`, so there are
    no false positives. Exact duplicates, and near-duplicates of up to 14 characters, are always
    found. Longer pairs are nearly always found if they differ by whole words or by one letter in
    twenty, but are usually missed if most words contain a typo. Increasing `fingerprints` improves
    recall on long lines at a proportional cost.

    Returns every row of `docs` with deduplicated `text`. If `counted` is set, adds `n_lines` and
    `n_removed_lines`, overwriting existing columns with those names. Lines without a letter or digit
    are always kept. Null text stays null and has zero lines. Very long lines are compared in full:
    in linear time if clearly similar, in quadratic time if only partly similar. Rows with a null
    `doc_id` pass through unchanged and affect no other rows. Rows sharing a `doc_id` are treated as
    copies of one document and have the same lines removed. Empty input produces empty output.
    """
    fingerprinter = Fingerprinter(1 - Fraction(f"{min_similarity:.8f}"), fingerprints)
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    spark = docs.sparkSession
    with shuffle_cleanup(spark), text_compression(spark), discarding_spools(spark):
        line_index, metrics = spool_with_metrics(
            _build_line_index(texts), size=F.sum(F.octet_length("form"))
        )
        normalized_lines = line_index.filter("form IS NOT NULL").select(
            "line", "form", "copies"
        )
        with discarding_spools(spark) as outer_scope:
            pairs, oversized_members = (
                outer_scope.run(spool, rows)[0]
                for rows in generate_candidates(normalized_lines, fingerprinter)
            )

        verifier = _EditDistanceVerifier(
            normalized_lines.drop("copies"), metrics["size"] or 0, fingerprinter
        )
        leader_pairs, _ = spool(
            select_leader_pairs(pairs, oversized_members, fingerprinter)
        )
        groups = connected_components(verifier.of_pairs(leader_pairs))
        pairs = pairs.join(leader_pairs, ["src", "dst"], "left_anti")
        bundles, num_bundle_rows = spool(
            build_unresolved_bundles(pairs, oversized_members, groups, fingerprinter)
        )
        if num_bundle_rows:
            groups = extend_components(groups, verifier.of_bundles(bundles))
        return _remove_lines(
            docs,
            _find_duplicate_positions(line_index.filter("doc_id IS NOT NULL"), groups),
            counted,
        )


def _build_line_index(texts: DataFrame) -> DataFrame:
    """Index each `line` that contains a word: one row with its normalized `form` and number of
    `copies`, plus one row per occurrence with its `doc_id` and `position`."""
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("position", "raw")
    )
    lines = with_pushdown_barrier(
        lines, {"normal": normalize_lines(F.col("raw"))}
    ).filter("normal <> ''")
    entries = lines.withColumn("line", line_digest(F.col("normal")))
    entries = entries.withColumn("is_form", F.explode(F.lit([True, False]))).selectExpr(
        "line",
        "IF(is_form, normal, NULL) AS form",
        "IF(is_form, NULL, doc_id) AS doc_id",
        "IF(is_form, NULL, position) AS position",
    )
    return count_by(entries, *entries.columns, name="copies")


@dataclass(frozen=True)
class _EditDistanceVerifier:
    """Verifies candidates against `forms` (`size` bytes in total), returning edges (`src`, `dst`)."""

    forms: DataFrame
    size: int
    printer: Fingerprinter

    def of_pairs(self, pairs: DataFrame) -> DataFrame:
        """Verify candidate pairs given as `src`, `dst` and the greater `length`."""
        text_lookup = self._fetched(
            pairs.selectExpr("explode(array(src, dst)) AS line")
        )
        max_edits = self.printer.allowed_edits(F.col("length"))

        def verify_batch(batch: DataFrame) -> DataFrame:
            with_src_text = text_lookup.named("src", "one").join(
                repartition_for_compute(batch, "src", "dst")
            )
            with_both_texts = text_lookup.named("dst", "other").join(with_src_text)
            return within_edits(
                with_both_texts.withColumn("allowed", max_edits)
            ).select("src", "dst")

        [total_chars] = pairs.agg(F.sum("length")).first()
        return self._in_passes(verify_batch, pairs, ["dst", "src"], total_chars or 0)

    def of_bundles(self, bundles: DataFrame) -> DataFrame:
        """Verify bundled pairs, shuffling each text once per bundle rather than once per pair."""
        text_lookup = self._fetched(bundles.select("line"))
        max_edits = self.printer.allowed_edits(F.length("form"))

        def verify_batch(batch: DataFrame) -> DataFrame:
            rows = text_lookup.join(batch).withColumn("allowed", max_edits)
            return find_similar_pairs(rows, is_unresolved_pair(self.printer))

        [total_chars] = bundles.agg(F.sum("length")).first()
        return self._in_passes(verify_batch, bundles, ["bundle"], total_chars)

    def _fetched(self, lines: DataFrame) -> Lookup:
        return Lookup.of(Lookup.of(lines.distinct()).join(self.forms).distinct())

    def _in_passes(
        self,
        verify_batch: Callable[[DataFrame], DataFrame],
        rows: DataFrame,
        key: list[str],
        total_chars: int,
    ) -> DataFrame:
        """Verify `rows` in passes, limiting each shuffle to about half the size of `forms`."""
        num_passes = total_chars // max(self.size // 2, _MIN_CHARS_PER_PASS) + 1
        pass_index = F.pmod(F.xxhash64(*key), F.lit(num_passes))
        return union_by_name(
            spool(verify_batch(rows.filter(pass_index == i)))[0]
            for i in range(num_passes)
        )


def _find_duplicate_positions(occurrences: DataFrame, groups: Lookup) -> DataFrame:
    """Return, per document, the positions of lines that are not their group's first occurrence."""
    locations = occurrences.select("line", F.struct("doc_id", "position").alias("at"))
    grouped, _ = spool(with_component(locations, groups, "line", "group").drop("line"))
    group_stats = grouped.groupBy("group").agg(
        F.min("at").alias("first"), F.count("*").alias("size")
    )
    duplicates = (
        Lookup.of(group_stats.filter("size > 1").drop("size"))
        .join(grouped)
        .filter("at <> first")
    )
    return duplicates.groupBy("at.doc_id").agg(F.collect_set("at.position"))


def _remove_lines(
    docs: DataFrame, duplicate_positions: DataFrame, include_counts: bool
) -> DataFrame:
    removed_col = unique_column_name(docs, "gone")
    lines_col = unique_column_name(docs, "raw")
    joined = docs.join(
        as_lookup(duplicate_positions.toDF("doc_id", removed_col)), "doc_id", "left"
    )
    joined = with_pushdown_barrier(joined, {lines_col: F.split("text", "\n")})
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.array_size(lines_col) - 1), removed_col
    )
    deduped_text = F.array_join(
        F.transform(retained_positions, lambda position: F.get(lines_col, position)),
        "\n",
    )
    count_columns = {
        "n_lines": F.zeroifnull(F.array_size(lines_col)).cast("long"),
        "n_removed_lines": F.zeroifnull(F.array_size(removed_col)).cast("long"),
    }
    text_columns = {
        "text": F.when(F.isnull(removed_col), F.col("text")).otherwise(deduped_text)
    }
    return joined.withColumns(
        text_columns | count_columns if include_counts else text_columns
    ).drop(removed_col, lines_col)

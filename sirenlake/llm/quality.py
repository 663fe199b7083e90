"""Filter out documents whose character or word distribution is atypical for their language.

The first pass over the corpus counts character classes and words per language. The second computes
each document's Jensen-Shannon distance to these reference distributions. Short documents have more
sampling noise, so the thresholds loosen as the counts shrink, and the distance checks are skipped
below a minimum length.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sirenlake.llm import arrays
from sirenlake.llm.arrays import Texts, Words
from sirenlake.llm.corpus import unique_column_name

CHARACTER_CLASSES = (
    "lower upper caseless digit space stop punctuation symbol control".split()
)
# Characters that are common in markup and spam.
MARKUP_SYMBOLS = "#*$%&|<>"

NUM_COMMON_WORDS = 32
MAX_LANGUAGES = 10_000

_REPEAT_WINDOW = 3
_PROFILE_BATCH_BYTES = 4 * 1024 * 1024
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_QUALITY_RESULT_SCHEMA = (
    "base_failed boolean, char_distance double, word_distance double, kept boolean"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules (length and repetition) and the two distance checks."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.28
    max_word_distance: float = 0.24
    min_reference_words: int = 1_000


@dataclass(frozen=True)
class LanguageReference:
    """Reference distributions for a language. The last word share covers all unlisted words."""

    class_shares: np.ndarray
    word_hashes: np.ndarray
    word_shares: np.ndarray


def score_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: dict[str | None, LanguageReference] | None = None,
) -> DataFrame:
    """Add count metrics, distances to the `lang` reference, and a `kept` flag to every row.

    The counts are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines`
    (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words in a repeated
    trigram). `base_failed` flags documents with too few words or too many repeated words; these are
    never kept. References are fitted on `docs` unless provided.

    Null text is treated as empty, and a null language as a separate language. If the language has
    no reference or the text is too short, the distances are null and only the base rules apply.
    Duplicate rows get the same scores, and the new columns overwrite any with the same names.
    Long texts are not truncated and must fit in task memory. Empty input produces empty output.
    """
    if references is None:
        references = fit_references(docs, rules)
    schema = StructType.fromDDL(
        ", ".join(
            [*(f"{name} long" for name in _COUNT_COLUMNS), _QUALITY_RESULT_SCHEMA]
        )
    )

    @F.arrow_udf(schema)
    def quality_udf(texts: pa.Array, languages: pa.Array) -> pa.Array:
        results = [
            _evaluate_quality(
                Texts.of(texts[chunk]), languages[chunk], rules, references
            )
            for chunk in arrays.iter_chunk_slices(texts)
        ]
        return pa.concat_arrays(
            [pa.record_batch(result).to_struct_array() for result in results]
        )

    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    quality = quality_udf.asNondeterministic()("text", "lang")
    temp_col = unique_column_name(docs, "verdict")
    return (
        docs.drop(*schema.names)
        .withColumn(temp_col, quality)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def filter_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows of `docs` that pass `score_quality`, with their original columns unchanged."""
    other_cols = F.struct(docs.colRegex("`(?!text$).*`")).alias("others")
    passed_df = score_quality(docs.select("text", "lang", other_cols), rules).where(
        "kept"
    )
    return passed_df.select("text", "others.*").to(docs.schema)


def fit_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> dict[str | None, LanguageReference]:
    """Fit a reference per language from exact counts over the documents that pass the base rules.

    Languages with fewer than `min_reference_words` words are skipped. Raises `ValueError` if more
    than `MAX_LANGUAGES` remain, which bounds the data collected to the driver and sent to tasks.
    """

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_chunks(batches, _PROFILE_BATCH_BYTES):
            profile = _TextProfile(Texts.of(batch["text"]), rules)
            for language, mask in _iter_language_masks(
                batch["lang"], ~profile.base_failed
            ):
                yield from _build_count_batches(language, profile, mask)

    counts_df = (
        docs.select("text", "lang")
        .mapInArrow(
            count_frequencies, "lang string, is_word boolean, item long, times long"
        )
        .groupBy("lang", "is_word", "item")
        .agg(F.sum("times").alias("times"))
    )
    frequency_window = Window.partitionBy("lang", "is_word").orderBy(
        F.desc("times"), "item"
    )

    def collect_count_map(is_word: bool) -> Column:
        entry = F.when(F.col("is_word") == is_word, F.struct("item", "times"))
        return F.map_from_entries(F.collect_list(entry))

    language_rows = (
        counts_df.withColumn("rank", F.row_number().over(frequency_window))
        .where(F.col("rank") <= NUM_COMMON_WORDS)
        .groupBy("lang")
        .agg(
            collect_count_map(False).alias("totals"),
            collect_count_map(True).alias("words"),
        )
        .where(F.col("totals")[len(CHARACTER_CLASSES)] >= rules.min_reference_words)
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"The column lang names more than {MAX_LANGUAGES} languages")
    return {row.lang: _build_reference(row.totals, row.words) for row in language_rows}


def jensen_shannon_distance(
    counts: np.ndarray, reference_probs: np.ndarray
) -> np.ndarray:
    """Return the distance (0 to 1) from each histogram in `counts` to `reference_probs`."""

    def entropy(distribution: np.ndarray) -> np.ndarray:
        return -(
            distribution * np.log2(np.where(distribution > 0, distribution, 1))
        ).sum(axis=-1)

    probs = counts / counts.sum(axis=1, keepdims=True)
    divergence = (
        entropy((probs + reference_probs) / 2)
        - (entropy(probs) + entropy(reference_probs)) / 2
    )
    return np.sqrt(np.maximum(divergence, 0))


def character_class(character: str) -> int:
    """Return the index of the character's class in `CHARACTER_CLASSES`."""
    category = unicodedata.category(character)
    if character.isspace():
        name = "space"
    elif character in ".,":
        name = "stop"
    elif character in MARKUP_SYMBOLS:
        name = "symbol"
    elif category[0] in "LM":
        name = {"Ll": "lower", "Lu": "upper", "Lt": "upper"}.get(category, "caseless")
    else:
        name = {"N": "digit", "P": "punctuation", "S": "symbol"}.get(
            category[0], "control"
        )
    return CHARACTER_CLASSES.index(name)


class _TextProfile:
    """Per-document counts and histograms for a batch of texts."""

    def __init__(self, texts: Texts, rules: QualityRules) -> None:
        words = texts.words()
        doc_indices = arrays.offsets_to_segment_ids(texts.bounds)
        byte_counts = _build_histograms(
            doc_indices, texts.data, len(texts.bounds) - 1, 256
        )
        self.class_counts = _count_character_classes(texts, doc_indices, byte_counts)
        self.word_owners = arrays.offsets_to_segment_ids(words.bounds)
        lowercase_words = Words(
            texts.ascii_lower().data, words.starts, words.ends, words.bounds
        )
        self.word_hashes = lowercase_words.hashes().view(np.int64)

        n_words = np.diff(words.bounds)
        n_repeated = _count_repeated_words(words)
        n_whitespace = byte_counts[:, list(b" \t\n\v\f\r")].sum(axis=1)
        self.counts = {
            "n_words": n_words,
            "word_chars": self.class_counts.sum(axis=1) - n_whitespace,
            "n_symbols": byte_counts[:, list(MARKUP_SYMBOLS.encode())].sum(axis=1),
            "n_dup_lines": _count_duplicate_lines(texts, words),
            "n_repeat_words": n_repeated,
        }
        self.too_short = n_words < max(rules.min_words, 1)
        self.base_failed = self.too_short | (
            100 * n_repeated > rules.max_repeat_percent * n_words
        )

    def word_counts(self, rows: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
        """Count words per selected text over the sorted `vocabulary`, plus an out-of-vocabulary bin."""
        word_mask = rows[self.word_owners]
        hashes = self.word_hashes[word_mask]
        bins = np.searchsorted(vocabulary[:-1], hashes)
        bins[vocabulary[bins] != hashes] = len(vocabulary)
        return _build_histograms(
            self.word_owners[word_mask], bins, len(rows), len(vocabulary) + 1
        )[rows]


def _build_histograms(
    doc_indices: np.ndarray, bins: np.ndarray, rows: int, width: int
) -> np.ndarray:
    return np.bincount(doc_indices * width + bins, minlength=rows * width).reshape(
        rows, width
    )


def _count_character_classes(
    texts: Texts, doc_indices: np.ndarray, byte_counts: np.ndarray
) -> np.ndarray:
    n_classes = len(CHARACTER_CLASSES)
    ascii_classes = np.eye(n_classes, dtype=np.int64)[
        [character_class(chr(n)) for n in range(128)]
    ]
    lead_offsets = np.flatnonzero(texts.data >= 0xC0)
    byte_lengths = (
        np.uint64(2)
        + (texts.data[lead_offsets] >= 0xE0)
        + (texts.data[lead_offsets] >= 0xF0)
    )
    encoded = arrays.sliding_uint64_view(texts.data)[lead_offsets] & (
        (1 << 8 * byte_lengths) - 1
    )
    distinct, inverse = np.unique(encoded, return_inverse=True)
    characters = [
        code.to_bytes(4, "little").decode(errors="replace")
        for code in distinct.tolist()
    ]
    classes = np.array(
        [character_class(padded[0]) for padded in characters], dtype=np.int64
    )
    non_ascii_counts = _build_histograms(
        doc_indices[lead_offsets], classes[inverse], len(byte_counts), n_classes
    )
    return byte_counts[:, :128] @ ascii_classes + non_ascii_counts


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, doc_indices = arrays.window_starts(words.bounds, _REPEAT_WINDOW)
    ngram_keys = arrays.window_hashes(words.hashes(), _REPEAT_WINDOW)[
        starts
    ] + doc_indices.view(np.uint64)
    sorted_keys = np.sort(ngram_keys)
    is_repeated = pc.is_in(
        ngram_keys, pa.array(sorted_keys[~arrays.run_start_mask(sorted_keys)])
    )
    covered = np.zeros(len(words.starts), dtype=bool)
    covered[starts[np.asarray(is_repeated)][:, None] + np.arange(_REPEAT_WINDOW)] = True
    return arrays.segment_sums(covered, words.bounds)


def _count_duplicate_lines(texts: Texts, words: Words) -> np.ndarray:
    newlines = np.flatnonzero(texts.data == ord("\n"))
    starts = np.sort(np.concatenate([texts.bounds[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([newlines, texts.bounds[1:]]))
    has_words = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_words], ends[has_words]
    lines = Words(texts.data, starts, ends, np.searchsorted(starts, texts.bounds))
    doc_indices = arrays.offsets_to_segment_ids(lines.bounds)
    _, first_indices = np.unique(
        lines.hashes() + doc_indices.view(np.uint64), return_index=True
    )
    return np.diff(lines.bounds) - np.bincount(
        doc_indices[first_indices], minlength=len(texts.bounds) - 1
    )


def _iter_language_masks(
    languages: pa.Array, rows: np.ndarray
) -> Iterator[tuple[str | None, np.ndarray]]:
    """Split the boolean mask `rows` by language, yielding `(language, mask)` pairs."""
    encoded = languages.dictionary_encode(null_encoding="encode")
    codes = encoded.indices.to_numpy()
    for code in np.unique(codes[rows]).tolist():
        yield encoded.dictionary[code].as_py(), rows & (codes == code)


def _build_count_batches(
    language: str | None, profile: _TextProfile, rows: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a batch of per-word counts, then one of character class counts and the word total."""
    word_hashes, word_counts = np.unique(
        profile.word_hashes[rows[profile.word_owners]], return_counts=True
    )
    totals = np.append(profile.class_counts[rows].sum(axis=0), word_counts.sum())
    for is_word, items, counts in (
        (True, word_hashes, word_counts),
        (False, np.arange(len(totals)), totals),
    ):
        yield pa.record_batch(
            {
                "lang": pa.repeat(pa.scalar(language, pa.string()), len(items)),
                "is_word": pa.repeat(is_word, len(items)),
                "item": items,
                "times": counts,
            }
        )


def _build_reference(
    totals: dict[int, int], words: dict[int, int]
) -> LanguageReference:
    *class_counts, total_words = (totals[item] for item in sorted(totals))
    vocabulary = sorted(words)
    word_counts = [
        *(words[word] for word in vocabulary),
        total_words - sum(words.values()),
    ]
    return LanguageReference(
        np.divide(class_counts, sum(class_counts)),
        np.array(vocabulary),
        np.divide(word_counts, total_words),
    )


def _evaluate_quality(
    texts: Texts,
    languages: pa.Array,
    rules: QualityRules,
    references: dict[str | None, LanguageReference],
) -> dict[str, pa.Array]:
    profile = _TextProfile(texts, rules)
    passed = ~profile.base_failed
    distances = {
        name: np.full(len(passed), np.nan)
        for name in ("char_distance", "word_distance")
    }
    for language, mask in _iter_language_masks(languages, ~profile.too_short):
        if not (reference := references.get(language)):
            continue
        class_counts = profile.class_counts[mask]
        word_counts = profile.word_counts(mask, reference.word_hashes)
        for name, counts, reference_probs, threshold in (
            (
                "char_distance",
                class_counts,
                reference.class_shares,
                rules.max_char_distance,
            ),
            (
                "word_distance",
                word_counts,
                reference.word_shares,
                rules.max_word_distance,
            ),
        ):
            distances[name][mask] = distance = jensen_shannon_distance(
                counts, reference_probs
            )
            passed[
                mask
            ] &= distance**2 <= threshold**2 + _expected_sampling_divergence(counts)
    distance_cols = {
        name: pa.array(values, from_pandas=True) for name, values in distances.items()
    }
    return {
        **profile.counts,
        "base_failed": profile.base_failed,
        **distance_cols,
        "kept": passed,
    }


def _expected_sampling_divergence(counts: np.ndarray) -> np.ndarray:
    """Return the expected squared distance of a same-size sample drawn from the reference."""
    return (counts.shape[1] - 1) / (8 * np.log(2) * counts.sum(axis=1))

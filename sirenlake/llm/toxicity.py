"""Toxicity scoring that compares a text's compressed size under two zstandard dictionaries.

A toxic document is mostly ordinary language, so differences between whole texts, or dictionaries
trained on them, are mostly noise. Two techniques isolate the signal. First, texts are compressed in
short windows, and only the top-scoring windows are used. Second, the dictionaries are trained
discriminatively: the toxic dictionary contains the words that distinguish toxic documents, and the
ordinary dictionary contains the prefixes they share with benign words. Logistic regression then
converts the byte savings into a score.
"""

from bisect import bisect
from collections import Counter, defaultdict
from dataclasses import dataclass, replace
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenlake.llm import arrays
from sirenlake.llm.arrays import Texts
from sirenlake.llm.corpus import text_or_empty
from sirenlake.operators.materialize import as_lookup, spool
from sirenlake.operators.running import running_total

WINDOW_WORDS = 8

_NUM_TOP_WINDOWS = 3
_WORD_TERMINATOR = b"    "
_FILLER_BYTE = b"\n"
_SEGMENT_LENGTHS = (4, 5, 6, 7, 8, 10, 32)
_MIN_PRECISION = 0.75
_MIN_SURPRISE = 10.0
_TARGET_HITS = 4
_ROW_OVERHEAD_BYTES = 256

# Prior weights for the byte savings, which dominate when labelled data is scarce.
_PRIOR_WEIGHTS = (0.0, *[0.5] * _NUM_TOP_WINDOWS)

# zstandard stores very short input uncompressed and does not search the final bytes for matches.
_PADDING = bytes(24)
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 4,
    "search_log": 4,
    "write_content_size": False,
}
_MIN_TABLE_BITS = 16


@dataclass(frozen=True)
class ToxicityModel:
    """Two compression dictionaries, plus logistic weights for the intercept and top window savings."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...] = _PRIOR_WEIGHTS

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _sigmoid(self.evidence(texts) @ self.weights)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's features: a constant 1, then the byte savings of its top windows."""
        features = np.zeros((len(texts), _NUM_TOP_WINDOWS + 1))
        features[:, 0] = 1
        for chunk in arrays.iter_chunk_slices(texts):
            words = _normalize_words(texts[chunk])
            offsets = words.offsets.to_numpy()
            doc_indices = words.value_parent_indices().to_numpy()
            starts = np.flatnonzero(
                (np.arange(len(doc_indices)) - offsets[doc_indices]) % WINDOW_WORDS == 0
            )
            savings = self.savings(_encode_windows(words.values, starts))
            doc_indices = doc_indices[starts[savings > 0]]
            savings = savings[savings > 0]
            savings = savings[np.lexsort((-savings, doc_indices))]
            rank = np.arange(len(doc_indices)) - np.searchsorted(
                doc_indices, doc_indices
            )
            is_top = rank < _NUM_TOP_WINDOWS
            features[chunk][doc_indices[is_top], rank[is_top] + 1] = savings[is_top]
        return features

    def savings(self, windows: list[bytes]) -> np.ndarray:
        """Return the bytes saved per window by the toxic dictionary relative to the ordinary one."""
        frames = [window + _PADDING for window in windows]
        return _compressed_lengths(self.ordinary, frames) - _compressed_lengths(
            self.toxic, frames
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, *, sample_bytes: int = 12 * 1024 * 1024
) -> ToxicityModel:
    """Train a model on `docs` joined to `labels` on `doc_id`, where `toxic` is 1 or 0.

    Whole documents are sampled in a deterministic pseudorandom order, up to `sample_bytes` per
    class. No other documents are collected to the driver, and the dictionaries retain everything
    learned from the sample. Null labels and IDs are ignored, and duplicate rows count once. With no
    labels, every score is 0.5.
    """
    doc_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    doc_sizes = docs.groupBy("doc_id").agg(
        F.max(F.octet_length(text_or_empty())).alias("size")
    )
    row_bytes = F.col("size") + _ROW_OVERHEAD_BYTES
    order = [F.xxhash64("doc_id")]
    eligible, _ = spool(
        doc_sizes.join(doc_labels, "doc_id").filter(row_bytes <= sample_bytes)
    )
    sampled_ids = running_total(
        eligible, row_bytes, group=["toxic"], order=order, name="total"
    )
    sampled_ids = as_lookup(
        sampled_ids.filter(F.col("total") <= sample_bytes).select("doc_id", "toxic")
    )
    sample = (
        docs.select("doc_id", "text")
        .join(sampled_ids, "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max(text_or_empty()).alias("text"))
        .toArrow()
        .sort_by("doc_id")
    )
    class_sizes = dict(eligible.groupBy("toxic").count().collect())
    return fit_model(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy() == 1, class_sizes
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` for each `text` and a `predicted` label, 1 when `score >= 0.5`.

    Null or empty texts get the same baseline score as any text with no byte savings. Duplicate rows
    get identical scores, and existing columns with these names are replaced. Long texts are not
    truncated. Empty input produces empty output.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each use of its result.
    scored = docs.withColumn("score", score.asNondeterministic()("text"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def fit_model(
    texts: pa.Array, is_toxic: np.ndarray, class_sizes: dict[int, int]
) -> ToxicityModel:
    """Train the dictionaries on all texts and calibrate on held-out features from a two-fold split.

    `class_sizes` gives each label's document count before sampling, used to weight the samples.
    """
    is_even_row = np.arange(len(texts)) % 2 == 0
    features = np.ones((len(texts), _NUM_TOP_WINDOWS + 1))
    for train_mask in (is_even_row, ~is_even_row):
        fold_model = _train_dictionaries(texts.filter(train_mask), is_toxic[train_mask])
        features[~train_mask] = fold_model.evidence(texts.filter(~train_mask))

    class_weights = [
        class_sizes.get(label, 0) / max(np.sum(is_toxic == label), 1)
        for label in (0, 1)
    ]
    weights = _fit_logistic_regression(
        features, is_toxic, np.where(is_toxic, class_weights[1], class_weights[0])
    )
    return replace(_train_dictionaries(texts, is_toxic), weights=tuple(weights))


def _normalize_words(texts: pa.Array) -> pa.ListArray:
    """Lowercase each text and split it into words on whitespace and ASCII punctuation."""
    lowercased = Texts.of(pc.utf8_lower(texts))
    is_word_byte = np.array([code > 127 or chr(code).isalnum() for code in range(256)])
    normalized = np.where(is_word_byte, np.arange(256), ord(" ")).astype(np.uint8)[
        lowercased.data
    ]
    words = Texts(normalized, lowercased.bounds).words()
    return pa.ListArray.from_arrays(
        words.bounds, words.take(np.arange(len(words.starts)))
    )


def _encode_windows(words: pa.Array, starts: np.ndarray) -> list[bytes]:
    """Split `words` into windows at `starts` and encode each window for compression.

    Each byte is hashed with the preceding bytes of its word, so a dictionary entry can only match
    from the start of a word: "scum" does not match in "discumber". The multi-byte word terminator
    rewards whole-word matches.
    """
    terminated_words = Texts.of(
        pc.binary_join_element_wise(words, _WORD_TERMINATOR, b"")
    )
    lengths = np.diff(terminated_words.bounds)
    positions = arrays.concat_ranges(np.zeros_like(lengths), lengths).view(np.uint64)
    cumulative_hashes = np.append(
        np.uint64(0), np.cumsum(arrays.mix64(positions << 8 | terminated_words.data))
    )
    prefix_hashes = cumulative_hashes[1:] - np.repeat(
        cumulative_hashes[terminated_words.bounds[:-1]], lengths
    )
    encoded = arrays.mix64(prefix_hashes).astype(np.uint8)
    return (
        Texts(encoded, terminated_words.bounds[np.append(starts, len(words))])
        .to_arrow()
        .to_pylist()
    )


def _compressed_lengths(dictionary: bytes, frames: list[bytes]) -> np.ndarray:
    """Return each frame's compressed length, with search tables sized for the whole dictionary."""
    bits = max(len(dictionary).bit_length(), _MIN_TABLE_BITS)
    size_params = {"hash_log": bits, "chain_log": bits, "window_log": bits + 1}
    params = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS, **size_params)
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress
    return np.fromiter(map(len, map(compress, frames)), np.int64, len(frames))


def _build_vocabulary(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[pa.Table, pa.Table]:
    """Return each word's `toxic` and `ordinary` document frequencies, and the (`document`, `word`)
    pairs of toxic documents. Words have a trailing space, and texts are deduplicated per class.
    """
    counts, occurrences = [], {}
    for label, class_texts in enumerate(
        texts.filter(mask).unique() for mask in (~is_toxic, is_toxic)
    ):
        word_chunks = [
            _normalize_words(class_texts[chunk])
            for chunk in (slice(0), *arrays.iter_chunk_slices(class_texts))
        ]
        words = pa.concat_arrays(word_chunks)
        encoded = pc.binary_join_element_wise(
            words.flatten(), b"", b" "
        ).dictionary_encode()
        pairs = np.sort(
            words.value_parent_indices().to_numpy() << 32 | encoded.indices.to_numpy()
        )
        pairs = pairs[arrays.run_start_mask(pairs)]
        word_ids = pairs.astype(np.uint32)
        doc_freq = np.bincount(word_ids, minlength=len(encoded.dictionary))
        counts.append(
            {
                "word": encoded.dictionary,
                "toxic": doc_freq * label,
                "ordinary": doc_freq * (1 - label),
            }
        )
        occurrences = {
            "document": pairs >> 32,
            "word": encoded.dictionary.take(word_ids),
        }
    return _sum_word_counts(pa.concat_tables(map(pa.table, counts))), pa.table(
        occurrences
    )


def _sum_word_counts(counts: pa.Table) -> pa.Table:
    totals = counts.group_by("word", use_threads=False).aggregate(
        [("toxic", "sum"), ("ordinary", "sum")]
    )
    return totals.rename_columns({"toxic_sum": "toxic", "ordinary_sum": "ordinary"})


def _select_toxic_words(vocabulary: pa.Table, occurrences: pa.Table) -> pa.Array:
    """Select words that cover the toxic documents, most informative first.

    Like zstandard's own trainer, this greedily covers the samples with segments, here words and
    their prefixes. In addition, a segment must occur predominantly in toxic documents, and the
    association must be statistically significant.
    """
    totals = [
        pc.sum(vocabulary[name], min_count=0).as_py() + 1
        for name in ("toxic", "ordinary")
    ]
    words = occurrences["word"]
    candidates: dict[bytes, set[tuple[int, bytes]]] = defaultdict(set)
    for length in _SEGMENT_LENGTHS:
        prefixes = pc.binary_slice(vocabulary["word"], 0, length)
        prefix_counts = _sum_word_counts(vocabulary.set_column(0, "word", prefixes))
        counts = np.stack([prefix_counts["toxic"], prefix_counts["ordinary"]], axis=1)
        proportions = counts / counts.sum(axis=1, keepdims=True)
        log_likelihood_ratio = (
            counts * np.log(np.maximum(proportions, 1e-9) * sum(totals) / totals)
        ).sum(axis=1)
        toxic_prefixes = prefix_counts["word"].filter(
            (proportions[:, 0] >= _MIN_PRECISION)
            & (log_likelihood_ratio >= _MIN_SURPRISE)
        )
        for row in occurrences.filter(
            pc.is_in(pc.binary_slice(words, 0, length), toxic_prefixes)
        ).to_pylist():
            candidates[row["word"][:length]].add((row["document"], row["word"]))

    selected_words, hits = [], Counter()

    def score_segment(segment: bytes) -> tuple[int, int, bytes]:
        docs_below_target = {
            document
            for document, _ in candidates[segment]
            if hits[document] < _TARGET_HITS
        }
        return len(docs_below_target), len(segment), segment

    while (
        candidates
        and score_segment(best_segment := max(candidates, key=score_segment))[0]
    ):
        covered = candidates.pop(best_segment)
        hits.update(document for document, _ in covered)
        candidates = {
            segment: remaining
            for segment, pairs in candidates.items()
            if (remaining := pairs - covered)
        }
        selected_words += sorted({word for _, word in covered})
    return pa.array(selected_words, pa.binary())


def _train_dictionaries(texts: pa.Array, is_toxic: np.ndarray) -> ToxicityModel:
    """Build the toxic dictionary from toxic words, and the ordinary one from the longest prefix each
    shares with a benign word. Entries have matching offsets, so benign words compress equally.
    """

    def encode_words(terminated_words: pa.Array) -> list[bytes]:
        return _encode_windows(
            pc.binary_slice(terminated_words, 0, -1), np.arange(len(terminated_words))
        )

    vocabulary, occurrences = _build_vocabulary(texts, is_toxic)
    benign_words = vocabulary.filter(pc.field("ordinary") >= pc.field("toxic"))
    benign_words = sorted(encode_words(benign_words["word"].combine_chunks()))

    def get_padded_benign_prefix(word: bytes) -> bytes:
        index = bisect(benign_words, word)
        prefixes = [
            commonprefix([word, neighbour])
            for neighbour in benign_words[max(index - 1, 0) : index + 1]
        ]
        return max(prefixes, key=len, default=b"").ljust(len(word), _FILLER_BYTE)

    toxic_words = encode_words(_select_toxic_words(vocabulary, occurrences))
    contents = (
        b"".join(words)
        for words in (toxic_words, map(get_padded_benign_prefix, toxic_words))
    )
    return ToxicityModel(
        *(content + _FILLER_BYTE * len(_PADDING) for content in contents)
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit weighted logistic regression by Newton's method, with a weak L2 penalty towards the prior."""
    weights = np.zeros(features.shape[1])
    ridge = 0.1 * np.eye(features.shape[1])
    for _ in range(50):
        probabilities = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (labels - probabilities)) - ridge @ (
            weights - _PRIOR_WEIGHTS
        )
        hessian = (
            features.T * sample_weights * probabilities * (1 - probabilities)
        ) @ features + ridge
        weights += np.linalg.solve(hessian, gradient)
    return weights

"""Quality classifier based on a small set of weighted rules over document-level text features.

The features are column expressions and the rules compile to a single expression, so scoring is a
plain projection in the JVM. Training collects only the features of a bounded sample to the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenlake.llm.corpus import WORD_PATTERN, unique_column_name, text_or_empty
from sirenlake.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from sirenlake.operators.frames import with_pushdown_barrier
from sirenlake.operators.materialize import as_lookup

# Character classes whose fraction of the text is used as a feature. A symbol is anything other than
# a letter, a digit, whitespace or ordinary prose punctuation.
_CHARACTER_CLASS_PATTERNS = {
    "upper": r"\p{Lu}",
    "digit": r"[0-9]",
    "punctuation": r"[.,;:!?]",
    "symbol": r"""[^a-z \p{L}\p{M}\p{N}\s.,;:!?'"()-]""",
}
_SHORT_WORD_CHARS = 3


def train_quality(
    docs: DataFrame, labels: DataFrame, *, max_rows: int = 20_000
) -> RuleEnsemble:
    """Fit a rule ensemble on `docs` joined to `labels` by `doc_id`, with `quality` 0 or 1 as target.

    Uses the first `max_rows` documents in a deterministic pseudorandom order, without truncating
    them. Null labels and ids are ignored, duplicate documents count once, and conflicting labels
    for a document are averaged. With no labels, every score is 0.5.
    """
    sort_keys = F.xxhash64("doc_id"), "doc_id"
    sampled_labels_df = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(*sort_keys)
        .limit(max_rows)
    )
    sample_df, features = with_text_features(
        docs.select("doc_id", "text").join(as_lookup(sampled_labels_df), "doc_id")
    )
    feature_struct = F.struct(*[expr.alias(name) for name, expr in features.items()])
    training_table = (
        sample_df.select("doc_id", "label", feature_struct.alias("described"))
        .groupBy("doc_id", "label")
        .agg(F.max("described").alias("described"))
        .select(sort_keys[0].alias("order"), "doc_id", "label", "described.*")
        .toArrow()
        .sort_by([("order", "ascending"), ("doc_id", "ascending")])
    )
    feature_arrays = {name: training_table[name].to_numpy() for name in features}
    return fit_rule_ensemble(feature_arrays, training_table["label"].to_numpy())


def classify_quality(
    docs: DataFrame, model: RuleEnsemble, *, threshold: float = 0.7
) -> DataFrame:
    """Add `score`, `predicted` (1 if the score is at least `threshold`) and `objections` (the
    matching rules with a negative weight) to every row.

    Only `text` is read, and it is never truncated. Null text is treated as empty, and all features
    of an empty text are 0. Duplicate rows get the same score, empty input produces empty output,
    and the new columns overwrite any with the same names.
    """
    features_df, features = with_text_features(docs)
    return (
        features_df.withColumn("score", model.score(features))
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
        .withColumn("objections", model.objections(features))
        .drop(*features_df.columns[len(docs.columns) :])
    )


def with_text_features(docs: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Return `docs` with a temporary column per `text` feature, and those columns by feature name.

    Each feature is computed once regardless of how many rules use it. Unused features are pruned.
    """
    text = text_or_empty()
    words_col = unique_column_name(docs, "words")
    lines_col = unique_column_name(docs, "lines")
    split_exprs = {
        words_col: F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        lines_col: F.array_remove(F.split(text, "\n"), ""),
    }
    feature_exprs = _build_feature_columns(text, F.col(words_col), F.col(lines_col))
    temp_cols = {name: unique_column_name(docs, name) for name in feature_exprs}
    features_df = with_pushdown_barrier(docs, split_exprs).withColumns(
        {temp_cols[name]: expr.cast("double") for name, expr in feature_exprs.items()}
    )
    return features_df.drop(words_col, lines_col), {
        name: F.col(temp_cols[name]) for name in feature_exprs
    }


def _build_feature_columns(
    text: Column, words: Column, lines: Column
) -> dict[str, Column]:
    def safe_ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / F.greatest(denominator, F.lit(1))

    def duplicate_ratio(values: Column, count: Column) -> Column:
        return safe_ratio(count - F.size(F.array_distinct(values)), count)

    n_chars = F.length(text)
    n_words = F.size(words)
    n_lines = F.size(lines)
    n_trigrams = F.greatest(n_words - 2, F.lit(0))
    trigrams = F.transform(
        F.slice(words, 1, n_trigrams),
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
    )
    short_words = F.filter(words, lambda word: F.length(word) <= _SHORT_WORD_CHARS)
    punctuated_lines = F.filter(
        lines, lambda line: F.right(line, F.lit(1)).isin(".", "!", "?", '"')
    )
    return {
        "word_count": n_words,
        "chars_per_word": safe_ratio(n_chars, n_words),
        "words_per_line": safe_ratio(n_words, n_lines),
        "short_word_share": safe_ratio(F.size(short_words), n_words),
        "ended_line_share": safe_ratio(F.size(punctuated_lines), n_lines),
        "repeated_word_share": duplicate_ratio(words, n_words),
        "repeated_triple_share": duplicate_ratio(trigrams, n_trigrams),
        "repeated_line_share": duplicate_ratio(lines, n_lines),
        **{
            f"{char_class}_share": safe_ratio(
                F.regexp_count(text, F.lit(pattern)), n_chars
            )
            for char_class, pattern in _CHARACTER_CLASS_PATTERNS.items()
        },
    }

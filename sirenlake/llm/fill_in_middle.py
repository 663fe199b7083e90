"""Fill-in-middle: move a random span of each text to its end, so that a model learns to infill.

The formats follow Bavarian et al., "Efficient training of language models to fill in the middle",
2022. Random draws are hashes of the seed and `doc_id`, so reruns and task retries are
deterministic. No shuffle is needed: Arrow list kernels split and rejoin texts one batch at a time.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sirenlake.llm import arrays
from sirenlake.llm.arrays import Texts
from sirenlake.llm.corpus import unique_column_name

PLAIN, PSM, SPM = "plain", "psm", "spm"

_RESULT_SCHEMA = (
    "n long, form string, prefix_chars long, middle_chars long, output string"
)
_PREFIX, _MIDDLE, _SUFFIX = range(3)


def _char_starts(texts: Texts) -> np.ndarray:
    return texts.data & 0xC0 != 0x80


def _token_starts(texts: Texts) -> np.ndarray:
    is_letter = (texts.data | 0x20) - np.uint8(ord("a")) < 26
    return _char_starts(texts) & ~(is_letter & np.roll(is_letter, 1))


def _line_starts(texts: Texts) -> np.ndarray:
    return np.roll(texts.data == ord("\n"), 1)


_UNIT_STARTS = {"char": _char_starts, "token": _token_starts, "line": _line_starts}


@dataclass(frozen=True)
class InfillConfig:
    """Split and sentinel settings for fill-in-middle.

    Attributes:
        unit: Split granularity: 'char', 'line' (including its line feed), or 'token' (a run of
            ASCII letters or any other single character).
        percent: Percentage of texts to rearrange.
        suffix_first_percent: Percentage of rearranged texts that start with the suffix.
        seed: Seed for the split points and formats. Change it to resample, for example per epoch.
        prefix_mark, suffix_mark, middle_mark: The sentinel before each span. A sentinel's first
            character must not occur later in any sentinel, so that adjacent text cannot form a
            false match.
    """

    unit: str = "token"
    percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self) -> None:
        if self.unit not in _UNIT_STARTS:
            raise ValueError(f"unit must be one of {', '.join(_UNIT_STARTS)}")
        sentinels = sorted(self.marks)
        tail_chars = "".join(sentinel[1:] for sentinel in self.marks)
        if any(map(str.startswith, sentinels[1:], sentinels)) or any(
            sentinel[0] in tail_chars for sentinel in sentinels
        ):
            raise ValueError("The marks could be mistaken for one another")

    @property
    def marks(self) -> tuple[str, str, str]:
        """The prefix, middle and suffix sentinels, in that order."""
        return self.prefix_mark, self.middle_mark, self.suffix_mark


def fill_in_middle(docs: DataFrame, config: InfillConfig = InfillConfig()) -> DataFrame:
    """Add the rearranged `output` and columns describing the transformation to each row.

    The full `text` is divided into `n` units, and two split points are sampled from the n + 1
    boundaries. The `form` 'psm' is prefix, suffix, middle, each preceded by its sentinel; 'spm'
    puts the suffix first. `prefix_chars` and `middle_chars` count code points, and are null for
    the form 'plain'.

    A text stays plain if it is not sampled, is empty, contains a sentinel or has no `doc_id`. Null
    text is treated as empty. The split points may coincide, giving an empty middle. A very long
    text needs tens of times its size in memory. Duplicate rows get identical outputs, empty input
    gives empty output, and the new columns replace existing columns with the same names.
    """
    schema = StructType.fromDDL(_RESULT_SCHEMA)

    @F.arrow_udf(schema)
    def rearrange(texts: pa.Array, draws: pa.Array) -> pa.Array:
        draw_matrix = draws.flatten().to_numpy().reshape(-1, 4)
        return pa.concat_arrays(
            [
                _rearrange_texts(texts[chunk], draw_matrix[chunk], config)
                for chunk in arrays.iter_chunk_slices(texts)
            ]
        )

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for each use of its result.
    result = rearrange.asNondeterministic()("text", _random_draws(config.seed))
    temp_col = unique_column_name(docs, "result")
    return (
        docs.drop(*schema.names)
        .withColumn(temp_col, result)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def restore_text(
    output: Column, form: Column, config: InfillConfig = InfillConfig()
) -> Column:
    """Reconstruct the exact original text from the `output` of `fill_in_middle`."""
    prefix_mark, middle_mark, suffix_mark = config.marks

    def between(opening: str, closing: str) -> Column:
        return F.substring_index(F.substring_index(output, closing, 1), opening, -1)

    middle = F.substring_index(output, middle_mark, -1)
    psm = F.concat(
        between(prefix_mark, suffix_mark), middle, between(suffix_mark, middle_mark)
    )
    spm = F.concat(
        between(prefix_mark, middle_mark), middle, between(suffix_mark, prefix_mark)
    )
    return F.when(form == PSM, psm).when(form == SPM, spm).otherwise(output)


def _random_draws(seed: int) -> Column:
    """Derive four unsigned 32-bit integers from the seed and `doc_id`, or all -1 for a null id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10) for i in range(4)]
    return F.array(*[F.coalesce(draw.cast("long"), F.lit(-1)) for draw in draws])


def _rearrange_texts(
    raw_texts: pa.Array, draws: np.ndarray, config: InfillConfig
) -> pa.StructArray:
    texts = Texts.of(raw_texts)
    original = texts.to_arrow()
    units = _split_into_units(texts, config.unit)
    unit_counts = pc.list_value_length(units).to_numpy()
    spans = _split_at_cuts(units, np.sort(draws[:, :2] % (unit_counts[:, None] + 1)))

    is_plain = (
        (unit_counts == 0) | (draws[:, 2] < 0) | (draws[:, 2] % 100 >= config.percent)
    )
    for sentinel in config.marks:
        is_plain |= pc.match_substring(original, sentinel).to_numpy(
            zero_copy_only=False
        )
    is_spm = draws[:, 3] % 100 < config.suffix_first_percent

    def join_spans(*span_ids: int) -> pa.Array:
        sentinels = [
            pa.scalar(sentinel.encode(), original.type) for sentinel in config.marks
        ]
        parts = [
            part
            for span_id in span_ids
            for part in (sentinels[span_id], spans[span_id])
        ]
        return pc.binary_join_element_wise(*parts, pa.scalar(b"", original.type))

    def count_chars(span_id: int) -> pa.Array:
        lengths = pc.utf8_length(spans[span_id].view(pa.large_string()))
        return pa.array(lengths.to_numpy(), mask=is_plain)

    rearranged = pc.if_else(
        is_spm,
        join_spans(_SUFFIX, _PREFIX, _MIDDLE),
        join_spans(_PREFIX, _SUFFIX, _MIDDLE),
    )
    columns = {
        "n": unit_counts,
        "form": np.select([is_plain, is_spm], [PLAIN, SPM], PSM),
        "prefix_chars": count_chars(_PREFIX),
        "middle_chars": count_chars(_MIDDLE),
        "output": pc.if_else(is_plain, original, rearranged)
        .cast(pa.binary())
        .view(pa.string()),
    }
    return pa.record_batch(columns).to_struct_array()


def _split_into_units(texts: Texts, unit: str) -> pa.LargeListArray:
    """Split each text into a list of units without copying its bytes."""
    is_start = np.append(_UNIT_STARTS[unit](texts), True)
    is_start[texts.bounds] = True
    offsets = np.flatnonzero(is_start)
    return pa.LargeListArray.from_arrays(
        np.searchsorted(offsets, texts.bounds), Texts(texts.data, offsets).to_arrow()
    )


def _split_at_cuts(units: pa.LargeListArray, cuts: np.ndarray) -> list[pa.Array]:
    """Split each list at its two cut indices and return the prefixes, middles and suffixes."""
    flat = pc.list_flatten(units)
    parents = pc.list_parent_indices(units)
    positions = pc.subtract(np.arange(len(flat)), units.offsets.take(parents))
    past_cut_masks = [
        pc.greater_equal(positions, pa.array(cut).take(parents)) for cut in cuts.T
    ]
    span_ids = pc.add(*[mask.cast(pa.int8()) for mask in past_cut_masks])

    def extract_span(span_id: int) -> pa.Array:
        in_span = pc.equal(span_ids, pa.scalar(span_id, span_ids.type))
        sizes = np.bincount(parents.filter(in_span).to_numpy(), minlength=len(units))
        lists = pa.LargeListArray.from_arrays(
            arrays.lengths_to_offsets(sizes), flat.filter(in_span)
        )
        return pc.binary_join(lists, pa.scalar(b"", flat.type))

    return [extract_span(span_id) for span_id in (_PREFIX, _MIDDLE, _SUFFIX)]

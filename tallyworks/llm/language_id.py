"""Compression-based language identification.

A text compresses best against text in the same language. Each language gets a zstandard raw-content
dictionary built from sample text, and the predicted language is the one whose dictionary gives the
smallest compressed size.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import (
    MIB,
    with_batch_columns,
    as_strings,
    drop_flagged_rows,
)
from tallyworks.operators.groups import top_per_group

UNDETERMINED = "und"

# A long text would act as its own dictionary, so it is compressed in segments of this size.
SEGMENT_BYTES = 2048
# Without compressible padding, zstandard stores very short texts raw regardless of the dictionary.
PADDING = bytes(64)
COMPRESSION_LEVEL = 5

_NOISE_BYTES = (string.punctuation + string.digits).encode()
_NOISE_TO_SPACE_TABLE = bytes.maketrans(_NOISE_BYTES, b" " * len(_NOISE_BYTES))


def fit_dictionaries(
    labelled: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    samples_per_language: int = 512,
    sample_chars: int = 256,
    max_languages: int = 400,
) -> dict[str, bytes]:
    """Build a compression dictionary for each language from labelled rows.

    Fitting uses a bounded sample: an excerpt of `sample_chars` from each of `samples_per_language`
    texts, selected from all rows by a hash of the id. Rows with a null language or no letters are
    ignored. Raises `ValueError` if there are more than `max_languages` distinct labels.
    """
    text, lang = F.col(text_col), F.col(lang_col)
    valid_df = labelled.filter(lang.isNotNull() & text.rlike(r"\p{L}"))
    lang_counts = valid_df.groupBy(lang).count().take(max_languages + 1)
    if len(lang_counts) > max_languages:
        raise ValueError(f"Column {lang_col} holds more than {max_languages} languages")
    if not lang_counts:
        return {}

    row_hash = F.xxhash64(id_col, F.octet_length(text))
    sample_key = F.shiftrightunsigned(row_hash, 11) / (1 << 53)
    start = (
        F.pmod(row_hash, F.greatest(F.length(text) - sample_chars, F.lit(1))).cast(
            "int"
        )
        + 1
    )
    lang_total = F.create_map(*(F.lit(value) for row in lang_counts for value in row))[
        lang
    ]
    # Pre-filter so that each task does not shuffle a full sample of its own.
    candidates = valid_df.filter(
        sample_key * lang_total < 2 * samples_per_language + 100
    ).select(lang, F.substring(text, start, sample_chars), sample_key)
    excerpts = candidates.toDF("lang", "excerpt", "draw").distinct()
    sample = top_per_group(excerpts, ["lang"], ["draw"], samples_per_language, "place")
    excerpts_by_lang = sample.groupBy("lang").agg(F.collect_set("excerpt")).collect()
    return {
        language: _words(" ".join(sorted(texts)))
        for language, texts in excerpts_by_lang
    }


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    *,
    text_col: str = "text",
    min_margin: float = 0.02,
) -> DataFrame:
    """Return `docs` with `lang_pred`, `score` and `rejected`, based only on each row's full text.

    `score` is the margin, from 0 to 1: the fraction of bytes that the best dictionary saves over
    the second best (or over no dictionary, if there is only one). A text is `rejected` if its score
    is below `min_margin`; `lang_pred` still holds the best prediction, with ties broken by language
    name. Texts that are null or have no letters are labelled `und`, score 0 and are rejected, as
    are all texts when `dictionaries` is empty.

    Rows are classified independently, so duplicates are preserved. Other columns pass through
    unless their names collide with the output columns. Empty input returns no rows.
    """
    languages = sorted(dictionaries)
    contents = [dictionaries[lang] for lang in languages]

    def identify_batch(texts: pa.Array) -> Sequence:
        compressors = [_build_compressor(content) for content in contents]
        baseline = _build_compressor(PADDING)
        predictions = []
        for text in as_strings(texts):
            if not languages or not any(map(str.isalpha, text)):
                predictions.append((UNDETERMINED, 0.0, True))
                continue
            segments = _split_into_segments(_words(text))
            sizes = sorted(
                (_size(compressor, segments), lang)
                for compressor, lang in zip(compressors, languages)
            )
            runner_up_size = (
                sizes[1][0] if len(sizes) > 1 else _size(baseline, segments)
            )
            margin = max(1 - sizes[0][0] / runner_up_size, 0.0)
            predictions.append((sizes[0][1], margin, margin < min_margin))
        return list(zip(*predictions))

    output_schema = "lang_pred string, score double, rejected boolean"
    return with_batch_columns(
        docs, text_col, output_schema, identify_batch, chunk_bytes=8 * MIB
    )


def drop_unidentified(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    *,
    text_col: str = "text",
    **options,
) -> DataFrame:
    """Return the rows of `docs` that `identify_language` does not reject, unchanged.

    If `dictionaries` is empty, texts cannot be scored, so every row with a letter is kept.
    """
    if not dictionaries:
        return docs.filter(F.col(text_col).rlike(r"\p{L}"))
    return drop_flagged_rows(
        docs,
        text_col,
        "rejected",
        lambda df: identify_language(df, dictionaries, **options),
    )


def _words(text: str) -> bytes:
    """Lowercase `text` and strip ASCII digits and punctuation, which all languages share."""
    return b" ".join(
        [b"", *text.lower().encode().translate(_NOISE_TO_SPACE_TABLE).split(), b""]
    )


def _split_into_segments(words: bytes) -> list[bytes]:
    return [
        words[i : i + SEGMENT_BYTES] + PADDING
        for i in range(0, len(words), SEGMENT_BYTES)
    ]


def _size(compressor: zstandard.ZstdCompressor, segments: Sequence[bytes]) -> int:
    return sum(map(len, map(compressor.compress, segments)))


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=SEGMENT_BYTES,
        dict_size=len(content),
        strategy=zstandard.STRATEGY_GREEDY,
        search_log=3,
        min_match=4,
        write_content_size=False,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)

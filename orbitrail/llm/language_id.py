"""Compression-based language identification: predict the language whose dictionary compresses a text best.

Each language has a zstandard raw-content dictionary, which is simply text sampled from that language.
"""

from collections.abc import Iterator, Mapping
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from orbitrail.llm.texts import to_bytes_list, map_texts, iter_word_batches
from orbitrail.schemas import BOOLEAN, DOUBLE, STRING, struct_of

UNDETERMINED = "und"

# A long text matches itself more than any dictionary. Compressing in segments preserves the margin at any length.
SEGMENT_BYTES = 4096

# Maximum number of characters that one document contributes to a dictionary.
EXCERPT_CHARS = 2048

# The compressor does not search the last input bytes for matches, and stores the input raw unless it saves enough.
# This padding (bytes absent from cleaned text, then a run of zeros) makes matches count even in very short texts.
_TAIL = bytes(range(1, 10)) + bytes(40)

_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))

PREDICTION_SCHEMA = struct_of(lang=STRING, margin=DOUBLE, rejected=BOOLEAN)
_DICTIONARY_SCHEMA = struct_of(lang=STRING, content=BinaryType())


def train_dictionaries(
    labelled_df: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_docs: int = 512,
    dictionary_bytes: int = 1 << 16,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a dictionary for each language from excerpts of at most ``sample_docs`` of its documents.

    Texts are hashed into that many buckets, keeping the lowest hash in each. This deduplicates texts, avoids sending
    a whole language to one task, and is deterministic. Rows with a null language or no letters are ignored.
    Dictionaries are built on the executors, so the driver collects at most ``dictionary_bytes`` per language.
    """
    df = labelled_df.select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")
    )
    df = df.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).withColumn(
        "lot", F.xxhash64("text")
    )
    # Documents often begin with boilerplate, so start each excerpt at a pseudo-random offset.
    start = (
        F.pmod(
            F.xxhash64("lot"),
            F.greatest(F.length("text") - EXCERPT_CHARS + 1, F.lit(1)),
        )
        + 1
    )
    excerpt = F.make_valid_utf8(
        F.substring("text", start.cast("int"), EXCERPT_CHARS)
    ).alias("excerpt")
    buckets = df.select("lang", "lot", excerpt).groupBy(
        "lang", F.pmod("lot", F.lit(sample_docs)).alias("slot")
    )
    sampled_df = buckets.agg(F.min_by("excerpt", "lot").alias("excerpt"))

    def build_dictionary(excerpts: pa.Table) -> pa.Table:
        texts = _to_lowercase_bytes(
            excerpts.sort_by("slot")["excerpt"].combine_chunks()
        )
        content = _sample_excerpts_evenly(
            [b"".join(_iter_clean_segments(text)) for text in texts], dictionary_bytes
        )
        return pa.table({"lang": excerpts["lang"][:1], "content": [content]})

    dictionaries = dict(
        sampled_df.groupBy("lang")
        .applyInArrow(build_dictionary, _DICTIONARY_SCHEMA)
        .take(max_languages + 1)
    )
    if len(dictionaries) > max_languages:
        raise ValueError(
            f"{lang_col} holds more than {max_languages} languages; raise max_languages"
        )
    return {lang: bytes(dictionaries[lang]) for lang in sorted(dictionaries)}


def identify_language(
    text: Column | str, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> Column:
    """Predict the language of the whole text, returning a struct of ``lang``, ``margin`` and ``rejected``.

    The margin, from 0 to 1, is the best language's relative saving in compressed size over the runner-up, or over
    using no dictionary if there is only one language. Below ``min_margin`` the text is rejected, but ``lang`` still
    holds the best match. Ties go to the first language by code point. A text that is null or has no letters is ``und``
    and rejected. If ``dictionaries`` is empty, all texts are ``und``, but those with letters are not rejected.
    """
    languages = sorted(dictionaries)
    contents = [dictionaries[lang] for lang in languages] + [b""] * (
        len(languages) == 1
    )

    def build_predictor():
        compressors = [_build_compressor(content) for content in contents]
        overheads = [len(compressor.compress(_TAIL)) for compressor in compressors]

        def predict(lowercase_text: bytes) -> tuple[str, float, bool]:
            sizes = [0] * len(compressors)
            for segment in _iter_clean_segments(lowercase_text):
                segment += _TAIL
                for i, compressor in enumerate(compressors):
                    sizes[i] += max(1, len(compressor.compress(segment)) - overheads[i])
            best = min(range(len(languages)), key=sizes.__getitem__)
            margin = max(0.0, 1 - sizes.pop(best) / min(sizes))
            return languages[best], margin, margin < min_margin

        def predict_batch(texts: pa.BinaryArray) -> list[tuple[str, float, bool]]:
            texts = texts.cast(pa.large_string())
            has_letter_mask = pc.match_substring_regex(texts, r"\p{L}").to_pylist()
            return [
                (
                    predict(lowercase_text)
                    if has_letter and languages
                    else (UNDETERMINED, 0.0, not has_letter)
                )
                for lowercase_text, has_letter in zip(
                    _to_lowercase_bytes(texts), has_letter_mask
                )
            ]

        return predict_batch

    return map_texts(build_predictor, PREDICTION_SCHEMA, text)


def drop_unidentified(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.02,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`identify_language` rejects, keeping all columns. Rows are classified independently."""
    return docs.where(
        ~identify_language(text_col, dictionaries, min_margin)["rejected"]
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor whose savings come only from matches.

    Setting a target length makes the fast strategy store literals raw. If they were entropy-coded, a text with a
    small alphabet would compress as well with no matches as with the correct dictionary.
    """
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=5,
        hash_log=max(16, (len(content) - 1).bit_length()),
        window_log=max(18, len(content).bit_length() + 1),
        write_content_size=False,
    )
    if not content:
        return zstandard.ZstdCompressor(compression_params=parameters)
    dictionary = zstandard.ZstdCompressionDict(
        content + b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(compression_params=parameters, dict_data=dictionary)


def _to_lowercase_bytes(texts: pa.Array) -> list[bytes]:
    return to_bytes_list(pc.utf8_lower(texts).cast(pa.large_binary()))


def _iter_clean_segments(lowercase_text: bytes) -> Iterator[bytes]:
    """Yield segments without ASCII digits, punctuation or consecutive duplicate words, which carry no language signal."""
    for words in iter_word_batches(
        lowercase_text.translate(_NON_LETTERS_TO_SPACES), SEGMENT_BYTES
    ):
        if words:
            yield b" %b " % b" ".join([word for word, _ in groupby(words)])


def _sample_excerpts_evenly(excerpts: list[bytes], byte_budget: int) -> bytes:
    """Concatenate the middle of each excerpt within ``byte_budget``, reallocating quota that short ones leave unused."""
    parts = []
    for n_remaining, excerpt in zip(
        range(len(excerpts), 0, -1), sorted(excerpts, key=len)
    ):
        quota = min(len(excerpt), byte_budget // n_remaining)
        parts.append(excerpt[(len(excerpt) - quota) // 2 :][:quota])
        byte_budget -= quota
    return b"".join(parts)

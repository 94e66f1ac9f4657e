"""Byte-level BPE encoding and decoding of text columns with a pretrained vocabulary."""

import base64
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain, compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit
from pyspark.sql.types import BinaryType

from cohortlens.llm.batches import (
    broadcast_with_code,
    decoded,
    get_bytes_and_offsets,
    make_sliced_udf,
    utf8_bytes,
)
from cohortlens.llm.expressions import pack_row, unpack_row
from cohortlens.llm.transducer import MergeTransducer, Utf8StreamDecoder
from cohortlens.storage.filesystem import Location

# Pre-tokenization pattern for byte-level BPE. Matches contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16, the version tiktoken uses for pre-tokenization.
_NEWER_UNICODE_CHARS = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1"
    "\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff3\U00016ff4-\U00016ff6\U000187f8-\U000187ff"
    "\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    "\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96"
    "\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed"
    "\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    "\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
_NEWER = f"[{_NEWER_UNICODE_CHARS}]"
_UNASSIGNED = "\uffff"

# Maximum size of a broadcast vocabulary.
MAX_TOKENS = 1_000_000

# Texts longer than _LONG_TEXT are encoded in chunks of _STEP pieces. Decoding always uses chunks of _STEP ids.
_LONG_TEXT, _STEP = 1 << 18, 1 << 16
_ROUND_TRIP_TYPE = pa.struct([("token_ids", pa.binary()), ("decoded", pa.string())])


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a vocabulary from a rank file. Each line holds a Base64 token and its rank, which is also its id."""
    lines = map(str.split, Location(spark, path).read_text().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


class TextEncoder:
    """Pre-tokenizes texts into pieces and encodes them with the BPE merge transducer."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self._transducer = MergeTransducer(ranks)
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("The split pattern must not capture groups.")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Encode each text to token ids packed as little-endian unsigned 32-bit integers."""
        has_newer_chars = pc.match_substring_regex(
            pa.array(texts, pa.large_string()), _NEWER
        ).to_pylist()
        use_fast_path = [
            len(text) <= _LONG_TEXT and not has_newer
            for text, has_newer in zip(texts, has_newer_chars)
        ]
        fast_ids = self._encode_runs(
            [
                self._pattern.findall(text, concurrent=False)
                for text in compress(texts, use_fast_path)
            ]
        )
        return [
            next(fast_ids) if is_fast else self._encode_stepwise(text)
            for text, is_fast in zip(texts, use_fast_path)
        ]

    def _encode_stepwise(self, text: str) -> bytes:
        """Encode in chunks to limit memory use, treating post-Unicode 16 characters as unassigned when splitting."""
        masked = pc.replace_substring_regex(text, _NEWER, _UNASSIGNED).as_py()
        pieces = (
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        )
        return b"".join(
            next(self._encode_runs([chunk])) for chunk in batched(pieces, _STEP)
        )

    def _encode_runs(self, chunks: Sequence[Sequence[str]]) -> Iterator[bytes]:
        encoded = self._transducer.encode(
            pa.array(list(chain.from_iterable(chunks)), pa.binary())
        )
        ids = encoded.values.to_numpy().astype("<u4")
        offsets = encoded.offsets.take(np.cumsum([0, *map(len, chunks)]))
        return (
            ids[start:end].tobytes() for start, end in pairwise(offsets.to_pylist())
        )


class TextDecoder:
    """Decodes token ids to text."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._unknown = max(id_to_token) + 1
        self._tokens = pa.array(
            [
                id_to_token.get(rank, "\ufffd".encode())
                for rank in range(self._unknown + 1)
            ]
        )

    def stream(self, id_chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Decode incrementally, yielding the characters completed by each chunk, then flush any buffered bytes."""
        utf8_decoder = Utf8StreamDecoder()
        for ids in id_chunks:
            tokens = self._tokens.take(
                np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
            )
            yield utf8_decoder.feed(get_bytes_and_offsets(tokens)[0].tobytes())
        yield utf8_decoder.finish()

    def decode(self, ids: np.ndarray) -> str:
        """Decode a complete sequence of token ids."""
        return "".join(
            self.stream(
                ids[start : start + _STEP] for start in range(0, len(ids), _STEP)
            )
        )


def encode(
    docs: DataFrame,
    ranks: dict[bytes, int],
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
    pack: bool = False,
) -> DataFrame:
    """Add ``token_ids`` to ``docs``, as an array or, if ``pack`` is set, as little-endian unsigned 32-bit integers.

    Each match of ``pattern`` is encoded independently. Special tokens are not supported and are encoded as plain text.

    Rows are encoded independently, without truncation or a shuffle, so duplicate rows are preserved. Null or empty
    text yields no ids. Other columns pass through, and an existing ``token_ids`` column is replaced. Empty input
    produces empty output.
    """
    _validate_vocab_size(ranks)
    # Workers cache broadcast values across tasks, so the transducer arcs they have already built are reused.
    encoder = broadcast_with_code(docs.sparkSession, TextEncoder(ranks, pattern))

    def encode_batch(texts: pa.Array) -> list:
        sequences = encoder.value.encode(decoded(texts))
        return sequences if pack else [np.frombuffer(ids, "<i4") for ids in sequences]

    encode_udf = make_sliced_udf(
        encode_batch, pa.binary() if pack else pa.list_(pa.int32())
    )
    return docs.withColumn("token_ids", encode_udf(utf8_bytes(text_col)))


def decode(
    df: DataFrame, ranks: dict[bytes, int], token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` text column to ``df`` from token ids in either format produced by ``encode``.

    Unknown ids, null ids and invalid UTF-8 bytes become replacement characters. A null or empty sequence yields an
    empty string. Rows are decoded independently, and an existing ``decoded`` column is replaced.
    """
    _validate_vocab_size(ranks)
    decoder = broadcast_with_code(df.sparkSession, TextDecoder(ranks))
    is_packed = isinstance(df.select(token_ids_col).schema[0].dataType, BinaryType)

    def decode_batch(sequences: pa.Array) -> list[str]:
        if is_packed:
            return [
                decoder.value.decode(np.frombuffer(ids, "<u4"))
                for ids in sequences.to_pylist()
            ]
        return [
            decoder.value.decode(ids.values.fill_null(-1).to_numpy())
            for ids in sequences
        ]

    token_ids = coalesce(
        token_ids_col, lit(b"") if is_packed else array().cast("array<int>")
    )
    return df.withColumn(
        "decoded", make_sliced_udf(decode_batch, pa.string())(token_ids)
    )


def round_trip(
    docs: DataFrame,
    ranks: dict[bytes, int],
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Encode to packed ids and decode them in a single UDF, using one Python worker per task instead of two."""
    _validate_vocab_size(ranks)
    codec = broadcast_with_code(
        docs.sparkSession, (TextEncoder(ranks, pattern), TextDecoder(ranks))
    )

    def round_trip_batch(texts: pa.Array) -> list[tuple[bytes, str]]:
        encoder, decoder = codec.value
        return [
            (ids, decoder.decode(np.frombuffer(ids, "<u4")))
            for ids in encoder.encode(decoded(texts))
        ]

    packed_df = pack_row(
        docs,
        coded=make_sliced_udf(round_trip_batch, _ROUND_TRIP_TYPE)(utf8_bytes(text_col)),
    )
    return unpack_row(
        packed_df, {name: col("coded")[name] for name in _ROUND_TRIP_TYPE.names}
    )


def _validate_vocab_size(ranks: dict[bytes, int]) -> None:
    if not ranks or max(len(ranks), *ranks.values()) > MAX_TOKENS:
        raise ValueError(f"A vocabulary must have between 1 and {MAX_TOKENS} tokens.")

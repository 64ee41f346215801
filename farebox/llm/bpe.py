"""BPE encoding and decoding that matches the output of the `tokenizers` library.

Each task processes its partition in batches of a few megabytes. It applies merges to all distinct
words in a batch at once using a `PairIndex`, then concatenates the words' token ids for each text.
No shuffle is required.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from farebox.llm import arrays, batches
from farebox.llm.batches import Columns
from farebox.llm.pair_index import PairIndex
from farebox.llm.vocabulary import SPECIAL_TOKEN_MARKER, Vocabulary
from farebox.llm.words import TextBuffer

# Larger batches amortize the cost of each merge rank over more words.
_INDEX_BYTES = 2 * batches.BATCH_BYTES


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `token_ids` column encoding each `text` in full. Null text produces no tokens.

    Special tokens are not added, but any that appear literally in the text map to their ids.
    Truncation and padding settings in the tokenizer file are ignored.
    """
    broadcast_vocab = batches.broadcast_model(docs.sparkSession, vocabulary)

    def encode_batch(text: pa.Array) -> Columns:
        return {"token_ids": encode_texts(text, broadcast_vocab.value)}

    return batches.with_batch_columns(
        docs, ["text"], encode_batch, "token_ids array<int>", _INDEX_BYTES
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `decoded` column with the text of `token_ids`, including special tokens.

    If the tokenizer file defines no decoder, tokens are joined with spaces. Null and unknown ids
    are skipped, a null list decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    broadcast_vocab = batches.broadcast_model(encoded_df.sparkSession, vocabulary)

    def decode_batch(token_ids: pa.Array) -> Columns:
        return {"decoded": decode_ids(token_ids, broadcast_vocab.value)}

    return batches.with_batch_columns(
        encoded_df, ["token_ids"], decode_batch, "decoded string"
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine `encode` and `decode`, using one Python worker per task instead of two."""
    broadcast_vocab = batches.broadcast_model(docs.sparkSession, vocabulary)

    def round_trip_batch(text: pa.Array) -> Columns:
        token_ids = encode_texts(text, broadcast_vocab.value)
        return {
            "token_ids": token_ids,
            "decoded": decode_ids(token_ids, broadcast_vocab.value),
        }

    schema = "token_ids array<int>, decoded string"
    return batches.with_batch_columns(
        docs, ["text"], round_trip_batch, schema, _INDEX_BYTES
    )


def decode_ids(token_ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode a batch of token id lists into strings."""
    unknown_id = len(vocabulary.spellings) - 1
    ids = token_ids.flatten().fill_null(unknown_id).to_numpy()
    tokens = vocabulary.spellings.take(
        np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
    )
    offsets = arrays.lengths_to_offsets(
        token_ids.value_lengths().fill_null(0).to_numpy()
    )
    offsets -= np.searchsorted(pc.indices_nonzero(tokens.is_null()).to_numpy(), offsets)
    tokens_by_text = arrays.to_list_array(tokens.drop_null(), offsets)
    if not vocabulary.decodes_bytes:
        return pc.binary_join(tokens_by_text, b" ").cast(pa.string())
    joined = pc.binary_join(tokens_by_text, b"").to_pylist()
    return pa.array(
        [content.decode(errors="replace") for content in joined], pa.string()
    )


def encode_texts(text: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode a batch of texts into token id lists, deduplicating pieces and words first."""
    pieces, piece_offsets = _pieces(
        TextBuffer(text), vocabulary.splitter.parts_at_spaces
    )
    pieces = pieces.dictionary_encode()
    distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
    words, word_offsets = vocabulary.splitter.words(distinct_pieces)
    words = pa.array(words, pa.binary()).dictionary_encode()
    index = PairIndex(*_symbols(words.dictionary, vocabulary), vocabulary.merges)
    piece_token_ids = _concat_token_ids(
        arrays.to_list_array(*index.merge_all()), words.indices, word_offsets
    )
    return _concat_token_ids(piece_token_ids, pieces.indices, piece_offsets)


def _pieces(texts: TextBuffer, split_on_spaces: bool) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces and return them with the piece offsets of each text.

    With `split_on_spaces`, split before each space known to follow a visible character.
    """
    data = texts.data
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    if split_on_spaces:
        is_visible = (data > 0x20) & (data < 0x7F)
        is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        is_boundary[1:-1] = is_visible[:-1] & (data[1:] == ord(" "))
    is_boundary[texts.offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return arrays.to_binary_array(data, offsets).cast(pa.string()), np.searchsorted(
        offsets, texts.offsets
    )


def _concat_token_ids(
    part_token_ids: pa.Array, part_indices: pa.Array, offsets: Sequence[int]
) -> pa.Array:
    """Concatenate the token ids of the parts in each segment of `part_indices`."""
    ids = part_token_ids.take(part_indices)
    return arrays.to_list_array(ids.values, ids.offsets.take(offsets))


def _symbols(words: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial BPE symbols (one id per byte or special token) and the word offsets."""
    prefixed_tokens = [
        SPECIAL_TOKEN_MARKER + token.encode() for token in vocabulary.special_ids
    ]
    special_indices = pc.index_in(words, pa.array(prefixed_tokens, pa.binary()))
    texts = TextBuffer(
        pc.if_else(special_indices.is_valid(), SPECIAL_TOKEN_MARKER, words)
    )
    symbols = vocabulary.byte_ids[texts.data]
    last_positions = texts.offsets[1:] - 1
    special_ids = pa.array(vocabulary.special_ids.values(), pa.int32()).take(
        special_indices
    )
    symbols[last_positions] = pc.coalesce(
        special_ids, vocabulary.last_byte_ids[texts.data[last_positions]]
    )
    return symbols, texts.offsets

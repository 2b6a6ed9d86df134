"""Split documents into pieces for packing, and assemble packed pieces into sequences.

Token ids are stored in ``ids``, a binary column of little-endian uint32 values that a training
data loader can memory-map directly.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from sluicebox.llm.frames import (
    DOC_ID,
    alias_passthrough,
    passthrough_aliases,
    map_texts_chunked,
    restore_passthrough,
    text_or_empty,
)
from sluicebox.llm.tokens.encoding import BLOCK_BYTES, Encoder
from sluicebox.llm.tokens.vocabulary import Vocabulary

SEQUENCE_TOKENS = 4096
ID_BYTES = 4


def split_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    text_col: str = "text",
    keep_cols: Sequence[str] = DOC_ID,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it every ``capacity`` tokens.

    Returns the zero-based ``piece`` index, its ``start`` in the document, ``length`` and ``ids``.
    Null or empty text yields a single piece containing only ``end_id``.
    """
    encoder = Encoder(vocabulary)

    def split_tokens(token_lists: pa.ListArray) -> pa.Array:
        offsets = token_lists.offsets.to_numpy().astype(np.int64)
        ids = np.insert(token_lists.values.to_numpy(), offsets[1:], end_id).astype(
            "<u4"
        )
        offsets += np.arange(len(offsets))
        n_pieces = -(-np.diff(offsets) // capacity)
        piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        bounds = np.append(
            np.repeat(offsets[:-1], n_pieces) + capacity * piece_indices, len(ids)
        )
        return list_array(
            binary_array(ids, bounds * ID_BYTES), lengths_to_offsets(n_pieces)
        )

    def encode_and_split(texts: pa.Array) -> Iterator[list[pa.Array]]:
        return ([split_tokens(token_lists)] for token_lists in encoder.token_ids(texts))

    source = docs.select(
        *alias_passthrough(keep_cols), text_or_empty(text_col).alias("text")
    )
    aliases = passthrough_aliases(keep_cols)
    schema = "pieces array<binary>"
    encoded = map_texts_chunked(
        source, encode_and_split, schema, "text", aliases, BLOCK_BYTES
    )
    pieces = encoded.select(
        *aliases, F.posexplode("pieces").alias("piece", "ids")
    ).withColumns(
        {
            "start": F.col("piece").cast("long") * capacity,
            "length": F.expr(f"octet_length(ids) DIV {ID_BYTES}"),
        }
    )
    return restore_passthrough(pieces, keep_cols, ["piece", "start", "length", "ids"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``ids`` and piece ``offsets``.

    The offsets mark document boundaries, so a trainer can mask cross-document attention.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = (
        packed.filter(F.isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.expr("pieces.offset AS offsets")
    )

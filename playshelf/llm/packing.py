"""Tokenize documents and pack them into fixed-length sequences with little padding.

A document is split into pieces where it exceeds the context window, and once more only if it packs
poorly. Only the histogram of piece lengths is collected to the driver, to plan how many sequences
use each combination of lengths (`packing_plan`). Pieces are then assigned to slots by row number
in a distributed sort, which avoids sending all pieces of one length to a single task.

Token ids are stored as binary values of little-endian uint32, the format that trainers read.
"""

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    expr,
    floor,
    inline,
    least,
    lit,
    pmod,
    rpad,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from playshelf.functions.columns import bind_expression, constant_array
from playshelf.llm.arrays import SLICE_BYTES
from playshelf.llm.frames import Columns, prepare_corpus, settle, with_text_fields
from playshelf.llm.packing_plan import Plan, overpadded_fractions, plan_sequences
from playshelf.llm.tokenizer_files import read_tokenizer
from playshelf.llm.word_encoder import WordEncoder
from playshelf.operators.relational import number_rows

ID_BYTES = 4
MAX_BINS = 512
PIECE_KEY = ["doc_id", "start"]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    window: int,
    max_padding: float = 0.02,
    keep_ids: bool = True,
) -> DataFrame:
    """Return the pieces from `cut_into_pieces` with `ids_crc32`, positioned as in `place_pieces`.

    Some lengths pack poorly, for example when all exceed half the window. If the plan's padding
    exceeds `max_padding`, as many pieces as it puts in overpadded sequences are split in two and
    the plan is rebuilt. This tokenizes the texts a second time; set `max_padding` to 1 to disable
    it. If `keep_ids` is false, token ids are neither stored nor shuffled. Nulls and duplicates are
    handled as in `cut_into_pieces`.
    """
    n_bins = min(MAX_BINS, window)

    def materialize_and_plan(pieces: DataFrame) -> tuple[DataFrame, Plan]:
        checksum = crc32("ids").alias("ids_crc32")
        with_checksum = pieces.select(
            *PIECE_KEY, "length", checksum, "doc_tokens", "ids"
        )
        materialized = settle(with_checksum if keep_ids else with_checksum.drop("ids"))
        return materialized, _build_plan(materialized, window, n_bins)

    initial_pieces = cut_into_pieces(docs, tokenizer_path, eos_id, window)
    pieces, plan = materialize_and_plan(initial_pieces)
    if (fractions := overpadded_fractions(plan, n_bins, max_padding)).any():
        pieces, plan = materialize_and_plan(
            _split_pieces(initial_pieces, fractions, window)
        )
    return _apply_plan(pieces, plan, window, n_bins)


def cut_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, window: int
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split into pieces of at most `window` tokens.

    Each piece has `doc_id`, `start`, `length`, `ids` and `doc_tokens`. Null text is treated as
    empty, giving one piece with only the EOS token. Null and duplicate document ids are handled by
    `deduplicate_by_id`, other columns are ignored, and empty input gives empty output.
    """
    definition = read_tokenizer(docs.sparkSession, tokenizer_path)

    def make_kernel() -> Callable[[pa.Array], Columns]:
        encoder = WordEncoder(definition)
        return lambda texts: [encoder.encode(texts)]

    def split_ids(ids: Column) -> Column:
        n_ids = (F.length(ids) / ID_BYTES).cast("bigint")

        def build_piece(start: Column) -> Column:
            first_byte = (start * ID_BYTES + 1).cast("int")
            return struct(
                start.alias("start"),
                least(n_ids - start, lit(window)).alias("length"),
                substring(ids, first_byte, window * ID_BYTES).alias("ids"),
                n_ids.alias("doc_tokens"),
            )

        return transform(sequence(lit(0), n_ids - 1, lit(window)), build_piece)

    encoded = with_text_fields(
        prepare_corpus(docs), make_kernel, "ids binary", 8 * SLICE_BYTES
    )
    ids = concat("ids", lit(eos_id.to_bytes(ID_BYTES, "little")))
    return encoded.select("doc_id", inline(bind_expression(ids, split_ids)))


def place_pieces(pieces: DataFrame, window: int, max_bins: int = MAX_BINS) -> DataFrame:
    """Add or overwrite `sequence_id` and `offset`, both zero-based and contiguous.

    Each piece is keyed by `doc_id` and `start`, which also break ties, and has a `length` from 1
    to `window`. Lengths are rounded up into `max_bins` bins, which bounds the plan size and adds
    about half a bin of padding per piece. Only keys and lengths are sorted; the other columns are
    shuffled once.
    """
    n_bins = min(max_bins, window)
    pieces = settle(pieces.drop("sequence_id", "offset"))
    return _apply_plan(pieces, _build_plan(pieces, window, n_bins), window, n_bins)


def assemble_sequences(placed_pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return each sequence's `ids` (padded to `window`), `n_tokens`, and `pieces` for masking."""
    piece_metadata = struct("offset", "length", "doc_id", "start")
    ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    concatenated = aggregate(ids, lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return placed_pieces.groupBy("sequence_id").agg(
        rpad(concatenated, window * ID_BYTES, padding).alias("ids"),
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(piece_metadata)).alias("pieces"),
    )


def _length_bin(window: int, n_bins: int) -> Column:
    return ceil(col("length") * n_bins / window)


def _build_plan(pieces: DataFrame, window: int, n_bins: int) -> Plan:
    histogram = np.zeros(n_bins + 1, np.int64)
    for length, n_pieces in (
        pieces.groupBy(_length_bin(window, n_bins)).count().collect()
    ):
        if length not in range(1, n_bins + 1):
            raise ValueError(f"the length of a piece must be from 1 to {window}")
        histogram[length] = n_pieces
    return plan_sequences(histogram)


def _split_pieces(pieces: DataFrame, fractions: np.ndarray, window: int) -> DataFrame:
    """Split the given fraction of each bin's pieces in two, to get a wider variety of lengths.

    A hash of the piece key determines both the sampling and the split point, avoiding a shuffle.
    """
    n_bins = len(fractions) - 1
    start = col("start")
    length = col("length")
    length_bin = _length_bin(window, n_bins)
    key_hash = xxhash64(*PIECE_KEY)
    fraction = constant_array(fractions.tolist(), "double")[length_bin.cast("int")]
    is_sampled = shiftrightunsigned(key_hash, 32) / 2**32 < fraction
    split_at = when(
        is_sampled, floor(pmod(key_hash, length_bin) * window / n_bins)
    ).otherwise(0)

    def slice_piece(offset: Column, n_ids: Column) -> Column:
        first_byte = (offset * ID_BYTES + 1).cast("int")
        n_bytes = (n_ids * ID_BYTES).cast("int")
        return struct(
            (start + offset).alias("start"),
            n_ids.alias("length"),
            substring("ids", first_byte, n_bytes).alias("ids"),
        )

    parts = inline(
        array(slice_piece(lit(0), split_at), slice_piece(split_at, length - split_at))
    )
    return pieces.select("doc_id", parts, "doc_tokens").filter(length > 0)


def _apply_plan(pieces: DataFrame, plan: Plan, window: int, n_bins: int) -> DataFrame:
    schema = "slot_bin bigint, first bigint, last bigint, first_sequence bigint, in_each bigint"
    slots = pieces.sparkSession.createDataFrame(_slots(plan), schema)
    binned = pieces.select(
        *PIECE_KEY, "length", _length_bin(window, n_bins).alias("bin")
    )
    numbered = number_rows(binned.orderBy("bin", *PIECE_KEY), "number").rows
    join_condition = expr("bin = slot_bin AND number BETWEEN first AND last")
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(desc("number"))
    )
    assignments = (
        numbered.join(broadcast(slots), join_condition)
        .withColumn(
            "sequence_id", expr("first_sequence + (number - first) DIV in_each")
        )
        .select(*PIECE_KEY, "sequence_id", (end_offset - col("length")).alias("offset"))
    )
    return pieces.join(assignments, PIECE_KEY)


def _slots(plan: Plan) -> pa.Table:
    """Map ranges of piece row numbers, in ascending bin order, to the planned sequence ranges."""
    ranges_by_length = defaultdict(list)
    n_sequences = 0
    for combination, repeats in plan:
        for length, per_sequence in combination.items():
            ranges_by_length[length].append(
                (n_sequences, per_sequence, repeats * per_sequence)
            )
        n_sequences += repeats
    slots, offset = [], 0
    for length in sorted(ranges_by_length):
        for first_sequence, per_sequence, n_pieces in ranges_by_length[length]:
            slots.append(
                (length, offset + 1, offset + n_pieces, first_sequence, per_sequence)
            )
            offset += n_pieces
    columns = np.array(slots, np.int64).reshape(-1, 5).T
    return pa.table(
        list(columns), ["slot_bin", "first", "last", "first_sequence", "in_each"]
    )

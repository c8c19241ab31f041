"""Vectorized formatting of conversations as training text with a loss mask.

Each turn is rendered as `<|im_start|>role\\ntext<|im_end|>\\n`. In roles and texts, backslashes are
doubled and `<|` is escaped as `<\\|`, so content cannot be mistaken for a marker and `parse_turns`
recovers the input exactly.

To avoid building a string per turn or conversation, NumPy computes the lengths and offsets of all
segments in a batch and scatters markers, roles and texts into a single Arrow buffer.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    floor,
    octet_length,
    row_number,
    sort_array,
    struct,
)

from playshelf.llm.arrays import (
    to_ragged_bytes,
    lengths_to_offsets,
    concat_ranges,
    iter_slices,
    iter_text_slices,
)
from playshelf.llm.frames import Columns, map_batches, text_or_empty
from playshelf.operators.relational import repartition_for_compute

TURN_START = "<|im_start|>"
ROLE_END = "\n"
TURN_END = "<|im_end|>\n"
TEXT_ESCAPES = {"\\": "\\\\", "<|": "<\\|"}
ROLE_ESCAPES = TEXT_ESCAPES | {ROLE_END: "\\n"}
ESCAPE_PATTERN = re.compile(r"\\(.)")
FORMATTED_SCHEMA = (
    "conv_id bigint, first_turn bigint, overflow bigint, text string,"
    " loss_spans array<struct<start: bigint, end: bigint>>"
)
AUDIT_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint"
)


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", turns_per_row: int = 1024
) -> DataFrame:
    """Render conversations as `text`, with `loss_spans` (in code points) over `trained_role` texts.

    `turns` must have `conv_id`, `turn`, `role` and `text`; other columns are ignored. A conversation
    is one row if its turns are numbered from 0 and stay below `turns_per_row`. To bound task memory,
    longer ones are split across rows, to be read in order of `first_turn` (nulls last), `overflow`.

    Null roles and texts become empty strings. Null turns sort last, ties are broken by role and
    text, and duplicate rows are kept as separate turns. Rows with a null `conv_id` form a single
    conversation. Empty input produces empty output.
    """
    cleaned = turns.select(
        col("conv_id").cast("bigint"),
        col("turn").cast("bigint"),
        floor(col("turn") / turns_per_row).alias("section"),
        struct(
            text_or_empty("role").alias("role"), text_or_empty().alias("text")
        ).alias("said"),
    )
    turn_window = Window.partitionBy("conv_id", "section").orderBy("turn", "said")
    grouped = (
        repartition_for_compute(cleaned, "conv_id", "section")
        .withColumn(
            "overflow", floor((row_number().over(turn_window) - 1) / turns_per_row)
        )
        .groupBy("conv_id", "section", "overflow")
        .agg(
            F.min("turn").alias("first_turn"),
            sort_array(collect_list(struct("turn", "said")))["said"].alias("turns"),
            F.sum(octet_length("said.text")).alias("n_bytes"),
        )
    )
    return map_batches(
        grouped, partial(_format_batches, trained_role=trained_role), FORMATTED_SCHEMA
    )


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into one (role, text) pair per turn."""
    bodies = (turn.removeprefix(TURN_START) for turn in formatted.split(TURN_END)[:-1])
    return [tuple(map(unescape, body.split(ROLE_END, 1))) for body in bodies]


def unescape(text: str) -> str:
    return ESCAPE_PATTERN.sub(lambda match: "\n" if match[1] == "n" else match[1], text)


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of formatted conversations, to reconcile with the source.

    `turns_sha256` hashes each turn as role, newline, text, newline. `loss_sha256` hashes all the
    unescaped text in the loss spans. A conversation is hashed incrementally, one row at a time.
    """
    ordered = repartition_for_compute(formatted, "conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("first_turn"), "overflow"
    )
    return map_batches(ordered, _audit_batches, AUDIT_SCHEMA)


def _format_batches(
    batches: Iterator[pa.RecordBatch], trained_role: str
) -> Iterator[Columns]:
    for batch in batches:
        for chunk in iter_slices(lengths_to_offsets(np.asarray(batch["n_bytes"]))):
            rows = batch[chunk]
            text, loss_spans = _render_conversations(rows["turns"], trained_role)
            yield rows["conv_id"], rows["first_turn"], rows[
                "overflow"
            ], text, loss_spans


def _render_conversations(
    conversations: pa.ListArray, trained_role: str
) -> tuple[pa.Array, pa.Array]:
    roles, texts = conversations.flatten().flatten()
    n_turns = np.asarray(conversations.value_lengths())
    markers = [
        pa.repeat(marker, len(roles)) for marker in (TURN_START, ROLE_END, TURN_END)
    ]
    headers = [markers[0], _escape(roles, ROLE_ESCAPES), markers[1]]
    segments = [*headers, _escape(texts, TEXT_ESCAPES), markers[2]]
    first_segments = lengths_to_offsets(n_turns) * len(segments)

    sources = [to_ragged_bytes(segment) for segment in segments]
    byte_offsets = lengths_to_offsets(
        np.column_stack([source.lengths for source in sources]).ravel()
    )
    buffer = pa.allocate_buffer(byte_offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    for i, source in enumerate(sources):
        output[concat_ranges(byte_offsets[i : -1 : len(segments)], source.lengths)] = (
            source.values
        )
    row_offsets = pa.py_buffer(byte_offsets[first_segments])
    formatted = pa.LargeStringArray.from_buffers(
        len(conversations), row_offsets, buffer
    )

    char_offsets = lengths_to_offsets(
        np.column_stack([pc.utf8_length(segment) for segment in segments]).ravel()
    )
    is_trained = np.asarray(pc.equal(roles, trained_role))
    loss_segments = np.flatnonzero(is_trained) * len(segments) + len(headers)
    row_starts = np.repeat(char_offsets[first_segments[:-1]], n_turns)[is_trained]
    spans = [
        char_offsets[loss_segments] - row_starts,
        char_offsets[loss_segments + 1] - row_starts,
    ]
    return formatted, pa.ListArray.from_arrays(
        lengths_to_offsets(is_trained)[lengths_to_offsets(n_turns)],
        pa.StructArray.from_arrays(spans, ["start", "end"]),
    )


def _escape(values: pa.Array, escapes: dict[str, str]) -> pa.Array:
    for plain, escaped in escapes.items():
        values = pc.replace_substring(values, plain, escaped)
    return values


def _audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows = (row for batch in iter_text_slices(batches) for row in batch.to_pylist())
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(rows, itemgetter("conv_id"))
    )
    for batch in batched(digests, 4096):
        yield list(zip(*batch))


def _digest_conversation(conv_id: int | None, rows: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for row in rows:
        formatted_chars += len(row["text"])
        for role, text in parse_turns(row["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in row["loss_spans"]:
            loss_text = unescape(row["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )

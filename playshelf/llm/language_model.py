"""Score documents with an n-gram language model smoothed by deleted interpolation.

Each order interpolates its maximum-likelihood estimate with the next lower order, down to a uniform
distribution. The weight depends on the context count, bucketed by powers of two (Jelinek and
Mercer, 1980). Weights are fitted by expectation-maximization on leave-one-out counts: each training
document in turn is removed from the counts and predicted from all the others.

N-gram counts are never pruned or collected to the driver. Documents are stored in compressed
blocks. Each block pre-aggregates its n-gram counts and sends them as packed arrays to
hash-partitioned shards; each shard sums them and returns the global counts. This limits skew, as a
frequent n-gram adds only one entry per block to its shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    log2,
    monotonically_increasing_id,
    shiftright,
    when,
)

from playshelf.functions.columns import constant_array, total
from playshelf.llm.arrays import (
    Ragged,
    to_ragged_bytes,
    run_start_mask,
    decode_varints,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    iter_text_slices,
    encode_varints,
)
from playshelf.llm.frames import (
    Columns,
    map_batches,
    map_groups,
    deduplicate_by_id,
    settle,
    text_or_empty,
)
from playshelf.llm.words import hash_ngrams, hash_words, word_bounds
from playshelf.operators.relational import union_by_name

BEGIN, END = mix64(np.array([1, 2]))
# Leave-one-out tokens are counted by context bucket and estimate (rounded to a power of two) at
# each order. Each of the two fields takes this many bits of a 64-bit histogram cell key.
FIELD_BITS = 6
N_BUCKETS = 2**FIELD_BITS
MAX_ORDER = 5
EM_ITERATIONS = 200
SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
    " base_score double, score double"
)


@dataclass(frozen=True)
class TrainingTotals:
    """Document count, token count and vocabulary size of the training set."""

    documents: int
    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class ScoredCorpus:
    """Document `scores` and the fitted mixture `weights`, by order (from 1) and bucket.

    Bucket b holds the contexts with counts from 2^(b - 1) to 2^b - 1.
    """

    scores: DataFrame
    weights: np.ndarray


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    block_bytes: int = 4 * 2**20,
    shard_tokens: int = 2**19,
) -> ScoredCorpus:
    """Train on the documents for which `held_out` is not true, then score all documents.

    Text is split on ASCII whitespace, with A-Z lowercased and one end token appended. `score` is
    the log10 probability of the whole text, `base_score` is the same under a unigram model with
    add-0.5 smoothing, and `n_known` counts the tokens seen in training. Out-of-vocabulary words
    share one extra vocabulary entry.

    Null text is treated as empty, so it has one token. Without training documents every score is 0.
    Null and duplicate ids are handled by `deduplicate_by_id`, other columns are ignored, and empty
    input gives empty output. `block_bytes` and `shard_tokens` control task size and never affect
    the result.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
    corpus = deduplicate_by_id(
        docs.select(
            col("doc_id").cast("bigint").alias("doc_id"),
            text_or_empty().alias("text"),
            coalesce(held_out, lit(False)).alias("held_out"),
        )
    )
    schema = (
        "documents binary, tokens bigint, train_documents bigint, train_tokens bigint"
    )
    packed = map_batches(corpus, partial(_pack_blocks, block_bytes=block_bytes), schema)
    blocks = settle(packed.withColumn("block", monotonically_increasing_id()))
    n_tokens, *train_counts = blocks.select(*map(total, packed.columns[1:])).first()
    blocks = blocks.select("block", "documents")

    n_shards = math.ceil(n_tokens / shard_tokens)
    ngram_counts = [_exchange_counts(blocks, n, n_shards) for n in range(1, order + 1)]
    totals = TrainingTotals(
        *train_counts, ngram_counts[0].select(total("n_seen")).first()[0]
    )
    blocks_and_counts = union_by_name(blocks, *ngram_counts)

    count_fn = partial(_tally_deleted_estimates, order=order, totals=totals)
    partial_counts = map_groups(
        blocks_and_counts, "block", count_fn, "cell bigint, tokens bigint"
    )
    histogram = settle(
        partial_counts.groupBy("cell").agg(F.sum("tokens").alias("tokens"))
    )
    weights = _learn_weights(histogram, order, totals)
    score_fn = partial(_score_blocks, weights=weights, totals=totals)
    return ScoredCorpus(
        map_groups(blocks_and_counts, "block", score_fn, SCORES_SCHEMA), weights
    )


def fit_mixture_weights(
    buckets: np.ndarray, ratios: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit one mixture weight per bucket by EM, given each estimate's ratio to the lower order.

    Each component gets a pseudocount of 0.5, so no weight reaches 1 and no probability is 0.
    Bucket 0 holds the unseen contexts, which have no estimate.
    """
    weights = np.full(N_BUCKETS, 0.5)
    bucket_totals = np.bincount(buckets, counts, N_BUCKETS)
    for _ in range(EM_ITERATIONS):
        scaled = weights[buckets] * ratios
        expected = np.bincount(
            buckets, counts * scaled / (scaled + 1 - weights[buckets]), N_BUCKETS
        )
        weights = (expected + 0.5) / (bucket_totals + 1)
    # Forward-fill empty buckets: a context's full count can be one bucket above its leave-one-out
    # count.
    last_nonempty = np.maximum.accumulate(np.arange(N_BUCKETS) * (bucket_totals > 0))
    return np.append(0.0, weights[last_nonempty[1:]])


def _exchange_counts(blocks: DataFrame, n: int, n_shards: int) -> DataFrame:
    """Return the global training counts of distinct `n`-grams per block and shard, in hash order."""
    schema = "shard bigint, block bigint, hashes binary, counts binary"
    requests = map_batches(
        blocks, partial(_count_block_ngrams, n=n, n_shards=n_shards), schema
    )
    schema = "shard bigint, block bigint, counts binary, n_seen bigint"
    return settle(
        map_groups(requests, "shard", _aggregate_shard_counts, schema).withColumn(
            "n", lit(n)
        )
    )


def _learn_weights(
    histogram: DataFrame, order: int, totals: TrainingTotals
) -> np.ndarray:
    """Fit weights one order at a time, collecting only counts by bucket and rounded log ratio."""
    weights = []
    lower_prob = lit(1 / (totals.vocabulary + 1))
    for n in range(order):
        bucket, level = (
            shiftright("cell", (2 * n + field) * FIELD_BITS) % N_BUCKETS
            for field in (0, 1)
        )
        estimate = when(level > 0, F.pow(2.0, 1 - level)).otherwise(0.0)
        ratio = coalesce(F.pow(2.0, F.round(log2(estimate / lower_prob), 1)), lit(0.0))
        counts = histogram.groupBy(bucket.alias("bucket"), ratio.alias("ratio")).sum(
            "tokens"
        )
        sorted_counts = counts.toArrow().sort_by(
            [("bucket", "ascending"), ("ratio", "ascending")]
        )
        weights.append(fit_mixture_weights(*map(np.asarray, sorted_counts.columns)))
        weight = constant_array(weights[-1].tolist(), "double")[bucket.cast("int")]
        lower_prob = weight * estimate + (1 - weight) * lower_prob
    return np.array(weights)


class _TokenBlock:
    """A deserialized and tokenized block of documents."""

    def __init__(self, packed: pa.Scalar):
        self.documents = pa.ipc.open_stream(packed.as_buffer()).read_next_batch()
        self._words = hash_words(self.documents["text"])
        self.n_tokens = self._words.lengths + 1
        self.first_tokens = lengths_to_offsets(self.n_tokens)[:-1]
        self.is_training = np.repeat(
            ~np.asarray(self.documents["held_out"]), self.n_tokens
        )

    def distinct_grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted distinct `n`-gram hashes and the index of the one ending at each token."""
        offsets = lengths_to_offsets(self.n_tokens + n - 1)
        padded = np.full(offsets[-1], BEGIN)
        padded[concat_ranges(offsets[:-1] + n - 1, self._words.lengths)] = (
            self._words.values
        )
        padded[offsets[1:] - 1] = END
        ngrams = hash_ngrams(padded, n)[concat_ranges(offsets[:-1], self.n_tokens)]
        return np.unique(ngrams, return_inverse=True)

    def own_counts(self, ngram_idx: np.ndarray) -> np.ndarray:
        """Return the within-document count of each token's n-gram."""
        sorted_keys = np.sort(ngram_idx << 32 | np.arange(len(ngram_idx)))
        positions = sorted_keys & 0xFFFFFFFF
        counts = np.empty_like(ngram_idx)
        run_ids = np.cumsum(
            run_start_mask(sorted_keys >> 32, parent_indices(self.n_tokens)[positions])
        )
        counts[positions] = np.bincount(run_ids)[run_ids]
        return counts

    def contexts(self, counts: np.ndarray, n_documents: int) -> np.ndarray:
        """Return the next order's context counts, from the n-grams ending one token earlier."""
        context_counts = np.roll(counts, 1)
        context_counts[self.first_tokens] = n_documents
        return context_counts

    def sum_per_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.first_tokens)


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[Columns]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in _rebatch_into_blocks(batches, block_bytes):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        n_tokens = word_bounds(batch["text"])[0].lengths + 1
        train_lengths = n_tokens[~np.asarray(batch["held_out"])]
        yield [sink.getvalue().to_pybytes()], [n_tokens.sum()], [len(train_lengths)], [
            train_lengths.sum()
        ]


def _rebatch_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield full blocks regardless of batch size, carrying each remainder into the next batch."""
    remainder = []
    for batch in batches:
        *full_blocks, last = iter_text_slices(
            [pa.concat_batches([*remainder, batch])], block_bytes
        )
        yield from full_blocks
        remainder = [last]
    yield from remainder


def _count_block_ngrams(
    batches: Iterator[pa.RecordBatch], n: int, n_shards: int
) -> Iterator[Columns]:
    for batch in batches:
        for block_id, packed in zip(batch["block"].to_pylist(), batch["documents"]):
            block = _TokenBlock(packed)
            hashes, ngram_idx = block.distinct_grams(n)
            counts = np.bincount(ngram_idx[block.is_training], minlength=len(hashes))
            shards = (hashes >> 32) * n_shards >> 32
            shard_starts = np.flatnonzero(run_start_mask(shards))
            offsets = np.append(shard_starts, len(hashes))
            yield (
                shards[shard_starts],
                np.full(len(shard_starts), block_id),
                Ragged(hashes, offsets).to_binary(),
                encode_varints(Ragged(counts, offsets)),
            )


def _aggregate_shard_counts(requests: pa.RecordBatch) -> Iterator[Columns]:
    hashes = to_ragged_bytes(requests["hashes"])
    _, ngram_idx = np.unique(hashes.values.view(np.uint64), return_inverse=True)
    counts = np.bincount(ngram_idx, decode_varints(requests["counts"])).astype(np.int64)
    encoded_counts = encode_varints(Ragged(counts[ngram_idx], hashes.offsets // 8))
    n_seen = [np.count_nonzero(counts)] + [0] * (requests.num_rows - 1)
    yield requests["shard"], requests["block"], encoded_counts, n_seen


def _iter_blocks_with_counts(
    rows: pa.RecordBatch,
) -> Iterator[tuple[_TokenBlock, pa.RecordBatch]]:
    block_ids = np.asarray(rows["block"])
    is_block = np.asarray(rows["documents"].is_valid())
    for i in np.flatnonzero(is_block):
        yield _TokenBlock(rows["documents"][i]), rows.filter(
            (block_ids == block_ids[i]) & ~is_block
        )


def _corpus_counts(shard_counts: pa.RecordBatch, n: int) -> np.ndarray:
    """Decode the training counts of a block's distinct `n`-grams. Shard order is hash order."""
    return decode_varints(
        shard_counts.filter(np.asarray(shard_counts["n"]) == n).sort_by("shard")[
            "counts"
        ]
    )


def _context_bucket(context_counts: np.ndarray) -> np.ndarray:
    return np.frexp(context_counts)[1].astype(np.int64)


def _tally_deleted_estimates(
    rows: pa.RecordBatch, order: int, totals: TrainingTotals
) -> Iterator[Columns]:
    for block, shard_counts in _iter_blocks_with_counts(rows):
        train_mask = block.is_training
        context_counts = totals.tokens - np.repeat(block.n_tokens, block.n_tokens)
        cells = np.zeros(np.count_nonzero(train_mask), np.int64)
        for n in range(1, order + 1):
            _, ngram_idx = block.distinct_grams(n)
            counts = _corpus_counts(shard_counts, n)[ngram_idx] - block.own_counts(
                ngram_idx
            )
            ngram_freq = counts[train_mask]
            context_freq = context_counts[train_mask]
            neg_log_prob = np.rint(
                np.log2(np.maximum(context_freq, 1) / np.maximum(ngram_freq, 1))
            )
            level = (neg_log_prob.astype(np.int64) + 1) * (ngram_freq > 0)
            cells |= (
                _context_bucket(context_freq) | level << FIELD_BITS
            ) << 2 * FIELD_BITS * (n - 1)
            context_counts = block.contexts(counts, totals.documents - 1)
        yield np.unique(cells, return_counts=True)


def _score_blocks(
    rows: pa.RecordBatch, weights: np.ndarray, totals: TrainingTotals
) -> Iterator[Columns]:
    for block, shard_counts in _iter_blocks_with_counts(rows):
        orders = range(1, len(weights) + 1)
        ngram_counts = [
            _corpus_counts(shard_counts, n)[block.distinct_grams(n)[1]] for n in orders
        ]
        prob = 1 / (totals.vocabulary + 1)
        context_counts = np.array([totals.tokens])
        for counts, bucket_weights in zip(ngram_counts, weights):
            weight = bucket_weights[_context_bucket(context_counts)]
            prob = weight * counts / np.maximum(context_counts, 1) + (1 - weight) * prob
            context_counts = block.contexts(counts, totals.documents)
        unigram_prob = (ngram_counts[0] + 0.5) / (
            totals.tokens + 0.5 * (totals.vocabulary + 1)
        )
        yield (
            block.documents["doc_id"],
            block.documents["held_out"],
            block.n_tokens,
            block.sum_per_document(np.sign(ngram_counts[0])),
            np.full(len(block.n_tokens), totals.tokens),
            block.sum_per_document(np.log10(unigram_prob)),
            block.sum_per_document(np.log10(prob)),
        )

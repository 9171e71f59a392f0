"""Document scoring by masked pseudo-likelihood.

A window network learns to predict masked tokens from their left and right context. A document's
score is the sum, over all its tokens, of the log probability of the token given its context
(Salazar et al., "Masked Language Model Scoring", 2020).

The vocabulary covers every token in the corpus and stays in a DataFrame, so it can be any size.
Texts are tokenized once, in blocks, and only each block's distinct tokens are joined to it.

Every document is used for training. Documents are hashed into buckets (the ``lot`` column), and
buckets are assigned to the shards of each pass. A task runs gradient steps over a shard in a fixed
order, and Spark averages the shards' weights after each pass. The model is therefore independent
of the physical layout of the corpus.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    exp,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    try_divide,
    xxhash64,
)

from chemledger.llm.batches import (
    ASCII_SPACE,
    Batches,
    build_byte_class_table,
    hash_strings,
    list_array,
    tokenize,
)
from chemledger.llm.corpus import (
    document_key,
    checkpoint_and_release_shuffles,
    text_or_empty,
)
from chemledger.llm.window_network import TreePaths, RankTree, WindowNetwork
from chemledger.scaling.groups import repartition_for_compute
from chemledger.scaling.ranges import with_row_numbers
from chemledger.session import configure

# Approximate text size of a bucket, and the number of buckets trained sequentially as one shard.
LOT_BYTES = 2 << 20
LOTS_PER_SHARD = 8

_WORDS_AND_MARKS = build_byte_class_table(ASCII_SPACE, string.punctuation)
_BLOCK_BYTES = 3 << 20
_DOCUMENT_BYTES = 32
_TOKENS_PER_STEP = 1024
_TOKENS_SCORED_AT_ONCE = 2048
_LEARNING_RATE = 0.2
_WEIGHTS_PER_SLICE = 1024
_UPDATE_SCHEMA = "slice bigint, targets bigint, change array<float>"


@dataclass(frozen=True)
class Predictor:
    """Executor-side model state that operates on blocks, each a single-row batch.

    A block has ``doc_ids``, their ``n_tokens``, and ``codes``, the index of every token among the
    block's distinct tokens. Each value of ``ranks`` packs a code and its vocabulary rank as
    ``code * (tree.unseen + 1) + rank``.
    """

    tree: RankTree
    network: WindowNetwork
    weights: np.ndarray

    def score(self, batches: Batches) -> Batches:
        """Yield each document's id, token count and total log probability."""
        for block in _iter_single_row_batches(batches):
            counts = block["n_tokens"][0].values.to_numpy()
            doc_indices = np.repeat(np.arange(len(counts)), counts)
            log_probs = np.zeros(len(doc_indices))
            for batch_targets, context, paths in self._examples(
                block, np.arange(len(log_probs)), by_rank=True
            ):
                log_probs[batch_targets] = self.network.log_probabilities(
                    self.weights, context, paths
                )
            totals = np.bincount(doc_indices, log_probs, len(counts)).astype(float)
            columns = [block["doc_ids"][0].values, counts, totals]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "log_likelihood"])

    def learn(self, mask_rate: float, batches: Batches) -> Batches:
        """Run Adagrad over each shard and yield the weight deltas, one row per slice."""
        for _, blocks in groupby(
            _iter_single_row_batches(batches), lambda block: block["shard"][0]
        ):
            weights = self.weights.copy()
            squared_grad_sums = np.ones_like(self.weights)
            n_targets = 0
            for block_index, block in enumerate(blocks):
                rng = np.random.default_rng([block["lot"][0].as_py(), block_index])
                is_masked = (
                    rng.random(block["n_tokens"][0].values.to_numpy().sum()) < mask_rate
                )
                masked_indices = rng.permutation(np.flatnonzero(is_masked))
                for _, context, paths in self._examples(
                    block, masked_indices, by_rank=False
                ):
                    rows, grads = self.network.gradient(weights, context, paths)
                    squared_grad_sums[rows] = updated_sums = (
                        squared_grad_sums.take(rows, 0) + grads * grads
                    )
                    step = _LEARNING_RATE * grads / np.sqrt(updated_sums)
                    weights[rows] = weights.take(rows, 0) + step
                n_targets += len(masked_indices)
            if n_targets:
                split_points = range(
                    _WEIGHTS_PER_SLICE, weights.size, _WEIGHTS_PER_SLICE
                )
                deltas = np.split((weights - self.weights).ravel(), split_points)
                yield _build_update_batch(
                    range(len(deltas)), [n_targets] * len(deltas), deltas
                )

    def _examples(
        self, block: pa.RecordBatch, targets: np.ndarray, by_rank: bool
    ) -> Iterator:
        """Yield mini-batches of a block's targets with their contexts and tree paths.

        Texts are padded with rank 0 at both ends. ``by_rank`` sorts targets by rank, so the tokens
        in a mini-batch share most of their internal tree nodes.
        """
        packed_ranks, counts = (
            block[name][0].values.to_numpy() for name in ("ranks", "n_tokens")
        )
        ranks = np.sort(packed_ranks) % (self.tree.unseen + 1)
        codes = np.frombuffer(
            block["codes"][0].as_buffer(), np.min_scalar_type(len(ranks))
        )
        radius = self.network.radius
        positions = np.arange(len(codes)) + radius * np.repeat(
            np.arange(1, len(counts) + 1), counts
        )
        rows = self.network.rows(ranks)
        padded_rows = np.zeros(len(codes) + radius * (len(counts) + 1), rows.dtype)
        padded_rows[positions] = rows[codes]
        context_offsets = np.r_[-radius:0, 1 : radius + 1]
        batch_size = _TOKENS_SCORED_AT_ONCE if by_rank else _TOKENS_PER_STEP
        if by_rank:
            order = np.argsort(np.argsort(ranks)).astype(codes.dtype)
            targets = targets[np.argsort(order[codes[targets]], kind="stable")]
        for start in range(0, len(targets), batch_size):
            batch_targets = targets[start : start + batch_size]
            unique_ranks, inverse = np.unique(
                ranks.take(codes.take(batch_targets)), return_inverse=True
            )
            paths = TreePaths(
                *(
                    a.take(inverse, 0)
                    for a in self.tree.paths(unique_ranks, self.network.rows)
                )
            )
            yield batch_targets, padded_rows.take(
                positions.take(batch_targets)[:, None] + context_offsets
            ), paths


@dataclass(frozen=True)
class MaskedModel:
    """A trained predictor with its ``vocabulary`` (hash, rank) and training ``corpus`` blocks."""

    predictor: Predictor
    vocabulary: DataFrame
    corpus: DataFrame

    def score(self, docs: DataFrame | None = None) -> DataFrame:
        """Return (doc_id, n_tokens, log_likelihood, perplexity) for every row.

        Scores the training corpus if ``docs`` is omitted. Tokens are ASCII-lowercased words and
        runs of ASCII punctuation; an out-of-vocabulary token counts as seen once. A null, empty or
        blank text has no tokens, log likelihood 0 and a null perplexity. Duplicate rows each get a
        result, null ids are kept, other columns are ignored, and runtime is linear in text length.
        """
        blocks_df = self.corpus
        if docs is not None:
            blocks_df = _blocks(_select_texts(docs).withColumn("lot", lit(0)))
            blocks_df = _ranked(blocks_df, self.vocabulary, self.predictor.tree.unseen)
        id_type = blocks_df.schema["doc_ids"].dataType.elementType.simpleString()
        schema = f"doc_id {id_type}, n_tokens bigint, log_likelihood double"
        perplexity = exp(try_divide(-col("log_likelihood"), "n_tokens"))
        return blocks_df.mapInArrow(self.predictor.score, schema).withColumn(
            "perplexity", perplexity
        )


def train_masked_model(
    docs: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    mask_rate: float = 0.15,
    passes: int = 4,
) -> MaskedModel:
    """Train on all texts, split into ``passes`` parts, masking a ``mask_rate`` fraction of tokens.

    Tokens with equal counts are ranked by hash. Null and empty texts contribute no examples, long
    texts are not truncated, and every duplicate row is counted and trained on. Ids may be null,
    and other columns are ignored. If the corpus has no tokens, every text has perplexity 1.
    """
    blocks_df = _blocks(_shuffle_into_buckets(_select_texts(docs), max(passes, 1)))
    vocabulary, tree = _build_vocabulary(blocks_df)
    corpus_df = _ranked(blocks_df, vocabulary, tree.unseen)
    predictor = Predictor(tree, network, network.initial_weights())
    for pass_index in range(passes):
        pass_df = corpus_df.filter(col("lot") % passes == pass_index)
        pass_df = pass_df.withColumn(
            "shard", expr(f"lot div {passes * LOTS_PER_SHARD}")
        )
        shards_df = repartition_for_compute(pass_df, "shard").sortWithinPartitions(
            "lot", "block"
        )
        updates_df = shards_df.mapInArrow(
            partial(predictor.learn, mask_rate), _UPDATE_SCHEMA
        )
        mean_updates = checkpoint_and_release_shuffles(
            updates_df.repartition("slice").mapInArrow(_average_updates, _UPDATE_SCHEMA)
        ).toArrow()
        if len(mean_updates):
            delta = pc.list_flatten(mean_updates.sort_by("slice")["change"]).to_numpy()
            weights = predictor.weights + delta.reshape(predictor.weights.shape)
            predictor = replace(predictor, weights=weights)
    return MaskedModel(predictor, vocabulary, corpus_df)


def _select_texts(docs: DataFrame) -> DataFrame:
    configure(docs.sparkSession)
    return docs.select("doc_id", text_or_empty().alias("text"))


def _shuffle_into_buckets(texts_df: DataFrame, min_buckets: int) -> DataFrame:
    """Assign each text a hash bucket (``lot``), repartition by it and sort each bucket by hash."""
    (n_bytes,) = texts_df.agg(
        F.sum(octet_length("text").cast("bigint") + _DOCUMENT_BYTES)
    ).first()
    n_buckets = max(math.ceil((n_bytes or 0) / LOT_BYTES), min_buckets)
    hashed_df = texts_df.withColumn("draw", xxhash64(document_key()))
    bucketed_df = repartition_for_compute(
        hashed_df.withColumn("lot", pmod("draw", lit(n_buckets))), "lot"
    )
    return bucketed_df.sortWithinPartitions("lot", "draw").drop("draw")


def _blocks(texts_df: DataFrame) -> DataFrame:
    """Tokenize texts into numbered blocks with distinct token ``hashes`` and counts (``uses``)."""
    schema = (
        f"lot bigint, codes binary, doc_ids array<{texts_df.dtypes[0][1]}>, n_tokens array<bigint>, "
        "hashes array<bigint>, uses array<int>"
    )
    blocks_df = texts_df.mapInArrow(
        lambda batches: map(_tokenize_block, _runs(batches)), schema
    )
    return checkpoint_and_release_shuffles(
        blocks_df.withColumn("block", monotonically_increasing_id())
    )


def _build_vocabulary(blocks_df: DataFrame) -> tuple[DataFrame, RankTree]:
    """Build the frequency-ranked vocabulary and its rank tree.

    The tree collects one row per distinct count, which is fewer than sqrt(2n) rows for n tokens.
    """
    block_counts_df = blocks_df.select(inline(arrays_zip("hashes", "uses"))).toDF(
        "hash", "n"
    )
    counts_df = checkpoint_and_release_shuffles(
        block_counts_df.groupBy("hash").agg((-F.sum("n")).alias("minus_n"))
    )
    histogram = counts_df.groupBy("minus_n").count().toArrow().sort_by("minus_n")
    tree = RankTree.of(-histogram["minus_n"].to_numpy(), histogram["count"].to_numpy())
    return (
        checkpoint_and_release_shuffles(
            with_row_numbers(counts_df, [], ["minus_n", "hash"], "rank").drop("minus_n")
        ),
        tree,
    )


def _ranked(blocks_df: DataFrame, vocabulary: DataFrame, oov_rank: int) -> DataFrame:
    """Replace each block's hashes with ``ranks``, using ``oov_rank`` for unknown tokens.

    Only the ranks are checkpointed. They are joined back on each use to avoid copying the corpus.
    """
    packed_rank = col("code").cast("bigint") * (oov_rank + 1) + coalesce(
        "rank", lit(oov_rank)
    )
    ranks_df = checkpoint_and_release_shuffles(
        blocks_df.select("block", posexplode("hashes").alias("code", "hash"))
        .join(vocabulary.hint("merge"), "hash", "left")
        .groupBy("block")
        .agg(collect_list(packed_rank).alias("ranks"))
    )
    ranked_df = blocks_df.drop("hashes", "uses").join(
        ranks_df.hint("merge"), "block", "left"
    )
    return ranked_df.withColumn("ranks", coalesce("ranks", array()))


def _runs(batches: Batches) -> Batches:
    """Rebatch texts by bucket and cumulative size, independent of the input batch boundaries."""
    buffered, current_bucket, n_bytes = [], None, 0
    for batch in batches:
        start = 0
        sizes = pc.binary_length(batch["text"]).tolist()
        for row, (bucket, size) in enumerate(zip(batch["lot"].tolist(), sizes)):
            if n_bytes and (bucket != current_bucket or n_bytes >= _BLOCK_BYTES):
                yield pa.concat_batches([*buffered, batch.slice(start, row - start)])
                buffered, start, n_bytes = [], row, 0
            current_bucket = bucket
            n_bytes = n_bytes + size + _DOCUMENT_BYTES
        buffered.append(batch.slice(start))
    if n_bytes:
        yield pa.concat_batches(buffered)


def _tokenize_block(run: pa.RecordBatch) -> pa.RecordBatch:
    tokens = tokenize(
        pc.ascii_lower(run["text"].cast(pa.large_string())), _WORDS_AND_MARKS
    )
    list_values = {
        "doc_ids": run["doc_id"],
        "n_tokens": tokens.counts,
        "hashes": hash_strings(tokens.distinct).view(np.int64),
        "uses": np.bincount(tokens.codes).astype(np.int32),
    }
    codes = tokens.codes.astype(np.min_scalar_type(len(tokens.distinct)))
    columns = {
        name: pa.ListArray.from_arrays([0, len(v)], v)
        for name, v in list_values.items()
    }
    return pa.record_batch(
        {"lot": [run["lot"][0].as_py()], "codes": [codes.tobytes()], **columns}
    )


def _iter_single_row_batches(batches: Batches) -> Batches:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _average_updates(batches: Batches) -> Batches:
    """Average shard deltas weighted by target count, keeping only one running sum per slice."""
    sums, totals = {}, {}
    for batch in batches:
        deltas = batch["change"].to_numpy(zero_copy_only=False)
        for slice_id, n, delta in zip(
            batch["slice"].tolist(), batch["targets"].tolist(), deltas
        ):
            sums[slice_id] = sums.get(slice_id, 0) + n * delta.astype(np.float64)
            totals[slice_id] = totals.get(slice_id, 0) + n
    if sums:
        yield _build_update_batch(
            sums,
            totals.values(),
            [sums[slice_id] / totals[slice_id] for slice_id in sums],
        )


def _build_update_batch(
    slice_ids: Iterable[int], target_counts: Iterable[int], deltas: list
) -> pa.RecordBatch:
    columns = [list(slice_ids), list(target_counts), list_array(deltas, np.float32)]
    return pa.record_batch(columns, ["slice", "targets", "change"])

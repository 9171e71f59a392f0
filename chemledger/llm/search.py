"""Exact BM25 search using MaxScore, with bounds tightened by precomputed term pairs.

MaxScore skips posting lists whose combined maximum impacts cannot reach the current top-k threshold
(Turtle and Flood, "Query Evaluation: Strategies and Optimizations", 1995). Two terms rarely have
their maximum impact in the same document, so the index also stores the posting list intersection
and joint maximum impacts of every pair of frequent terms. Queries combine these into tighter upper
bounds.

The index is sharded by document. Each task indexes the texts it reads, so neither texts nor
postings are shuffled and frequent terms cause no skew. Spark aggregates the corpus statistics,
weights the query terms, runs the queries against all shards in size-bounded blocks, and ranks the
few candidates that the shards return.

A task sees only its local top scores, which give a weak pruning threshold in a large corpus. A
large index is therefore searched on a pilot sample of its shards first. The sample's k-th score is
a lower bound on the global k-th score, so every task can use it as its initial threshold without
changing the results.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from chemledger.llm.batches import (
    Batches,
    build_byte_class_table,
    iter_text_chunks,
    map_texts,
    tokenize,
    utf8_bytes,
)
from chemledger.llm.bloom import sparse_join
from chemledger.llm.corpus import checkpoint_and_release_shuffles
from chemledger.llm.index_shards import Shard, kth_largest
from chemledger.llm.words import SEPARATORS, words
from chemledger.scaling.joins import join_groups, splittable
from chemledger.session import configure
from chemledger.sources.filesystem import FileSystem, literal_path
from chemledger.sources.outputs import publish_folder

# Flush a shard once it reaches this many postings or documents.
SHARD_POSTINGS = 1 << 20
SHARD_DOCUMENTS = 1 << 14
# Approximate size of each block of queries sent to the tasks.
QUERY_BLOCK_BYTES = 8 << 20
# Above PILOT_TERMS total terms, sample 1 in PILOT_RATIO shards as a pilot. Applies recursively.
PILOT_TERMS = 1 << 30
PILOT_RATIO = 32
_TERM_BYTES = 16
_SHARDS_PER_RANKING = 1024
# Keep this low: Parquet reads and writes rows in batches, and each shard is a multi-megabyte row.
_SHARDS_PER_FILE = 4
_TERMS = build_byte_class_table(SEPARATORS)


@dataclass(frozen=True)
class Bm25:
    """BM25 in 64-bit integer arithmetic, so scores do not depend on platform or summation order.

    ``n_docs`` counts documents with at least one term, and ``n_terms`` is their total term count.
    """

    n_docs: int
    n_terms: int
    k1_tenths: int
    b_percent: int

    def weight_sql(self, doc_freq_sql: str) -> str:
        """Return a SQL expression for a term's IDF weight, given its document frequency."""
        return f"floor(1000 * ln({2 * self.n_docs + 2}D / (2 * {doc_freq_sql} + 1)))"

    def impacts(
        self, term_freqs: np.ndarray, doc_idx: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each posting's score contribution per unit of term weight."""
        length_scale = self.b_percent * self.n_docs
        norms = [
            100 - self.b_percent + length_scale * n // self.n_terms
            for n in lengths.tolist()
        ]
        return (
            10**9
            * term_freqs
            // (1000 * term_freqs + self.k1_tenths * np.array(norms)[doc_idx])
        )


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index with one row per shard: ``doc_ids``, ``terms``, ``dfs`` and a ``Shard``."""

    shards: DataFrame
    bm25: Bm25

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return each query's top ``k`` documents with score > 0 as (item_id, rank, doc_id, score).

        Queries are (item_id, text), and their terms are deduplicated. Rows that share an id,
        including null, are merged into one query. A query with no indexed terms returns no rows.
        Ties are broken by ascending ``doc_id``, nulls last. Other columns are ignored.
        """
        if k < 1:
            raise ValueError("A search returns one document or more")
        weighted_df = self._weighted(queries)
        (n_bytes,) = weighted_df.agg(F.sum("bytes")).first()
        n_blocks = math.ceil((n_bytes or 1) / QUERY_BLOCK_BYTES)
        block_id = pmod(xxhash64("item_id"), lit(n_blocks))
        pilot_dfs = self._pilots()
        result_dfs = [
            self._best(weighted_df.filter(block_id == n), pilot_dfs, k)
            for n in range(n_blocks)
        ]
        return reduce(DataFrame.union, result_dfs)

    def save(self, path: str) -> None:
        """Atomically write the index to ``path`` so it can be loaded with ``open_index``."""
        spark = self.shards.sparkSession

        def write_index(output_dir: str) -> None:
            self.shards.write.option("maxRecordsPerFile", _SHARDS_PER_FILE).parquet(
                output_dir
            )
            stats_json = json.dumps(asdict(self.bm25))
            FileSystem(spark, output_dir).publish_text(
                f"{output_dir}/_bm25.json", stats_json
            )

        publish_folder(spark, path, write_index)

    def _weighted(self, queries: DataFrame) -> DataFrame:
        """Attach corpus-wide IDF weights to each query's terms, keeping only positive weights."""
        terms_df = queries.select("item_id", explode(words(col("text"))).alias("term"))
        query_terms_df = checkpoint_and_release_shuffles(terms_df.distinct())
        shard_terms_df = self.shards.select(inline(arrays_zip("terms", "dfs"))).toDF(
            "term", "df"
        )
        query_vocab_df = query_terms_df.select("term").distinct()
        weights_df = (
            sparse_join(
                shard_terms_df,
                query_vocab_df,
                "term",
                "left_semi",
                octet_length("term"),
            )
            .groupBy("term")
            .agg(expr(self.bm25.weight_sql("sum(df)")).alias("weight"))
            .filter("weight > 0")
        )
        return checkpoint_and_release_shuffles(
            query_terms_df.join(splittable(weights_df, "term"), "term")
            .groupBy("item_id")
            .agg(
                collect_list(struct("term", "weight")).alias("terms"),
                F.sum(octet_length("term") + _TERM_BYTES).alias("bytes"),
            )
        )

    def _pilots(self) -> list[DataFrame]:
        """Return nested pilot samples of the shards, smallest first. Empty for a small index."""
        sample_dfs = [self.shards]
        n_terms = self.bm25.n_terms
        while n_terms > PILOT_TERMS:
            sample_dfs.insert(
                0,
                checkpoint_and_release_shuffles(
                    sample_dfs[0].sample(1 / PILOT_RATIO, seed=len(sample_dfs))
                ),
            )
            n_terms /= PILOT_RATIO
        return sample_dfs[:-1]

    def _best(self, block: DataFrame, pilot_dfs: list[DataFrame], k: int) -> DataFrame:
        """Run a query block on all shards, seeding score thresholds (``bar``) from the pilots."""
        queries_df = block.withColumn("bar", lit(1))
        for pilot_df in pilot_dfs:
            kth_hits_df = self._ranked(pilot_df, queries_df, k).filter(col("rank") == k)
            thresholds_df = kth_hits_df.selectExpr("item_id", "score AS bar")
            queries_df = join_groups(block, thresholds_df, ["item_id"], "left").fillna(
                {"bar": 1}
            )
        return self._ranked(self.shards, queries_df, k)

    def _ranked(self, shards_df: DataFrame, block: DataFrame, k: int) -> DataFrame:
        item_id_type = block.schema["item_id"].dataType.simpleString()
        doc_id_type = shards_df.schema["doc_ids"].dataType.elementType.simpleString()
        candidates_df = shards_df.drop("dfs").mapInArrow(
            partial(_top_k_per_shard, block.toArrow(), k),
            f"item_id {item_id_type}, doc_id {doc_id_type}, score bigint",
        )
        # For a large index, take each query's top k per salt bucket before the final ranking.
        n_buckets = math.ceil(
            self.bm25.n_terms / (SHARD_POSTINGS * _SHARDS_PER_RANKING)
        )
        salted_stages = (
            [[pmod(xxhash64("doc_id", "score"), lit(n_buckets))]]
            if n_buckets > 1
            else []
        )
        for salt_cols in (*salted_stages, []):
            window = Window.partitionBy("item_id", *salt_cols)
            rank = row_number().over(
                window.orderBy(desc("score"), asc_nulls_last("doc_id"))
            )
            candidates_df = candidates_df.withColumn("rank", rank).filter(
                col("rank") <= k
            )
        return checkpoint_and_release_shuffles(
            candidates_df.select("item_id", "rank", "doc_id", "score")
        )


def build_index(
    docs_df: DataFrame, k1_tenths: int = 8, b_percent: int = 90, paired_terms: int = 256
) -> SearchIndex:
    """Build a reusable index of every term in every row, checkpointed to the shared directory.

    Texts are tokenized as in ``words``. The ``paired_terms`` most frequent terms in each shard get
    pairwise posting lists, which affects only performance. Null or empty texts have no terms and do
    not count as documents. Every other row is a separate document, even if it is a duplicate or has
    a null id. Other columns are ignored, and long texts are not truncated.
    """
    if k1_tenths < 0 or not 0 <= b_percent <= 100 or paired_terms < 0:
        raise ValueError(
            "k1 and the paired terms cannot be negative, and b is a percentage"
        )
    configure(docs_df.sparkSession)
    lengths_df = docs_df.select(
        map_texts(col("text"), _count_terms, "bigint").alias("n")
    )
    n_docs, n_terms = lengths_df.agg(count_if(col("n") > 0), F.sum("n")).first()
    bm25 = Bm25(n_docs, n_terms or 1, k1_tenths, b_percent)
    texts_df = docs_df.select("doc_id", col("text").cast("string"))
    shard_fields_ddl = ", ".join(f"{name} binary" for name in Shard._fields)
    schema = f"doc_ids array<{texts_df.dtypes[0][1]}>, terms array<string>, dfs array<int>, {shard_fields_ddl}"
    return SearchIndex(
        checkpoint_and_release_shuffles(
            texts_df.mapInArrow(partial(_build_shards, bm25, paired_terms), schema)
        ),
        bm25,
    )


def open_index(spark: SparkSession, path: str) -> SearchIndex:
    """Load the index saved at ``path``. Searching it does not require the source documents."""
    stats = json.loads(FileSystem(spark, str(path)).read_text(f"{path}/_bm25.json"))
    return SearchIndex(
        configure(spark).read.parquet(literal_path(str(path))), Bm25(**stats)
    )


class _PostingsRun(NamedTuple):
    """Postings for one chunk of texts, with term and document indexes local to that chunk."""

    doc_ids: pa.Array
    vocabulary: pa.Array
    terms: np.ndarray
    docs: np.ndarray
    impacts: np.ndarray


def _count_terms(texts: pa.Array) -> pa.Array:
    data, offsets = utf8_bytes(texts)
    in_term = _TERMS.take(data).astype(bool)
    prev_in_term = np.append(False, in_term)
    prev_in_term[offsets] = False
    return pa.array(
        np.diff(np.flatnonzero(in_term & ~prev_in_term[:-1]).searchsorted(offsets))
    )


def _build_shards(bm25: Bm25, paired_terms: int, batches: Batches) -> Batches:
    runs, n_postings, n_docs = [], 0, 0
    for run in _runs(bm25, batches):
        runs.append(run)
        n_postings = n_postings + len(run.docs)
        n_docs = n_docs + len(run.doc_ids)
        if n_postings >= SHARD_POSTINGS or n_docs >= SHARD_DOCUMENTS:
            yield _merge_runs_into_shard(runs, paired_terms)
            runs, n_postings, n_docs = [], 0, 0
    if runs:
        yield _merge_runs_into_shard(runs, paired_terms)


def _runs(bm25: Bm25, batches: Batches) -> Iterator[_PostingsRun]:
    for batch in batches:
        for offset in range(0, len(batch), SHARD_DOCUMENTS):
            doc_ids, texts = batch.slice(offset, SHARD_DOCUMENTS).columns
            for chunk in iter_text_chunks(texts):
                chunk_doc_ids = pa.concat_arrays([doc_ids[: len(chunk)]])
                doc_ids = doc_ids[len(chunk) :]
                tokens = tokenize(pc.ascii_lower(chunk), _TERMS)
                term_doc_keys = (
                    tokens.codes.astype(np.int64) * len(chunk) + tokens.owners
                )
                postings, term_freqs = np.unique(term_doc_keys, return_counts=True)
                if len(postings):
                    term_ids, doc_idx = np.divmod(postings, len(chunk))
                    columns = (
                        term_ids,
                        doc_idx,
                        bm25.impacts(term_freqs, doc_idx, tokens.counts),
                    )
                    yield _PostingsRun(
                        chunk_doc_ids,
                        tokens.distinct,
                        *(c.astype(np.int32) for c in columns),
                    )


def _merge_runs_into_shard(
    runs: list[_PostingsRun], paired_terms: int
) -> pa.RecordBatch:
    """Merge runs, ordering terms by descending document frequency and documents by ascending id."""
    doc_ids = pa.concat_arrays([run.doc_ids for run in runs])
    vocabulary = pa.concat_arrays([run.vocabulary for run in runs]).dictionary_encode()
    term_ids = vocabulary.indices.to_numpy()[
        _to_global_indexes([(r.terms, r.vocabulary) for r in runs])
    ]
    doc_freqs = np.bincount(term_ids).astype(np.int32)
    term_order = np.argsort(-doc_freqs, kind="stable")
    doc_order = pc.array_sort_indices(doc_ids).to_numpy()
    doc_idx = np.argsort(doc_order).astype(np.int32)[
        _to_global_indexes([(r.docs, r.doc_ids) for r in runs])
    ]
    posting_order = np.argsort(
        np.argsort(term_order)[term_ids] * len(doc_ids) + doc_idx
    )
    impacts = np.concatenate([run.impacts for run in runs])[posting_order]
    shard = Shard.of(
        np.append(0, np.cumsum(doc_freqs[term_order])),
        doc_idx[posting_order],
        impacts,
        paired_terms,
    )
    list_values = {
        "doc_ids": doc_ids.take(doc_order),
        "terms": vocabulary.dictionary.take(term_order).cast(pa.string()),
        "dfs": pa.array(doc_freqs[term_order]),
    }
    columns = {
        name: pa.ListArray.from_arrays([0, len(v)], v)
        for name, v in list_values.items()
    }
    return pa.record_batch(
        columns | {name: [a.tobytes()] for name, a in shard._asdict().items()}
    )


def _to_global_indexes(indexed_arrays: list[tuple[np.ndarray, pa.Array]]) -> np.ndarray:
    """Convert per-array indexes to indexes into the concatenation of those arrays."""
    offsets = np.cumsum(
        [0, *(len(values) for _, values in indexed_arrays)], dtype=np.int32
    )
    return np.concatenate(
        [local_idx + offset for (local_idx, _), offset in zip(indexed_arrays, offsets)]
    )


def _top_k_per_shard(queries: pa.Table, k: int, batches: Batches) -> Batches:
    """Yield each shard's top k hits per query, pruned by scores from the task's earlier shards."""
    term_lists = queries["terms"].combine_chunks()
    query_terms = term_lists.flatten().field("term")
    weights = term_lists.flatten().field("weight").to_numpy()
    encoded_terms = query_terms.dictionary_encode()
    offsets = term_lists.offsets.to_numpy()
    top_scores = [np.zeros(0, np.int64)] * len(queries)
    initial_thresholds = queries["bar"].to_pylist()
    for batch in batches:
        for row in range(len(batch)):
            doc_ids = batch["doc_ids"][row].values
            buffers = (batch[name][row].as_buffer() for name in Shard._fields)
            shard = Shard(*(np.frombuffer(buffer, np.int32) for buffer in buffers))
            term_ids = _lookup_term_ids(encoded_terms, batch["terms"][row].values)
            hits = []
            for query_idx, prev_scores in enumerate(top_scores):
                matched_idx = offsets[query_idx] + np.flatnonzero(
                    term_ids[offsets[query_idx] : offsets[query_idx + 1]] >= 0
                )
                threshold = max(
                    kth_largest(prev_scores, k), initial_thresholds[query_idx]
                )
                doc_idx, scores = shard.top(
                    len(doc_ids),
                    term_ids[matched_idx],
                    weights[matched_idx],
                    k,
                    threshold,
                )
                if len(doc_idx):
                    top_scores[query_idx] = np.sort(np.append(prev_scores, scores))[-k:]
                    hits.append((np.full(len(doc_idx), query_idx), doc_idx, scores))
            if hits:
                hit_query_idx, doc_idx, scores = map(np.concatenate, zip(*hits))
                columns = [
                    queries["item_id"].take(hit_query_idx).combine_chunks(),
                    doc_ids.take(doc_idx),
                ]
                yield pa.record_batch(
                    [*columns, scores], ["item_id", "doc_id", "score"]
                )


def _lookup_term_ids(
    query_terms: pa.DictionaryArray, vocabulary: pa.Array
) -> np.ndarray:
    """Return the index of each query term in a shard's vocabulary, or -1 if it is missing."""
    dict_idx = pc.index_in(vocabulary, query_terms.dictionary).fill_null(-1).to_numpy()
    term_ids = np.full(len(query_terms.dictionary), -1)
    term_ids[dict_idx[dict_idx >= 0]] = np.flatnonzero(dict_idx >= 0)
    return term_ids[query_terms.indices.to_numpy()]

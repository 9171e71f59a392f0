"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string

import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit

from tests.helpers import data_dir, create_df, get_physical_plan

DOCS_SCHEMA = "doc_id bigint, text string"
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """
    key key_ words hashes at count n line lines dropped cleaned number result measures score
    size node component copy spans labels n_words n_tokens item_id fingerprint token_ids
""".split()

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "one"),
    (5, "ONE"),
    (6, "Über İ 😀 naïve\u00a0café\u2028end\x00x\x1cy"),
    (7, "a row that comes twice with the same id"),
    (7, "a row that comes twice with the same id"),
    (7, "another text under an id that is taken"),
    (None, "a text that has lost its id"),
    (None, None),
    (-(2**63), "1234 ... !!!"),
    (2**63 - 1, "\n\nlast\n"),
]


def random_text(
    seed, n_words: int, vocabulary: int = 5000, line_words: int = 12
) -> str:
    rng = random.Random(seed)
    return "".join(
        f"w{rng.randrange(vocabulary)}"
        + ("\n" if i % line_words == line_words - 1 else " ")
        for i in range(n_words)
    ).strip()


def create_docs_df(spark, rows, partitions: int = 3):
    return create_df(spark, DOCS_SCHEMA, rows).repartition(partitions)


def with_conflicting_columns(docs):
    extra_cols = [
        lit(f"my {name}").alias(name) for name in [*CONFLICTING_COLUMNS, "a.b"]
    ]
    return docs.select("*", *extra_cols, create_map(lit("k"), lit(1)).alias("Tags"))


def read_sample_rows(table: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir(scale)}/{table}.parquet", columns=list(columns)
    )
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )


def id_order(doc_id: int | None) -> tuple:
    return (doc_id is None, doc_id or 0)


def uses_python_udf(df) -> bool:
    return bool(re.search("Python|Arrow|Pandas", get_physical_plan(df)))


def with_read_counter(docs):
    """Return the documents and an accumulator that is incremented for every row Spark reads."""
    read_counter = docs.sparkSession.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            read_counter.add(len(batch))
            yield batch

    return docs.mapInArrow(count_reads, docs.schema), read_counter

"""Tests that per-task Arrow batch sizes are bounded and do not affect results."""

import pyarrow as pa

from tests.comparing import assert_rows_equal
from tests.llm.corpora import make_docs_df, random_text
from tillstream.llm.jaccard_join import similarity_groups
from tillstream.llm.substring_dedup import remove_duplicate_substrings
from tillstream.llm.tasks import SLICE_BYTES, map_batches

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_map_batches_splits_large_partition_into_bounded_batches(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(0, 3000, numPartitions=1).selectExpr(
        "repeat('x', 10000) AS text"
    )
    batch_sizes = [
        row.size
        for row in map_batches(texts_df, get_batch_sizes, "size long").collect()
    ]
    assert sum(batch_sizes) >= 30_000_000 and max(batch_sizes) < 3 * SLICE_BYTES


def test_session_batch_size_is_preserved_and_does_not_affect_results(spark, configure):
    configure({MAX_BATCH_BYTES_KEY: "200"})
    docs_df = make_docs_df(
        spark,
        [
            (doc_id, f"{random_text(doc_id % 5, 100)} end{doc_id}")
            for doc_id in range(30)
        ],
    )
    assert_rows_equal(
        similarity_groups(docs_df, block_shingles=500),
        [(doc_id, 97, doc_id % 5) for doc_id in range(30)],
    )
    removed_df = remove_duplicate_substrings(docs_df).select("doc_id", "n_removed")
    assert_rows_equal(
        removed_df, [(doc_id, 100 * (doc_id >= 5)) for doc_id in range(30)]
    )
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "200"

"""Running n-gram counts: a batch publishes its own files' counts, and readers add them up."""

from __future__ import annotations

from scriptorium.streaming import ngrams as ngram_stream

FILES = "file_id bigint, file_name string, body string"


def test_batches_publish_only_their_own_counts(spark, scratch):
    for i, body in enumerate(["a b a b", "a b c"]):
        spark.createDataFrame([(i, f"{i}.txt", body)], FILES).write.mode("append").parquet(f"{scratch}/landing")
        stream = spark.readStream.schema(FILES).parquet(f"{scratch}/landing")
        ngram_stream.run_ngram_counts(stream, f"{scratch}/counts", f"{scratch}/checkpoint")
    published = spark.read.parquet(f"{scratch}/counts").select("batch_id", "ngram", "count").collect()
    assert sorted(map(tuple, published)) == [(0, "a b", 2), (0, "b a", 1), (1, "a b", 1), (1, "b c", 1)]
    current = ngram_stream.current_ngram_counts(spark, f"{scratch}/counts").collect()
    assert sorted(map(tuple, current)) == [("a b", 3), ("b a", 1), ("b c", 1)]

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import arrays, tally
from farebox.llm.blocks import Blocks
from farebox.llm.jaccard_join import JaccardJoinConfig, find_similarity_groups
from farebox.llm.substring_dedup import remove_duplicate_substrings
from farebox.llm.tally import Hop, Aggregator, keys_to_slots
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_near_duplicate,
    make_documents_df,
    generate_text,
)

COUNTS = Aggregator(np.add, np.uint8)


@pytest.mark.parametrize("max_fan_out", [4096, 7, 3])
def test_totals_are_independent_of_fan_out(spark, monkeypatch, max_fan_out):
    monkeypatch.setattr(tally, "MAX_FAN_OUT", max_fan_out)
    skewed_key = F.when(F.col("id") % 3 == 0, -1).otherwise(
        F.pmod(F.hash("id"), F.lit(1000))
    )
    keys_df = spark.range(3000, numPartitions=3).select(
        skewed_key.cast("long").alias("key")
    )

    def build_entries(batch):
        return arrays.mix64(batch["key"].to_numpy()), np.ones(batch.num_rows, np.int64)

    def attach_totals(block_id, batch, lookup_totals):
        yield {"key": batch["key"], "total": lookup_totals(*build_entries(batch))}

    blocks = Blocks.pack(keys_df, block_bytes=300)
    actual = blocks.map_with_totals(
        build_entries, COUNTS, attach_totals, "key long, total long"
    ).collect()
    counts = Counter(row.key for row in keys_df.collect())
    assert sorted(actual) == sorted(
        (key, min(counts[key], 255)) for key in counts.elements()
    )


def test_shuffle_rows_per_block_are_bounded_for_large_corpus():
    num_buckets = 12_500_000
    keys = arrays.mix64(np.arange(300_000))
    shuffle_rows = Hop.first(COUNTS, num_buckets).send(
        1, keys_to_slots(keys, num_buckets), np.ones(len(keys), int)
    )
    assert len(shuffle_rows["receiver"]) <= tally.MAX_FAN_OUT


def test_hot_key_is_distributed_across_intermediate_reducers():
    num_buckets = 10_000
    hop = Hop.first(COUNTS, num_buckets)
    slot = keys_to_slots(arrays.mix64(np.arange(1)), num_buckets)
    rows_per_receiver = Counter(
        hop.send(block_id, slot, np.ones(1, int))["receiver"][0]
        for block_id in range(5000)
    )
    assert max(rows_per_receiver.values()) < 100


def test_operators_match_brute_force_with_multilevel_aggregation(spark, monkeypatch):
    monkeypatch.setattr(tally, "MAX_FAN_OUT", 3)
    rng = random.Random(1)
    originals = [generate_text(rng, 120) for _ in range(8)]
    texts = [
        make_near_duplicate(rng, rng.choice(originals), rng.randrange(4))
        for _ in range(40)
    ] + EDGE_CASE_TEXTS
    rows = list(enumerate(texts))
    docs_df = make_documents_df(spark, rows)
    join_config = JaccardJoinConfig(block_bytes=3000)
    assert sorted(
        find_similarity_groups(docs_df, join_config).collect()
    ) == brute_force.find_similarity_components(
        rows, join_config.shingle_words, join_config.similarity
    )
    actual = remove_duplicate_substrings(docs_df, block_bytes=3000).collect()
    assert sorted(actual) == brute_force.remove_duplicate_spans(rows)

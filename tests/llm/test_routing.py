import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from paychron.llm.blocks import BLOCK_BYTES
from paychron.llm.count_min import BYTES_PER_WORD, CountMin
from paychron.llm.routing import Route, gather
from paychron.llm.runtime import prepare_workers


@pytest.mark.parametrize("parts_per_relay", [1, 5, 23])
def test_each_block_receives_ordered_responses_from_complete_partitions(
    spark, parts_per_relay
):
    prepare_workers(spark)
    route = Route(23, parts_per_relay)
    rng = np.random.default_rng(1)
    hashes = np.sort(rng.integers(0, 2**64, 500, np.uint64))
    hashes[[0, -1]] = 0, 2**64 - 1
    blocks = [
        np.flatnonzero(rng.random(500) < fraction)
        for fraction in [0, 1, 0.01, *[0.2] * 9]
    ]
    request_counts = np.bincount(np.concatenate(blocks))

    def count_if_even(item):
        return pa.array(np.bincount(item)[item], mask=item % 2 == 1)

    request_tables = [
        route.scatter(n, hashes[items], item=items) for n, items in enumerate(blocks)
    ]
    requests_df = spark.createDataFrame(
        pa.concat_tables(request_tables[::-1]), route.schema(item="long")
    )
    responses = route.ask(requests_df, count_if_even, "long").toArrow()
    for block, items in enumerate(blocks):
        actual = gather(responses.filter(pc.field("block") == block))
        assert actual.tolist() == request_counts[items[items % 2 == 0]].tolist()


@pytest.mark.parametrize("text_bytes", [10**9, 2 * 10**12, 3 * 10**12, 10**14])
def test_shuffle_rows_batch_multiple_words_at_every_corpus_size(text_bytes):
    route = CountMin.for_text(text_bytes).route
    fan_out = max(
        math.ceil(route.n_parts / route.parts_per_relay), route.parts_per_relay
    )
    assert BLOCK_BYTES / BYTES_PER_WORD / fan_out >= (100 if route.is_relayed else 2.5)

"""Scatter-gather routing of batched requests between document blocks and hash partitions.

A block sends values, sorted by hash, to the partitions that own the hash ranges. Responses come
back in the same order, so entries do not need to carry a document id.

Blocks and partitions have a fixed size, so the array for each (block, partition) pair shrinks as
the corpus grows, eventually to one word per row. To avoid this, large corpora use a two-stage
shuffle: a relay collects the requests of several blocks for a range of partitions and forwards one
array per partition. This reduces the fan-out of each stage to the square root of the partition
count, and rows still hold over a hundred words at 100 TB.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paychron.llm.arrays import (
    to_list_array,
    flatten_to_numpy,
    list_sizes,
    numbers,
    parent_indices,
    run_start_mask,
    whole,
)

# Shuffle overhead is about 40 bytes per row, and relaying adds about 15 bytes per word. They break
# even at this partition count (about 2.5 TB of text), where a block has 2-3 words per partition.
MAX_DIRECT_PARTS = 2**18

_ROUTING_COLUMNS = ("block", "part", "relay", "owner")

RequestHandler = Callable[..., pa.Array]


@dataclass(frozen=True)
class Route:
    """Routing to `n_parts` hash partitions, directly or via relays of `parts_per_relay` each."""

    n_parts: int
    parts_per_relay: int = 1

    @classmethod
    def to(cls, n_parts: int) -> "Route":
        """Choose the cheaper of direct and relayed routing. Both give the same results."""
        return cls(n_parts, 1 if n_parts <= MAX_DIRECT_PARTS else math.isqrt(n_parts))

    @property
    def is_relayed(self) -> bool:
        return self.parts_per_relay > 1

    def schema(self, **sql_types: str) -> str:
        """Return the DDL output schema of `scatter` for payload columns of the given SQL types."""
        sql_types |= {"onward": "smallint"} if self.is_relayed else {}
        return ", ".join(
            ["block int, part int", *(f"{n} array<{t}>" for n, t in sql_types.items())]
        )

    def scatter(
        self, block: int, hashes: np.ndarray, **columns: np.ndarray
    ) -> pa.Table:
        """Split `columns` by hash into one row per destination. `hashes` must be sorted."""
        parts = ((hashes >> np.uint64(32)) * np.uint64(self.n_parts)) >> np.uint64(32)
        parts = parts.astype(np.int32)
        if self.is_relayed:
            parts, local_parts = np.divmod(parts, self.parts_per_relay)
            columns["onward"] = local_parts.astype(np.int16)
        parts, list_columns = _group_by_sorted_key(parts, columns)
        return pa.table(
            {"block": np.full(len(parts), block, np.int32), "part": parts}
            | list_columns
        )

    def ask(
        self, questions: DataFrame, handler: RequestHandler, response_type: str
    ) -> DataFrame:
        """Process the scattered requests in `questions` and return responses for `gather`.

        `handler` receives all entries of one partition as a flat array per column, and returns one
        value of the SQL type `response_type` per entry. Null responses are dropped.
        """
        response_schema = f"block int, part int, answers array<{response_type}>"
        if not self.is_relayed:
            return questions.groupBy("part").applyInArrow(
                lambda requests: _build_response_table(
                    requests, handler(**_flatten_requests(requests))
                ),
                response_schema,
            )

        def handle_requests(requests: pa.Table) -> pa.Table:
            responses = to_list_array(
                handler(**_flatten_requests(requests)), _request_sizes(requests)
            )
            return requests.select(["relay", "part", "owner"]).append_column(
                "answers", responses
            )

        # A relay's fan-in equals a block's fan-out, so each relay holds about one block of data.
        blocks_per_relay = math.ceil(self.n_parts / self.parts_per_relay)
        requests_df = questions.withColumn(
            "relay", F.floor(F.col("block") / blocks_per_relay).cast("int")
        )
        payload_ddl = questions.drop(*_ROUTING_COLUMNS, "onward").schema.toDDL()
        routing_ddl = "relay int, part int, owner int"
        forwarded_df = requests_df.groupBy("relay", "part").applyInArrow(
            _forward_requests, f"{routing_ddl}, {payload_ddl}"
        )
        responses_df = forwarded_df.groupBy("part", "owner").applyInArrow(
            handle_requests, f"{routing_ddl}, answers array<{response_type}>"
        )
        # Re-alias the columns to avoid ambiguous references, since both sides share a lineage.
        grouped_requests = requests_df.toDF(*requests_df.columns).groupBy(
            "relay", "part"
        )
        return grouped_requests.cogroup(
            responses_df.groupBy("relay", "part")
        ).applyInArrow(_forward_responses, response_schema)


def gather(responses: pa.Table) -> np.ndarray:
    """Concatenate a block's responses from all partitions, in the original request order."""
    return flatten_to_numpy(responses.sort_by("part")["answers"])


def _forward_requests(questions: pa.Table) -> pa.Table:
    """Regroup a relay's requests into one row per destination partition.

    Sorting by block keeps the order the same on the response path and after executor loss.
    """
    payload = _flatten_requests(questions.sort_by("block"))
    local_parts = payload.pop("onward").astype(np.int32)
    order = np.argsort(local_parts, kind="stable")
    owners, list_columns = _group_by_sorted_key(
        local_parts[order], {name: payload[name][order] for name in payload}
    )
    relay_keys = {
        name: pa.repeat(questions[name][0], len(owners)) for name in ("relay", "part")
    }
    return pa.table(relay_keys | {"owner": owners} | list_columns)


def _forward_responses(questions: pa.Table, answered: pa.Table) -> pa.Table:
    questions = questions.sort_by("block")
    order = np.argsort(flatten_to_numpy(questions["onward"]), kind="stable")
    responses = whole(answered.sort_by("owner")["answers"]).flatten()
    return _build_response_table(questions, responses.take(np.argsort(order)))


def _build_response_table(questions: pa.Table, responses: pa.Array) -> pa.Table:
    sizes = _request_sizes(questions)
    if responses.null_count:
        sizes = np.bincount(
            parent_indices(sizes)[numbers(responses.is_valid())], minlength=len(sizes)
        )
    response_lists = to_list_array(responses.drop_null(), sizes)
    return questions.select(["block", "part"]).append_column("answers", response_lists)


def _group_by_sorted_key(
    keys: np.ndarray, columns: dict[str, np.ndarray]
) -> tuple[np.ndarray, dict]:
    """Return the distinct keys and each column's values grouped by key. `keys` must be sorted."""
    group_starts = np.flatnonzero(run_start_mask(keys))
    sizes = np.diff(group_starts, append=len(keys))
    return keys[group_starts], {
        name: to_list_array(values, sizes) for name, values in columns.items()
    }


def _flatten_requests(questions: pa.Table) -> dict[str, np.ndarray]:
    return {name: flatten_to_numpy(questions[name]) for name in _carried(questions)}


def _request_sizes(questions: pa.Table) -> np.ndarray:
    return list_sizes(questions[_carried(questions)[0]])


def _carried(questions: pa.Table) -> list[str]:
    return [name for name in questions.column_names if name not in _ROUTING_COLUMNS]

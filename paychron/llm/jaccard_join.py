"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

1. Deduplicate identical texts. A count-min sketch then identifies shingles unique to one text.
   These are excluded from the matrix, and texts with too many of them are pruned before grouping.
2. Partition the shingle sets by similarity into groups of bounded size. Each group stores the
   union of its members' shingles, which forms its row of the matrix.
3. Find candidate groups by probing the matrix with the queries' rarest shingles, at least one of
   which a qualifying group must contain. A query's overlap with a group's union is an upper bound
   on its overlap with any member.
4. Compare a query with a group's members only if that upper bound meets the threshold.
5. When near duplicates span many groups, group those close to their centre separately. They form
   a clique, whose edges are counted without pairwise comparisons.

See Li, Yu and Koudas, LES3: Learning-based Exact Set Similarity Search, 2021.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paychron.llm.arrays import (
    to_list_array,
    flatten_to_numpy,
    list_sizes,
    numbers,
    sizes_to_offsets,
    parent_indices,
    run_start_mask,
    whole,
)
from paychron.llm.blocks import BLOCK_BYTES, BlockPartitioner
from paychron.llm.cliques import assign_cliques
from paychron.llm.components import (
    TILE_SCHEMA,
    Nodes,
    summarize_cliques,
    summarize_tile,
    with_components,
)
from paychron.llm.count_min import CountMin
from paychron.llm.frames import (
    broadcast_or_salted_lookup,
    text_digest,
    salted_lookup,
    select_with_aliases,
)
from paychron.llm.runtime import keeping_only_result
from paychron.llm.words import WordIndex
from paychron.operators.rows import first_row_per_key, union_all
from paychron.sources.workspace import materialize

GROUP_MEMBERS = 512
GROUP_TOKENS = 2**19
MAX_BROADCAST_IDS = 4_000_000

_COLUMNS_AT_ONCE = 4096
_SETS = (
    "node long, digest binary, copies long, n_shingles long, anchor long, n_probes int, "
    "tokens array<long>"
)


@keeping_only_result
def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    min_percent: int = 80,
    group_members: int = GROUP_MEMBERS,
    block_bytes: int = BLOCK_BYTES,
    sketch: CountMin | None = None,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least `min_percent`.

    Returns each row's `doc_id`, `n_shingles`, `n_links` (the number of other rows directly linked
    to it) and `component_id` (the smallest id in its connected component).

    Shingles are `width` ASCII-lowercased words, compared by a 64-bit hash; a shorter text is a
    single shingle. Null texts and texts without words have no links. Rows with the same id share
    one graph node, and rows with a null id are dropped because no edge can reference them.
    `group_members`, `block_bytes` and `sketch` affect performance only.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be above 0 and at most 100")
    join = _SimilarityJoin(width, min_percent)
    text = F.coalesce("text", F.lit(""))
    texts = select_with_aliases(
        docs.where(F.col("doc_id").isNotNull()),
        doc_id=F.col("doc_id").cast("long"),
        digest=text_digest(text),
        text=text,
    )
    doc_digests = materialize(
        select_with_aliases(texts, "doc_id", "digest", n_bytes=F.octet_length("text"))
    )
    unique_texts = materialize(
        doc_digests.groupBy("digest").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("copies")
        )
    )
    text_bytes = doc_digests.agg(F.sum("n_bytes")).first()[0] or 0
    keyed_texts = select_with_aliases(
        texts, "digest", "text", place=F.xxhash64("doc_id", "digest")
    )
    blocks = BlockPartitioner(keyed_texts, text_bytes, block_bytes)

    sets = materialize(
        join.shared_sets(blocks, unique_texts, sketch or CountMin.for_text(text_bytes))
    )
    groups = materialize(
        _build_candidate_groups(sets.where("n_probes > 0"), group_members, min_percent)
    )
    verified_tiles = join.meetings(groups).mapInArrow(join.open_groups, TILE_SCHEMA)
    nodes = F.arrays_zip("members.node", "members.copies")
    tiles = verified_tiles.unionByName(
        summarize_cliques(groups.select("clique", F.inline(nodes)))
    )

    components = materialize(
        with_components(sets.drop("anchor", "n_probes", "tokens"), tiles)
    )
    has_words = F.col("n_shingles") > 0
    return select_with_aliases(
        salted_lookup(
            doc_digests, components, "digest", "copies", F.xxhash64("doc_id")
        ),
        "doc_id",
        "n_shingles",
        n_links=F.when(has_words, F.col("n_links")).otherwise(0),
        component_id=F.when(has_words, F.col("component_id")).otherwise(
            F.col("doc_id")
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the first row of each `jaccard_components` component, ordered by id and then text.

    Rows with a null id or no words have no links, so they are kept.
    """
    linked = jaccard_components(docs, width, min_percent).where("n_links > 0")
    canonical_counts = linked.where("doc_id = component_id").groupBy("doc_id").count()
    tied_ids = materialize(canonical_counts.where("count > 1").select("doc_id"))
    ids_to_drop = (
        linked.where("doc_id != component_id").select("doc_id").union(tied_ids)
    )
    if ids_to_drop.count() <= MAX_BROADCAST_IDS:
        ids_to_drop = F.broadcast(ids_to_drop)
    deduplicated = docs.join(
        ids_to_drop, docs["doc_id"] == ids_to_drop["doc_id"], "left_anti"
    )
    if tied_ids.isEmpty():
        return deduplicated
    tied_docs = docs.join(tied_ids, docs["doc_id"] == tied_ids["doc_id"], "left_semi")
    tied_docs = select_with_aliases(tied_docs, "doc_id", "text", row=F.struct("*"))
    return deduplicated.union(
        first_row_per_key(tied_docs, ["doc_id"], ["text"]).select("row.*")
    )


def _build_candidate_groups(
    sets: DataFrame, group_members: int, min_percent: int
) -> DataFrame:
    """Group shingle sets by clique or anchor and by size bucket, salting oversized groups."""
    size_bucket = F.ceil(F.log2(F.col("n_shingles") + 1))
    capacity = F.greatest(
        F.lit(1), F.least(F.lit(group_members), GROUP_TOKENS / F.pow(2, size_bucket))
    )
    sets = sets.withColumns(
        {"family": F.xxhash64("anchor", size_bucket), "room": capacity}
    )
    skewed_families = _find_skewed_families(sets)
    if skewed_families.isEmpty():
        sets = sets.withColumn("clique", F.lit(None).cast("long"))
    else:
        clique_key = F.when(
            F.col("clique").isNotNull(), F.xxhash64("clique", size_bucket)
        )
        sets = assign_cliques(sets, skewed_families, min_percent)
        sets = sets.withColumn("family", F.coalesce(clique_key, "family"))
        skewed_families = _find_skewed_families(sets)
    salt = F.xxhash64("digest")
    sets = broadcast_or_salted_lookup(sets, skewed_families, "family", "n_sets", salt)

    group_key = F.xxhash64(
        "family", F.pmod(salt, F.coalesce("n_slices", F.lit(1)))
    ).alias("group")
    member = F.struct("node", "copies", "n_shingles", "n_probes", "tokens")
    groups = sets.groupBy(group_key, "clique").agg(
        F.collect_list(member).alias("members")
    )
    prefixes = F.transform(
        "members", lambda member: F.slice(member.tokens, 1, member.n_probes)
    )
    return groups.withColumns(
        {
            "token_union": F.sort_array(F.array_distinct(F.flatten("members.tokens"))),
            "probes": F.array_distinct(F.flatten(prefixes)),
            "smallest": F.array_min("members.n_shingles"),
            "largest": F.array_max("members.n_shingles"),
            "n_members": F.size("members"),
        }
    )


def _find_skewed_families(sets: DataFrame) -> DataFrame:
    families = sets.groupBy("family").agg(
        F.count("*").alias("n_sets"),
        F.ceil(F.count("*") / F.min("room")).alias("n_slices"),
    )
    return materialize(families.where("n_slices > 1"))


class _GroupMembers:
    """A group's shingle sets as a sparse incidence matrix over the tokens in `token_union`."""

    def __init__(self, members: pa.StructArray, token_union: np.ndarray):
        self.nodes = Nodes(
            numbers(members.field("node")), numbers(members.field("copies"))
        )
        self.sizes = numbers(members.field("n_shingles"))
        tokens = flatten_to_numpy(members.field("tokens"))
        columns = np.searchsorted(token_union, tokens)
        in_union = token_union.take(columns, mode="clip") == tokens
        self.owners = parent_indices(list_sizes(members.field("tokens")))[in_union]
        self.columns = columns[in_union]

    def incidence(self, start: int, stop: int) -> np.ndarray:
        in_range = (self.columns >= start) & (self.columns < stop)
        matrix = np.zeros((len(self.sizes), stop - start), np.float32)
        matrix[self.owners[in_range], self.columns[in_range] - start] = 1
        return matrix


@dataclass(frozen=True)
class _SimilarityJoin:
    width: int
    min_percent: int

    def shared_sets(
        self, blocks: BlockPartitioner, unique_texts: DataFrame, sketch: CountMin
    ) -> DataFrame:
        """Return each set's size and, if it can have a match, its shared shingles, rarest first."""

        def sketch_block(
            block_id: int, rows: pa.Table, side_input: pa.Table
        ) -> pa.Table:
            _, _, tokens = self._shingles(rows, side_input)
            run_starts = np.flatnonzero(run_start_mask(tokens))
            return sketch.sketch(
                block_id, tokens[run_starts], np.diff(run_starts, append=len(tokens))
            )

        canonical_docs = blocks.addressed(
            unique_texts.withColumn("place", F.xxhash64("node", "digest"))
        )
        estimates = sketch.merge(
            blocks.apply(sketch_block, sketch.schema, canonical_docs)
        )
        return blocks.apply(
            self._shared_in_block, _SETS, union_all([canonical_docs, estimates])
        )

    def _shingles(
        self, rows: pa.Table, side_input: pa.Table
    ) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        """Return the block's canonical documents and their distinct shingles, sorted by hash."""
        canonical_docs = side_input.select(["node", "digest", "copies"]).drop_null()
        texts = rows["text"].take(
            pc.index_in(canonical_docs["digest"], whole(rows["digest"]))
        )
        words = WordIndex(pc.ascii_lower(texts))
        doc_indices, window_starts = words.windows(self.width, keep_short=True)
        tokens = words.hashes(window_starts, self.width)
        order = np.argsort(tokens, kind="stable")
        order = order[run_start_mask(tokens[order], doc_indices[order])]
        return canonical_docs, doc_indices[order], tokens[order]

    def _shared_in_block(
        self, _block_id: int, rows: pa.Table, side_input: pa.Table
    ) -> pa.Table:
        canonical_docs, doc_indices, tokens = self._shingles(rows, side_input)
        counts = CountMin.estimates(side_input)[np.cumsum(run_start_mask(tokens)) - 1]
        sizes = np.bincount(doc_indices, minlength=len(canonical_docs))
        n_shared = np.bincount(doc_indices[counts > 1], minlength=len(canonical_docs))

        # A match lacks at most (size - min_overlap) shingles, so it intersects any longer prefix.
        min_overlap = (self.min_percent * sizes + 99) // 100
        n_probes = np.where(sizes > 0, np.maximum(n_shared - min_overlap + 1, 0), 0)
        n_shared[n_probes == 0] = 0
        selected = np.flatnonzero((counts > 1) & (n_probes > 0)[doc_indices])
        selected = selected[np.lexsort((counts[selected], doc_indices[selected]))]
        doc_indices = doc_indices[selected]
        tokens = tokens[selected].view(np.int64)
        counts = counts[selected]

        # Near duplicates differ in rare shingles, so anchor on the minimum hash of the common ones.
        median = counts[(sizes_to_offsets(n_shared)[:-1] + n_shared // 2)[doc_indices]]
        is_common = counts >= median // 2
        anchors = np.full(len(canonical_docs), np.iinfo(np.int64).max)
        np.minimum.at(anchors, doc_indices[is_common], tokens[is_common])
        return pa.table(
            [
                *canonical_docs.columns,
                sizes,
                anchors,
                n_probes.astype(np.int32),
                to_list_array(tokens, n_shared),
            ],
            [
                *canonical_docs.column_names,
                "n_shingles",
                "anchor",
                "n_probes",
                "tokens",
            ],
        )

    def meetings(self, groups: DataFrame) -> DataFrame:
        """Generate candidate group pairs, with the probing group's members as `queries`.

        All sets use the same shingle order, so any two matching sets share a probe token. The
        target clique is part of the join key, so groups in the same clique are never paired.
        """
        probes = F.explode("probes").alias("token")
        matrix = groups.select(probes, "clique", "group", "smallest", "largest")
        has_no_clique = F.col("clique").isNull()
        cliques = select_with_aliases(
            matrix.where(~has_no_clique), "token", wanted=F.col("clique")
        ).distinct()
        clique_probes = matrix.join(materialize(cliques), "token")
        probe_side = union_all(
            [
                matrix.where(has_no_clique),
                clique_probes.where(has_no_clique | F.expr("clique < wanted")),
            ]
        )
        join_condition = F.expr(
            f"""asking.token = asked.token AND asking.wanted <=> asked.clique
            AND (asking.wanted IS NOT NULL OR asking.group < asked.group)
            AND 100 * asking.largest >= {self.min_percent} * asked.smallest
            AND 100 * asked.largest >= {self.min_percent} * asking.smallest"""
        )
        cross_pairs = probe_side.alias("asking").join(
            matrix.alias("asked"), join_condition
        )
        cross_pairs = cross_pairs.select(
            F.col("asking.group").alias("asking"), "asked.group"
        ).distinct()
        self_pairs = groups.where(has_no_clique & (F.col("n_members") > 1))
        self_pairs = self_pairs.select(F.col("group").alias("asking"), "group")
        queries = select_with_aliases(
            groups, asking=F.col("group"), queries=F.col("members")
        )
        candidates = (
            cross_pairs.union(self_pairs).join(queries, "asking").join(groups, "group")
        )
        return select_with_aliases(
            candidates,
            "queries",
            "token_union",
            "members",
            is_own=F.expr("asking = group"),
        )

    def open_groups(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = [
                self._open(
                    queries.values,
                    numbers(union.values),
                    members.values,
                    is_own.as_py(),
                )
                for queries, union, members, is_own in zip(*batch.columns)
            ]
            if verified_tiles := [tile for tile in tiles if tile is not None]:
                yield pa.concat_batches(verified_tiles)

    def _open(
        self,
        asking: pa.StructArray,
        token_union: np.ndarray,
        candidates: pa.StructArray,
        is_own: bool,
    ) -> pa.RecordBatch | None:
        queries = _GroupMembers(asking, token_union)
        upper_bounds = np.bincount(queries.owners, minlength=len(asking))
        qualifies = 100 * upper_bounds >= self.min_percent * queries.sizes
        if not qualifies.any():
            return None

        members = _GroupMembers(candidates, token_union)
        overlaps = np.zeros((qualifies.sum(), len(candidates)), np.int64)
        for start in range(0, len(token_union), _COLUMNS_AT_ONCE):
            stop = min(start + _COLUMNS_AT_ONCE, len(token_union))
            product = (
                queries.incidence(start, stop)[qualifies]
                @ members.incidence(start, stop).T
            )
            overlaps += product.astype(np.int64)
        union_sizes = queries.sizes[qualifies, None] + members.sizes - overlaps
        adjacency = 100 * overlaps >= self.min_percent * union_sizes
        if is_own:
            adjacency = np.triu(adjacency, 1)
        return summarize_tile(adjacency, queries.nodes.where(qualifies), members.nodes)

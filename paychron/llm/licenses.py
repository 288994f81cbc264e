"""Licence detection by exact phrase matching and an exact containment join with notice templates.

The join orders tokens by their frequency in the corpus and applies the length, prefix and
positional filters of Xiao et al., Efficient Similarity Joins for Near Duplicate Detection, 2008.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paychron.functions.expressions import let, literal_map
from paychron.llm.frames import ascii_lower, select_with_aliases, extract_words
from paychron.llm.license_notices import LICENSE_PHRASES, LICENSE_TEMPLATES
from paychron.operators.rows import with_columns_evaluated_once
from paychron.sources.workspace import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Split blocks at blank lines and at lines that end a sentence, keeping wrapped lines together.
BLOCK_END_PATTERN = r"[.!?\n][ \t\r]*\n"


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    min_percent: int = 90,
) -> DataFrame:
    """Find licence notices, returning one row per input row, even for null or duplicate ids.

    Words are ASCII-lowercased runs of letters, digits and non-ASCII characters, indexed from 0.
    In addition to `doc_id` and `n_words`, the result contains:

    - `places`: the `start` and `label` of every occurrence of one of the `phrases`;
    - `matches`: every (block, template) pair in which the block contains at least `min_percent` of
      the template's distinct words, with the block's `start`, the `template` index, its `label`
      and the matched fraction as `containment`. `is_best` marks each block's top match by
      containment and then template length, including ties;
    - `labels`: the sorted labels of the phrase matches and the best template matches;
    - `score`: the highest containment of any match, or 0 if there is none.
    """
    template_sets = [sorted(set(_words(notice))) for _, notice in templates]
    if not (
        template_sets
        and all(template_sets)
        and all(map(_words, phrases))
        and 0 < min_percent <= 100
    ):
        raise ValueError(
            "templates and phrases need words, and min_percent must be in 1 to 100"
        )
    features = materialize(
        _extract_scan_features(docs, phrases, sorted(set().union(*template_sets)))
    )
    blocks = features.select(
        "row_key", F.posexplode("block_tokens").alias("block", "tokens")
    )
    block_matches = _containment_join(blocks, template_sets, min_percent)
    doc_matches = block_matches.groupBy("row_key").agg(
        F.collect_list(F.struct("block", "fits")).alias("found")
    )

    results = features.drop("block_tokens").join(doc_matches, "row_key", "left")
    results = results.withColumn(
        "matches", _build_matches([label for label, _ in templates])
    )
    best_matches = F.filter("matches", lambda match: match["is_best"])
    return select_with_aliases(
        results,
        *("doc_id", "n_words", "places", "matches"),
        labels=F.sort_array(F.array_union("places.label", best_matches["label"])),
        score=F.coalesce(F.array_max("matches.containment"), F.lit(0.0)),
    )


def _words(notice: str) -> list[str]:
    return re.findall(WORD_PATTERN, notice.encode().lower().decode())


def _extract_scan_features(
    docs: DataFrame, phrases: Mapping[str, str], vocabulary: list[str]
) -> DataFrame:
    """Extract scan features. Out-of-vocabulary tokens cannot affect overlap, so are dropped."""
    blocks = F.split(ascii_lower(F.coalesce("text", F.lit(""))), BLOCK_END_PATTERN)
    tokenized = select_with_aliases(
        docs,
        "doc_id",
        blocks=F.transform(blocks, lambda b: extract_words(b, WORD_PATTERN)),
    )

    def filter_to_vocabulary(words: Column) -> Column:
        return F.array_distinct(F.filter(words, lambda word: word.isin(vocabulary)))

    sizes = F.transform("blocks", lambda words: F.size(words))
    return select_with_aliases(
        tokenized,
        "doc_id",
        row_key=F.monotonically_increasing_id(),
        n_words=_total(sizes),
        places=let(
            F.flatten("blocks"), lambda words: _find_phrase_positions(words, phrases)
        ),
        block_sizes=sizes,
        block_tokens=F.transform("blocks", filter_to_vocabulary),
    )


def _find_phrase_positions(words: Column, phrases: Mapping[str, str]) -> Column:
    no_matches = F.array().cast("array<struct<start: long, label: string>>")

    def find_phrase(phrase: list[str], label: str) -> Column:
        def matches_at(start: Column) -> Column:
            return reduce(
                and_, (F.get(words, start + n) == word for n, word in enumerate(phrase))
            )

        def build_match(start: Column) -> Column:
            return F.struct(
                start.cast("long").alias("start"), F.lit(label).alias("label")
            )

        starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), matches_at)
        has_first_word = F.array_contains(words, phrase[0])
        return F.when(has_first_word, F.transform(starts, build_match)).otherwise(
            no_matches
        )

    matches = (find_phrase(_words(phrase), label) for phrase, label in phrases.items())
    return F.sort_array(F.concat(no_matches, *matches))


def _containment_join(
    blocks: DataFrame, template_sets: list[list[str]], min_percent: int
) -> DataFrame:
    """Return blocks that meet the containment threshold, with their template matches in `fits`."""
    # Collects at most one row per distinct template word.
    counts = dict(
        blocks.select(F.explode("tokens").alias("t")).groupBy("t").count().collect()
    )
    vocabulary = sorted(
        set().union(*template_sets), key=lambda token: (counts.get(token, 0), token)
    )
    token_ranks = {token: rank for rank, token in enumerate(vocabulary)}
    min_overlaps = [(min_percent * len(tokens) + 99) // 100 for tokens in template_sets]

    # Prefix filter: a block with `need` of n tokens must contain one of the n - need + 1 rarest.
    ranked_sets = F.lit(
        [sorted(token_ranks[token] for token in tokens) for tokens in template_sets]
    )
    index = blocks.sparkSession.range(1, numPartitions=1)
    index = index.select(F.posexplode(ranked_sets).alias("template", "ranks"))
    index = index.withColumn("need", F.get(F.lit(min_overlaps), "template"))
    prefix = F.slice("ranks", 1, F.size("ranks") - F.col("need") + 1)
    index = index.withColumn("rank", F.explode(prefix))
    index = index.withColumn("token", F.get(F.lit(vocabulary), "rank"))

    # Length filter: a block with fewer tokens than the minimum overlap cannot match.
    probes = blocks.where(F.size("tokens") >= min(min_overlaps)).withColumn(
        "token", F.explode("tokens")
    )
    joined = probes.join(F.broadcast(index), "token").where(
        F.size("tokens") >= F.col("need")
    )

    # Positional filter: both sides must have `need` tokens from the rarest shared token onwards.
    block_ranks = F.sort_array(
        F.transform("tokens", lambda token: literal_map(token_ranks)[token])
    )
    joined = with_columns_evaluated_once(joined, block_ranks=block_ranks)
    suffix_sizes = (
        F.size(c) - F.array_position(c, F.col("rank")) + 1
        for c in ("ranks", "block_ranks")
    )
    candidates = joined.where(F.least(*suffix_sizes) >= F.col("need"))

    overlap = F.size(F.array_intersect("ranks", "block_ranks"))
    verified = with_columns_evaluated_once(candidates, overlap=overlap).where(
        "overlap >= need"
    )
    match = F.struct(
        (F.col("overlap") / F.size("ranks")).alias("containment"), "overlap", "template"
    )
    return verified.groupBy("row_key", "block").agg(F.collect_set(match).alias("fits"))


def _build_matches(labels: list[str]) -> Column:
    def build_block_matches(block: Column, starts: Column) -> Column:
        best_match = F.array_max(block["fits"])

        def build_match(match: Column) -> Column:
            return F.struct(
                F.get(starts, block["block"]).alias("start"),
                match["template"].alias("template"),
                F.get(F.lit(labels), match["template"]).alias("label"),
                match["containment"].alias("containment"),
                (
                    match.dropFields("template") == best_match.dropFields("template")
                ).alias("is_best"),
            )

        return F.transform(block["fits"], build_match)

    def build_doc_matches(starts: Column) -> Column:
        return F.sort_array(
            F.flatten(
                F.transform("found", lambda block: build_block_matches(block, starts))
            )
        )

    matches = let(_exclusive_prefix_sums(F.col("block_sizes")), build_doc_matches)
    return F.when(F.col("found").isNotNull(), matches).otherwise(F.array())


def _exclusive_prefix_sums(sizes: Column) -> Column:
    """Compute the exclusive prefix sums of `sizes` in linear time.

    After concatenating the sequences 0..size, the index of the nth zero is n plus the nth sum.
    """
    sequences = F.flatten(F.transform(sizes, lambda size: F.sequence(F.lit(0), size)))
    zero_indices = F.array_compact(
        F.transform(sequences, lambda value, index: F.when(value == 0, index))
    )
    return F.transform(zero_indices, lambda index, n: (index - n).cast("long"))


def _total(sizes: Column) -> Column:
    return F.aggregate(sizes, F.lit(0).cast("long"), lambda total, size: total + size)

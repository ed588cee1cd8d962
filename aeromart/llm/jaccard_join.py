"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

1. Deduplicate identical texts and count shingle frequencies globally. Choose each text's prefix
   length from those counts (``prefixes``) and build an inverted index on the prefixes.
2. Generate candidate pairs that share an indexed shingle early enough in both sets to reach the
   required overlap (positional filter). The full search also applies a signature filter.
3. Keep a candidate only if its extended prefixes share correspondingly more shingles.
4. Verify the remaining pairs on their words and compute connected components over the matches.

A near-duplicate cluster has quadratically many edges, but few are needed to connect it, so the
index is searched twice. The first pass compares each text only with the leaders of its posting
lists, which connects such clusters with linear work. The second checks every candidate that still
spans two components. Only edges within a known component are skipped, so the components are exact.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    pmod,
    posexplode,
    row_number,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from aeromart.llm.census import (
    SHARD_BYTES,
    SLICES_DDL,
    GlobalAggregate,
    estimate_shard_count,
    estimate_row_bytes,
    map_shards,
)
from aeromart.llm.components import find_connected_components
from aeromart.llm.corpus import (
    MAX_DOC_ID,
    document_id,
    document_key,
    document_text,
    keep_documents,
)
from aeromart.llm.prefixes import (
    PROFILES_DDL,
    SIGNATURE_WORDS,
    ShingledShard,
    SimilaritySettings,
)
from aeromart.llm.workspace import workspace
from aeromart.operators.joins import join_counted, join_lookup, sample_hot_keys
from aeromart.sources.scratch import materialize

LEADERS_PER_TEXT = 2
"""Two leaders per text connect the groups that form around different leaders of one cluster."""

TILE_SIDE = 512
"""Approximate number of entries per side of the tiles that a long posting list is joined in."""

_PAIR_COLUMNS = ["one_node", "other_node"]


def group_similar_texts(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Assign each row to a connected component of similar texts.

    Return ``doc_id``, ``n_shingles``, ``component_id``, ``text_id`` and ``key`` for each row.
    ``component_id`` is the smallest id in the component, including the row's own, and ``text_id``
    is the smallest id with identical text. Rows with null ids are included, but a group's id is
    null only if it has no other ids. Null, empty and blank texts match nothing.

    Rows that share an id are each evaluated on their own text, and duplicate rows get the same
    result. Other columns are ignored, and empty input gives empty output. Texts are never split, so
    a task needs memory of about 40 times the size of the longest text.
    """
    with workspace(docs.sparkSession) as persist_result:
        members, profiles = _profile_texts(docs, similarity, shard_bytes)
        roots = _find_component_roots(profiles.where("matches IS NOT NULL"), similarity)
        text_components = profiles.join(roots, "node", "left").select(
            "digest", "size", "node", coalesce("root", "node").alias("root")
        )

        def get_group_id(node_col: str) -> Column:
            return when(col("size") > 0, _first_id(node_col)).otherwise(col("doc_id"))

        labelled = join_lookup(
            members, text_components, "digest", spread_by="row"
        ).select(
            "doc_id",
            col("size").alias("n_shingles"),
            get_group_id("root").alias("component_id"),
            get_group_id("node").alias("text_id"),
            "key",
        )
        return persist_result(labelled)


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each similar pair of distinct texts once, as ``text_id``, ``other_id``, ``jaccard``.

    Text ids match those of ``group_similar_texts``, which maps them to documents. Unlike that
    function, this skips no pairs, so a cluster of n near-duplicates gives about n * n / 2 rows.
    """
    with workspace(docs.sparkSession) as persist_result:
        _, profiles = _profile_texts(docs, similarity, shard_bytes)
        singletons = profiles.where("matches IS NOT NULL").withColumn(
            "component", col("serial")
        )
        edges = _verified(
            _candidates_across_components(singletons, similarity),
            singletons,
            similarity,
        )
        ordered_pairs = edges.select(
            least(*_PAIR_COLUMNS).alias("first"),
            greatest(*_PAIR_COLUMNS).alias("second"),
            "jaccard",
        )
        id_columns = [
            _first_id("first").alias("text_id"),
            _first_id("second").alias("other_id"),
        ]
        return persist_result(ordered_pairs.select(*id_columns, "jaccard"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns.

    Duplicate rows are reduced to one. Distinct texts that share the smallest id are all kept.
    """
    groups = group_similar_texts(docs, similarity)
    return keep_documents(
        docs, groups.selectExpr("key", "doc_id <=> component_id AS kept")
    )


def _first_id(node_col: str) -> Column:
    return nullif(col(node_col)["first_id"], lit(MAX_DOC_ID))


def _profile_texts(
    docs: DataFrame, similarity: SimilaritySettings, shard_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Materialize and return the rows without their text, and a profile for each distinct text.

    The two join on ``digest``. Each profile also has a ``node``, which sorts by its smallest id.
    """
    text = document_text().cast("binary")
    rows = docs.select(
        document_id(),
        document_key(),
        unhex(sha2(text, 256)).alias("digest"),
        estimate_row_bytes(text).alias("weight"),
        text.alias("text"),
    )
    members = materialize(
        rows.drop("text").withColumn("row", monotonically_increasing_id())
    )
    num_shards = estimate_shard_count(members, col("weight"), shard_bytes)
    texts = _deduplicate_hot_texts(rows, members, max_weight=shard_bytes // 4)
    texts = texts.withColumn("shard", pmod(xxhash64("digest"), num_shards).cast("int"))
    aggregator = GlobalAggregate(num_shards, np.add)

    def emit_shingle_counts(shard_rows: pa.Table) -> pa.Table:
        shard = ShingledShard(shard_rows, similarity)
        return aggregator.slices(shard.number, shard.tally)

    def choose_prefixes(shard_rows: pa.Table, global_counts: pa.Table) -> pa.Table:
        return ShingledShard(shard_rows, similarity).profiles(global_counts)

    shingle_counts = aggregator.replies(
        map_shards(texts, emit_shingle_counts, SLICES_DDL)
    )
    profiles = map_shards(texts, choose_prefixes, PROFILES_DDL, shingle_counts)
    profiles = profiles.withColumn("node", struct("first_id", "serial")).drop(
        "first_id"
    )
    return members, materialize(profiles)


def _deduplicate_hot_texts(
    rows: DataFrame, members: DataFrame, max_weight: int
) -> DataFrame:
    """Deduplicate texts whose copies would skew a shard. The rest are deduplicated per shard."""
    duplicate_weights = members.groupBy("digest").agg(
        (F.sum("weight") - F.max("weight")).alias("excess")
    )
    hot_digests = materialize(
        duplicate_weights.where(col("excess") > max_weight).select("digest")
    )
    texts = rows.select(
        "digest", coalesce("doc_id", lit(MAX_DOC_ID)).alias("first_id"), "text"
    )
    if hot_digests.isEmpty():
        return texts
    hot_texts, other_texts = (
        join_lookup(texts, hot_digests, "digest", how, spread_by="first_id")
        for how in ("left_semi", "left_anti")
    )
    deduplicated = hot_texts.groupBy("digest", "text").agg(
        F.min("first_id").alias("first_id")
    )
    return other_texts.unionByName(deduplicated)


def _find_component_roots(
    profiles: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the ``root`` of every ``node`` that is not the smallest in its component."""
    leader_candidates = _candidates_among_leaders(profiles, similarity)
    roots = find_connected_components(
        _verified(leader_candidates, profiles, similarity).select(_PAIR_COLUMNS)
    )

    labelled = profiles.join(roots, "node", "left")
    labelled = labelled.withColumn("component", coalesce("root.serial", "serial"))
    cross_edges = _verified(
        _candidates_across_components(labelled, similarity), profiles, similarity
    )
    return (
        roots
        if cross_edges.isEmpty()
        else find_connected_components(roots.union(cross_edges.select(_PAIR_COLUMNS)))
    )


def _index(
    profiles: DataFrame, similarity: SimilaritySettings, *columns: str
) -> DataFrame:
    """Build an inverted index of the shingles that could be a similar pair's first shared shingle.

    The ``room`` of an ``entry`` is the upper bound on that pair's overlap. The rest of an extended
    prefix is not indexed, as texts just below the threshold for a cluster would then be paired with
    every member of it.
    """
    max_overlap = (col("shared") - col("place")).alias("room")
    exploded = profiles.select("*", posexplode("prefix").alias("place", "shingle"))
    return exploded.where(100 * max_overlap >= similarity.percent * col("size")).select(
        "shingle", struct("serial", "size", max_overlap).alias("entry"), *columns
    )


def _min_required_overlap(total_size: Column, similarity: SimilaritySettings) -> Column:
    """Return the minimum overlap for two sets of combined ``total_size`` to meet the threshold."""
    denominator = 100 + similarity.percent
    return call_function(
        "div", similarity.percent * total_size + (denominator - 1), lit(denominator)
    )


def _apply_positional_filter(
    posting_pairs: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Keep ``entry``/``partner`` matches that can reach the required overlap, counted per pair."""
    min_overlap = _min_required_overlap(
        col("entry.size") + col("partner.size"), similarity
    )
    return (
        posting_pairs.where(least("entry.room", "partner.room") >= min_overlap)
        .groupBy(col("entry.serial").alias("one"), col("partner.serial").alias("other"))
        .agg(count("*").alias("found"))
    )


def _candidates_among_leaders(
    profiles: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Pair each text with the posting list leaders that it co-occurs with most often.

    A list's leader is the text with the least unique content, which is likely the original.
    """
    index = _index(profiles, similarity)
    leader_score = struct(col("entry.room") / col("entry.size"), "entry.serial")
    leaders = materialize(
        index.groupBy("shingle")
        .agg(count("*").alias("length"), max_by("entry", leader_score).alias("partner"))
        .where("length > 1")
    )
    posting_pairs = join_counted(
        index, leaders, "shingle", "inner", count="length", spread_by="entry"
    )
    pairs = _apply_positional_filter(
        posting_pairs.where("entry.serial != partner.serial"), similarity
    )
    rank = row_number().over(Window.partitionBy("one").orderBy(desc("found"), "other"))
    return pairs.withColumn("rank", rank).where(col("rank") <= LEADERS_PER_TEXT)


def _candidates_across_components(
    profiles: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return all candidate pairs whose texts are in different components.

    Every such pair includes an ``outsider``, a text outside the posting list's largest component.
    Only those texts probe the list, and members of the same component are never paired. The
    signature filter runs within each tile, before pairs are shuffled or materialized.
    """
    postings = _get_cross_component_postings(profiles, similarity).selectExpr(
        "*", "entry.serial"
    )
    postings = materialize(
        postings.join(profiles.select("serial", "signature"), "serial")
    )

    def hash_to_bucket(bucket_count_col: str) -> Column:
        return pmod(xxhash64("entry.serial"), bucket_count_col)

    def explode_buckets(bucket_count_col: str) -> Column:
        return explode(sequence(lit(0), col(bucket_count_col) - 1))

    probe_side = postings.where("outsider").select(
        "shingle",
        hash_to_bucket("tile_rows").alias("tile_row"),
        explode_buckets("tile_columns").alias("tile_column"),
        col("entry").alias("prober"),
        col("component").alias("prober_component"),
        col("signature").alias("prober_signature"),
    )
    index_side = postings.select(
        "shingle",
        explode_buckets("tile_rows").alias("tile_row"),
        hash_to_bucket("tile_columns").alias("tile_column"),
        "entry",
        "component",
        "outsider",
        "signature",
    )
    hamming_terms = (
        f"bit_count(prober_signature[{n}] ^ signature[{n}])"
        for n in range(SIGNATURE_WORDS)
    )
    total_size = col("prober.size") + col("entry.size")
    posting_pairs = (
        probe_side.join(index_side, ["shingle", "tile_row", "tile_column"])
        .where("prober_component != component")
        .where("NOT outsider OR prober.serial < entry.serial")
        .where(
            expr(" + ".join(hamming_terms))
            <= total_size - 2 * _min_required_overlap(total_size, similarity)
        )
        .select(
            least("prober", "entry").alias("entry"),
            greatest("prober", "entry").alias("partner"),
        )
    )
    return _apply_positional_filter(posting_pairs, similarity)


def _get_cross_component_postings(
    profiles: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    index = _index(profiles, similarity, "component")
    shingle_stats = materialize(
        index.groupBy("shingle", "component")
        .agg(count("*").alias("members"), F.min("entry.size").alias("smallest"))
        .groupBy("shingle")
        .agg(
            F.sum("members").alias("length"),
            (F.sum("members") - F.max("members")).alias("outsiders"),
            max_by("component", "members").alias("largest_component"),
            F.min("smallest").alias("smallest"),
        )
        .where("outsiders > 0")
    )
    postings = join_counted(
        index, shingle_stats, "shingle", "inner", count="length", spread_by="entry"
    )
    min_overlap = _min_required_overlap(col("entry.size") + col("smallest"), similarity)
    return postings.where(col("entry.room") >= min_overlap).select(
        "shingle",
        "entry",
        "component",
        (col("component") != col("largest_component")).alias("outsider"),
        ceil(col("outsiders") / TILE_SIDE).alias("tile_rows"),
        ceil(col("length") / TILE_SIDE).alias("tile_columns"),
    )


def _has_enough_matches(similarity: SimilaritySettings) -> Column:
    """Check whether a pair's prefix overlap reaches the lower of its two required match counts."""
    min_overlap = _min_required_overlap(col("one_size") + col("other_size"), similarity)
    min_matches = least("one_matches", "other_matches")

    def slice_prefix(side: str) -> Column:
        length = greatest(col(f"{side}_shared") - min_overlap + min_matches, lit(0))
        return F.slice(f"{side}_prefix", 1, length.cast("int"))

    return (
        size(array_intersect(slice_prefix("one"), slice_prefix("other"))) >= min_matches
    )


def _verified(
    candidates: DataFrame, profiles: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Verify candidates and materialize the nodes and ``jaccard`` similarity of matching pairs."""
    candidate_pairs = materialize(candidates.select("one", "other"))
    candidate_pairs = candidate_pairs.withColumn("pair", F.hash("one", "other"))
    get_hot_keys = cache(
        lambda: sample_hot_keys(candidate_pairs, ["one", "other"], "pair")
    )

    def join_profiles(pairs: DataFrame, side: str, *columns: str) -> DataFrame:
        lookup = profiles.select("serial", *columns).toDF(
            side, *[f"{side}_{c}" for c in columns]
        )
        return join_lookup(
            pairs,
            lookup,
            side,
            "inner",
            spread_by="pair",
            hot_keys=lambda: get_hot_keys()[side],
        )

    # Avoid shuffling text with a pair until it has passed the prefix filter.
    prefix_columns = ["size", "shared", "matches", "prefix"]
    pairs = join_profiles(
        join_profiles(candidate_pairs, "one", *prefix_columns),
        "other",
        *prefix_columns,
        "node",
        "text",
    )
    pairs = join_profiles(
        pairs.where(_has_enough_matches(similarity)), "one", "node", "text"
    )
    pairs = pairs.select(*_PAIR_COLUMNS, "one_text", "other_text")

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_pairs = zip(batch["one_text"], batch["other_text"])
            scores = [
                similarity.link(left.as_py(), right.as_py())
                for left, right in text_pairs
            ]
            jaccard = pa.array(scores, pa.float64())
            yield batch.select(_PAIR_COLUMNS).append_column("jaccard", jaccard).filter(
                jaccard.is_valid()
            )

    schema = pairs.select(_PAIR_COLUMNS).schema.add("jaccard", "double")
    return materialize(pairs.mapInArrow(verify_batches, schema))

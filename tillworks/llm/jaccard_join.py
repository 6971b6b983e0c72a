"""Exact similarity self-join of documents on the Jaccard similarity of their word n-grams.

1. Identical shingle sets are deduplicated, so exact duplicates add no comparisons.
2. Shingles are sorted by ascending frequency. Sets with a unique prefix in that order are pruned.
3. The remaining sets are partitioned into blocks of bounded size, usually co-locating similar sets.
4. Blocks are joined on their prefix shingles. Each block pair is one tile, in which candidates go
   through the length, positional and suffix filters. A pair of sets appears in at most one tile,
   so it is verified only once.

Finding connected components does not require all-pairs comparison of a large near-duplicate
cluster. Each block is first compared with one hub block per shingle; after that, only blocks with
sets that are still in different components need to be compared.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillworks.functions.numeric import total
from tillworks.llm.components import connected_components
from tillworks.llm.corpus import (
    DOC_KEY_COLUMNS,
    document_key,
    to_keyed_rows,
    sanitize_text,
    exclude_documents,
)
from tillworks.llm.set_filters import Tile
from tillworks.llm.shingle_sets import (
    SimilarityConfig,
    find_sets_with_unique_prefix,
    with_fingerprints,
    with_shingles,
)
from tillworks.operators.joins import (
    join_lookup_table,
    join_with_skew_handling,
    look_up,
)
from tillworks.runtime import (
    Materializer,
    materialize,
    get_shuffle_partitions,
    working_tables,
)

SHINGLES_PER_BLOCK = 1 << 18

# Fixed per-set overhead counted against block capacity, which also bounds the sets per block.
_SHINGLES_PER_SET = 256
_LEVELS_PER_DOUBLING = 3
_HASH_BITS = 56
_TILE_COLUMNS = ("probing_block", "indexed_block")


def find_similarity_components(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Assign each document to a connected component of the similarity graph.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest id in the component),
    ``class_id`` (smallest id with an identical shingle set) and ``component_size`` (row count).
    Null or empty texts match nothing. Rows are compared by text only: sharing an id does not
    connect them, and a null id is never the smallest. ``block_shingles`` does not affect results.
    """
    return _assign_components(docs, config, block_shingles).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("leader.doc_id").alias("component_id"),
        F.col("first.doc_id").alias("class_id"),
        "component_size",
    )


def find_similar_pairs(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return each similar pair of distinct sets once, with both class ids and their ``jaccard``.

    Unlike the component output, this grows quadratically with the size of a near-duplicate cluster.
    """
    with working_tables(docs.sparkSession) as store:
        join = _JaccardJoin(docs, config, block_shingles, store)
        block_postings = store(_aggregate_postings(join.postings(join.members)))
        tiles = join.own_tiles().union(
            join.tiles_between(block_postings, block_postings)
        )
        pairs = join.by_tile(store(tiles), join.members).applyInArrow(
            lambda sets: Tile(sets, config).links(),
            "left bigint, right bigint, overlap bigint",
        )
        for side in ("left", "right"):
            side_columns = F.col("set_id").alias(side), F.struct("first", "size").alias(
                f"{side}_set"
            )
            pairs = look_up(
                store(pairs), join.contenders.select(*side_columns), [side], "inner"
            )
        ids = F.sort_array(F.array("left_set.first", "right_set.first"))["doc_id"]
        union_size = F.col("left_set.size") + F.col("right_set.size") - F.col("overlap")
        jaccard = (F.col("overlap") / union_size).alias("jaccard")
        return materialize(
            pairs.select(ids[0].alias("left_id"), ids[1].alias("right_id"), jaccard)
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per component, the one with the smallest ``doc_id``, preserving all columns."""
    assignments = _assign_components(docs, config, SHINGLES_PER_BLOCK)
    is_leader = F.struct(*DOC_KEY_COLUMNS) == F.struct(
        *(f"leader.{name}" for name in DOC_KEY_COLUMNS)
    )
    duplicate_keys = (
        assignments.where(is_leader)
        .groupBy(*DOC_KEY_COLUMNS)
        .count()
        .where(F.col("count") > 1)
    )
    duplicate_keys = materialize(duplicate_keys.select(*DOC_KEY_COLUMNS))
    deduplicated = join_lookup_table(
        to_keyed_rows(docs), duplicate_keys, DOC_KEY_COLUMNS, "left_semi"
    ).dropDuplicates(list(DOC_KEY_COLUMNS))
    unique_leaders = exclude_documents(
        docs,
        assignments.where(~is_leader).select(*DOC_KEY_COLUMNS).union(duplicate_keys),
    )
    return unique_leaders.union(deduplicated.select("row.*"))


def _assign_components(
    docs: DataFrame, config: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return each row's document key with its set's ``first`` row and its component ``leader``."""
    with working_tables(docs.sparkSession) as store:
        join = _JaccardJoin(docs, config, block_shingles, store)
        sets_with_root = store(join.contenders.join(join.roots(), "set_id"))
        components = sets_with_root.groupBy("root").agg(
            F.min("first").alias("leader"), F.sum("rows").alias("members")
        )
        sets_with_leader = look_up(
            sets_with_root.select("fingerprint", "root"), components, ["root"], "inner"
        )
        classes = join.classes.join(sets_with_leader, "fingerprint", "left").select(
            "fingerprint",
            "first",
            F.coalesce("leader", "first").alias("leader"),
            F.coalesce("members", "rows").alias("component_size"),
        )
        assignments = look_up(join.rows, classes, ["fingerprint"], "inner")
        return materialize(assignments.drop("fingerprint", "prefix"))


class _JaccardJoin:
    """Materialized intermediate tables for one similarity join.

    ``rows`` holds the documents, ``classes`` their distinct shingle sets, and ``contenders`` the
    candidate sets that may have a match. ``sets`` holds the candidates' sorted shingles, and
    ``members`` their block assignments and prefixes.
    """

    def __init__(
        self,
        docs: DataFrame,
        config: SimilarityConfig,
        block_shingles: int,
        store: Materializer,
    ):
        self.similarity, self.store = config, store
        texts = docs.select("doc_id", *document_key(), sanitize_text())
        # Fingerprint empty sets by document key so that they do not match each other.
        empty_set_fingerprint = F.when(
            F.col("size") == 0, F.concat_ws(":", *DOC_KEY_COLUMNS).cast("binary")
        )
        rows = with_fingerprints(texts, config)
        self.rows = store(
            rows.withColumn(
                "fingerprint", F.coalesce(empty_set_fingerprint, "fingerprint")
            )
        )
        self.classes = store(
            self.rows.groupBy("fingerprint", "size", "prefix").agg(
                F.min(F.struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first"),
                F.count("*").alias("rows"),
            )
        )
        unique_prefix_sets = find_sets_with_unique_prefix(
            texts, config, self.rows.agg(total("size")).first()[0]
        )
        candidates = self.classes.where(F.col("size") > 0).join(
            unique_prefix_sets, "fingerprint", "left_anti"
        )
        self.contenders = store(
            candidates.withColumn("set_id", F.monotonically_increasing_id())
        )
        self.sets = store(self._ordered_sets(texts))
        self.members = store(self._dealt_into_blocks(block_shingles))

    def _ordered_sets(self, texts: DataFrame) -> DataFrame:
        """Return the sorted ``keys`` of each set's shared shingles and their ``in_prefix`` count.

        A key packs the shingle's log frequency into the high bits and its hash into the low bits,
        so keys sort rarest first.
        """
        candidates = self.contenders.select(
            "set_id", "size", "prefix", *(f"first.{k}" for k in DOC_KEY_COLUMNS)
        )
        candidate_texts = join_lookup_table(
            texts, candidates, DOC_KEY_COLUMNS, "inner"
        ).select("set_id", "size", "prefix", "text")
        shingled = self.store(with_shingles(candidate_texts, self.similarity))
        shingles = shingled.select("set_id", F.explode("shingles").alias("shingle"))
        frequency_level = F.floor(_LEVELS_PER_DOUBLING * F.log2(F.count("*"))).alias(
            "level"
        )
        shared_shingles = (
            shingles.groupBy("shingle").agg(frequency_level).where(F.col("level") > 0)
        )
        sort_key = F.shiftleft("level", _HASH_BITS) + F.shiftrightunsigned(
            "shingle", 64 - _HASH_BITS
        )
        return (
            look_up(shingles, shared_shingles, ["shingle"], "inner")
            .groupBy("set_id")
            .agg(
                F.sort_array(F.collect_set(sort_key)).alias("keys"),
                F.min("shingle").alias("anchor"),
            )
            .join(shingled.select("set_id", "size", "prefix").distinct(), "set_id")
            .withColumn("shared", F.size("keys"))
            .withColumn(
                "in_prefix", F.col("prefix") - (F.col("size") - F.col("shared"))
            )
            .where(F.col("in_prefix") > 0)
        )

    def _dealt_into_blocks(self, capacity: int) -> DataFrame:
        """Group sets by MinHash, which similar sets usually share, then split into even blocks."""
        total_weight = F.sum(F.col("shared") + _SHINGLES_PER_SET)
        block_counts = self.sets.groupBy("anchor").agg(
            F.ceil(total_weight / capacity).alias("blocks")
        )
        prefix = F.slice("keys", 1, F.col("in_prefix").cast("int")).alias("prefix")
        members = self.sets.select("set_id", "anchor", "size", "shared", prefix)
        block_id = F.xxhash64("anchor", F.pmod(F.xxhash64("set_id"), F.col("blocks")))
        assignment_columns = {"block": block_id, "root": F.col("set_id")}
        assigned = look_up(members, block_counts, ["anchor"], "inner").withColumns(
            assignment_columns
        )
        return assigned.drop("anchor", "blocks")

    def roots(self) -> DataFrame:
        """Map each ``set_id`` in a block to the ``root`` identifying its connected component."""
        block_postings = self.store(_aggregate_postings(self.postings(self.members)))
        hub = F.max(F.struct("sets", "block", "size", "room")).alias("hub")
        hubs = block_postings.groupBy("key").agg(hub, F.count("*").alias("blocks"))
        hubs = hubs.where(F.col("blocks") > 1).select(
            "key", F.col("hub").alias("other")
        )
        initial_tiles = self._as_tiles(look_up(block_postings, hubs, ["key"], "inner"))
        initial_tiles = self.store(self.own_tiles().union(initial_tiles))
        members = self._merged(self.members, initial_tiles)

        postings = self.postings(members)
        majority_roots = (
            postings.groupBy("key", "root")
            .count()
            .groupBy("key")
            .agg(
                F.max(F.struct("count", "root")).alias("major"),
                F.count("*").alias("roots"),
            )
            .where(F.col("roots") > 1)
        )
        block_postings = self.store(_aggregate_postings(postings))
        has_minority_root = (
            F.size(F.array_remove("extreme_roots", F.col("major.root"))) > 0
        )
        unresolved = look_up(
            block_postings, majority_roots, ["key"], "inner"
        ).withColumn("is_apart", has_minority_root)
        unresolved = self.store(unresolved)
        remaining_tiles = self.store(
            self.tiles_between(unresolved, unresolved.where("is_apart")).subtract(
                initial_tiles
            )
        )
        return (
            members
            if remaining_tiles.isEmpty()
            else self._merged(members, remaining_tiles)
        ).select("set_id", "root")

    def _merged(self, members: DataFrame, tiles: DataFrame) -> DataFrame:
        """Merge the components connected within ``tiles`` and update each member's ``root``."""
        config = self.similarity
        edges = self.by_tile(tiles, members).applyInArrow(
            lambda sets: Tile(sets, config).merges(), "left bigint, right bigint"
        )
        root_mapping = connected_components(edges, self.store).toDF("root", "new_root")
        remapped = look_up(members, root_mapping, ["root"])
        return self.store(
            remapped.withColumn("root", F.coalesce("new_root", "root")).drop("new_root")
        )

    @staticmethod
    def postings(members: DataFrame) -> DataFrame:
        """Explode prefixes to one row per ``key``; ``room`` counts shingles from that key on."""
        entries = members.select("*", F.posexplode("prefix").alias("place", "key"))
        suffix_length = (F.col("shared") - F.col("place")).alias("room")
        return entries.select("key", "block", "root", "size", suffix_length)

    def own_tiles(self) -> DataFrame:
        multi_set_blocks = (
            self.members.groupBy("block").count().where(F.col("count") > 1)
        )
        return multi_set_blocks.select("block", "block").toDF(*_TILE_COLUMNS)

    def tiles_between(
        self, left_postings: DataFrame, right_postings: DataFrame
    ) -> DataFrame:
        right_postings = right_postings.select(
            "key", F.struct("block", "size", "room").alias("other")
        )
        return self._as_tiles(
            join_with_skew_handling(left_postings, right_postings, ["key"], "inner")
        )

    def _as_tiles(self, candidate_pairs: DataFrame) -> DataFrame:
        """Return the block pairs in which some sets can pass the length and positional filters."""
        numerator, denominator = self.similarity.ratio
        max_overlap = F.least("room", "other.room")
        size_sum = F.col("size") + F.col("other.size")
        return (
            candidate_pairs.where(F.col("block") != F.col("other.block"))
            .where(
                max_overlap.cast("bigint") * (numerator + denominator)
                >= size_sum * numerator
            )
            .select(F.least("block", "other.block"), F.greatest("block", "other.block"))
            .toDF(*_TILE_COLUMNS)
            .distinct()
        )

    def by_tile(self, tiles: DataFrame, members: DataFrame) -> GroupedData:
        tile_blocks = tiles.withColumn(
            "block", F.explode(F.array_distinct(F.array(*_TILE_COLUMNS)))
        )
        is_probe, is_indexed = (F.col("block") == F.col(side) for side in _TILE_COLUMNS)
        return (
            join_with_skew_handling(
                tile_blocks,
                members.select("block", "set_id", "root"),
                ["block"],
                "inner",
            )
            .select(
                *_TILE_COLUMNS,
                "set_id",
                "root",
                is_probe.alias("probes"),
                is_indexed.alias("indexed"),
            )
            .join(self.sets.select("set_id", "size", "keys").hint("merge"), "set_id")
            .repartition(get_shuffle_partitions(tiles.sparkSession), *_TILE_COLUMNS)
            .groupBy(*_TILE_COLUMNS)
        )


def _aggregate_postings(postings: DataFrame) -> DataFrame:
    """Compute the set count, min ``size``, max ``room`` and min/max root per key and block."""
    return postings.groupBy("key", "block").agg(
        F.count("*").alias("sets"),
        F.min("size").alias("size"),
        F.max("room").alias("room"),
        F.array(F.min("root"), F.max("root")).alias("extreme_roots"),
    )

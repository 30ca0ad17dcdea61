"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

Matches (*links*) are based on full n-gram sets, but pairs are never materialised as rows, so duplicates stay cheap:

1. Documents with identical n-grams are deduplicated into one *set*, identified by its minimum ``doc_id``.
2. Sets are shuffled by band key, and the most central member of each bucket becomes its *leader*. Two sets are
   candidates if they share a leader in any band. N-grams are only shuffled for candidates.
3. Each candidate is compared with its *anchor*, the most central of its leaders. By the triangle inequality, all sets
   within half the maximum Jaccard distance of an anchor match each other. They form a *core*, whose links are counted
   without pairwise comparison.
4. Equivalent sets (``twins``) that differ only in their unique n-grams, such as documents generated from one template,
   are reduced to a single representative.
5. The remaining pairs are compared in ``tiles`` of bounded size, which return one row per matched member.
6. Clusters (*classes*) are the connected components of the similarity graph.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    first,
    map_from_entries,
    posexplode,
    size,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from coppice.llm.components import find_connected_components
from coppice.llm.frames import list_array, stored, text_bytes, make_text_udf
from coppice.llm.minhash import Banding, shingle_hashes
from coppice.llm.tiles import compare_tiles, find_cross_party_memberships, assign_tiles
from coppice.llm.twins import find_equivalent_sets, expand_equivalent_links
from coppice.llm.words import Spans, Texts, is_run_start, counts_to_offsets, mix_hash64
from coppice.operators.skew import broadcast_if_small, join_lookup, salt_both
from coppice.sources.folders import temporary_folder

_SETS_PER_SALT = 2000


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``ngram``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace without normalisation, and n-grams are compared by 64-bit hash. A text with fewer
    than ``ngram`` words is a single n-gram. There are no false positives. A pair exactly at the threshold is found with
    probability ``recall``, and more similar pairs with higher probability. ``block_load`` limits the number of n-grams
    held by a task and does not affect the result.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.99999
    max_hashes: int = 256
    block_load: int = 400_000

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return one row per ``doc_id`` with its ``class_id``, ``n_links``, ``copy_of`` and ``n_rows``.

        ``class_id`` is the minimum id in the connected component, ``n_links`` is the number of other documents similar
        to this one, and ``copy_of`` is the minimum id with identical n-grams. Null or blank texts match nothing. The
        ``n_rows`` rows that share an id are treated as one document; if their texts differ, one is chosen
        deterministically, regardless of row order. Rows with a null id cannot be identified and are excluded.
        """
        return self._classes(docs, core_similarity=(1 + self._ratio) / 2)

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep one row per cluster, the one with the minimum ``doc_id``. All rows with a null id are retained."""
        # Link counts are unused here, so a core only needs to be connected and can include every match of its anchor.
        clusters = self._classes(docs, core_similarity=self._ratio)

        def filter_docs(condition: str, how: str) -> DataFrame:
            ids = broadcast_if_small(clusters.where(condition).select("doc_id"))
            return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)

        unique_docs = filter_docs("doc_id != class_id OR n_rows > 1", "anti")
        duplicate_id_condition = "doc_id = class_id AND n_rows > 1"
        if clusters.where(duplicate_id_condition).isEmpty():
            return unique_docs
        return unique_docs.union(
            filter_docs(duplicate_id_condition, "semi").dropDuplicates(["doc_id"])
        )

    @property
    def _ratio(self) -> Fraction:
        """The threshold as an integer ratio, so that pairs exactly at the threshold are not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def _classes(self, docs: DataFrame, core_similarity: Fraction) -> DataFrame:
        docs = docs.select(
            col("doc_id").cast("long"), text_bytes().alias("text")
        ).where("doc_id IS NOT NULL")
        with temporary_folder(docs.sparkSession, "jaccard_join") as tmp_dir:
            sketches = stored(self._sketches(docs), "sketches", tmp_dir)
            sets = stored(_deduplicate_sets(sketches), "sets", tmp_dir)
            candidates = stored(
                self._with_ngrams(_find_candidates(sets, tmp_dir), docs),
                "candidates",
                tmp_dir,
            )
            cores = stored(_assign_cores(candidates, core_similarity), "cores", tmp_dir)
            links = self._links_between_cores(candidates, cores, tmp_dir)
            edges = cores.select("doc_id", "core").union(
                links.select("doc_id", "least")
            )
            linked = stored(
                _summarize_linked_sets(
                    sets, cores, links, find_connected_components(edges, tmp_dir)
                ),
                "linked",
                tmp_dir,
            )
            clusters = join_lookup(
                sketches.drop("bands"), linked, "digest", "doc_id"
            ).select(
                "doc_id",
                coalesce("class_id", "doc_id").alias("class_id"),
                zeroifnull("n_links").alias("n_links"),
                coalesce("copy_of", "doc_id").alias("copy_of"),
                "n_rows",
            )
            return stored(clusters, "similarity_classes")

    def _links_between_cores(
        self, candidates: DataFrame, cores: DataFrame, tmp_dir: str
    ) -> DataFrame:
        """Return cross-core matches as rows of set id, partial ``links`` count and minimum linked id (``least``)."""
        memberships = find_cross_party_memberships(cores, self.block_load, tmp_dir)
        equivalents = find_equivalent_sets(
            candidates.join(memberships.select("doc_id"), "doc_id", "semi"),
            cores,
            self._ratio,
            tmp_dir,
        )
        representatives = equivalents.where("doc_id = twin").selectExpr(
            "doc_id", "twin_copies AS copies"
        )
        members = stored(
            cores.drop("copies").join(representatives, "doc_id"), "members", tmp_dir
        )
        tiles = assign_tiles(memberships, members, candidates, self.block_load, tmp_dir)
        return expand_equivalent_links(
            stored(compare_tiles(tiles, self._ratio), "links", tmp_dir),
            equivalents,
            tmp_dir,
        )

    def _sketches(self, docs: DataFrame) -> DataFrame:
        banding = Banding.for_recall(self.threshold, self.recall, self.max_hashes)

        def compute_sketch(texts: Texts) -> dict:
            hashes, shingles = shingle_hashes(texts, self.ngram)
            bands = list_array(
                counts_to_offsets((shingles.counts > 0) * banding.bands),
                banding.keys(hashes, shingles).ravel(),
            )
            return {"digest": _compute_digests(hashes, shingles), "bands": bands}

        return (
            docs.select(
                "doc_id",
                make_text_udf(compute_sketch, "digest string, bands array<long>")(
                    "text"
                ).alias("sketch"),
            )
            .groupBy("doc_id")
            .agg(F.max("sketch").alias("sketch"), F.count("*").alias("n_rows"))
            .select("doc_id", "n_rows", "sketch.*")
        )

    def _with_ngrams(self, candidates: DataFrame, docs: DataFrame) -> DataFrame:
        """Add ``ngrams`` by re-reading candidate texts; storing n-grams for all texts would double the corpus size."""

        def compute_ngrams(texts: Texts) -> dict:
            hashes, shingles = shingle_hashes(texts, self.ngram)
            sorted_hashes = hashes[np.lexsort((hashes, shingles.owners))]
            distinct = is_run_start(sorted_hashes) | is_run_start(shingles.owners)
            ngrams = list_array(
                counts_to_offsets(shingles.sum_by_text(distinct)),
                sorted_hashes[distinct].view(np.int64),
            )
            return {"digest": _compute_digests(hashes, shingles), "ngrams": ngrams}

        return (
            docs.join(broadcast_if_small(candidates.select("doc_id")), "doc_id", "semi")
            .select(
                "doc_id",
                make_text_udf(compute_ngrams, "digest string, ngrams array<long>")(
                    "text"
                ).alias("read"),
            )
            .join(candidates, "doc_id")
            .where("read.digest = digest")
            .select(*candidates.columns, "read.ngrams")
            .dropDuplicates(["doc_id", "digest"])
        )


def _compute_digests(hashes: np.ndarray, shingles: Spans) -> list[str | None]:
    """Return a 128-bit digest of each text's n-gram multiset, or None for a text with no words."""
    sums = np.stack(
        [
            shingles.sum_by_text(values, np.uint64)
            for values in (hashes, mix_hash64(hashes))
        ],
        1,
    )
    return [
        pair.tobytes().hex() if count else None
        for pair, count in zip(sums, shingles.counts)
    ]


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    by_digest = sketches.where("digest IS NOT NULL").groupBy("digest")
    return by_digest.agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        first("bands").alias("bands"),
    )


def _find_candidates(sets: DataFrame, tmp_dir: str) -> DataFrame:
    """Return the sets that share an LSH bucket, with their per-band ``leaders`` and their ``anchor``.

    A set in a singleton bucket is its own leader for that band. Centrality is the total size of a set's shared buckets.
    Among near-duplicates, the original (or its closest copy) is the most central, so it is the leader in most bands and
    its core contains most of the group.
    """
    entries = sets.select("doc_id", posexplode("bands").alias("band", "bucket"))
    bucket_sizes = stored(
        entries.groupBy("bucket").count().where("count > 1"), "bucket_sizes", tmp_dir
    )
    neg_centrality = -F.sum("count").over(Window.partitionBy("doc_id"))
    entries = join_lookup(
        entries, bucket_sizes, "bucket", "doc_id", "inner"
    ).withColumn("remoteness", neg_centrality)
    entries = stored(entries.drop("count"), "shared_entries", tmp_dir)
    bucket_leaders = entries.groupBy("bucket").agg(
        F.min(struct("remoteness", "doc_id")).alias("leader")
    )
    doc_leaders = (
        join_lookup(
            entries,
            stored(bucket_leaders, "leaders", tmp_dir),
            "bucket",
            "doc_id",
            "inner",
        )
        .groupBy("doc_id")
        .agg(
            map_from_entries(collect_list(struct("band", "leader.doc_id"))).alias(
                "by_band"
            ),
            F.min("leader")["doc_id"].alias("anchor"),
        )
    )
    leaders = transform(
        "bands",
        lambda _, band: coalesce(try_element_at("by_band", band), col("doc_id")),
    )
    candidates = sets.join(doc_leaders, "doc_id").select(
        "doc_id", "digest", "copies", "anchor", leaders.alias("leaders")
    )
    return stored(candidates, "followers", tmp_dir)


def _assign_cores(candidates: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Set each candidate's ``core`` to its anchor if their similarity reaches ``min_similarity``, else to itself."""
    anchors = candidates.selectExpr("doc_id AS anchor", "ngrams AS anchor_ngrams")
    salted_candidates, anchors = salt_both(
        candidates, anchors, "anchor", "doc_id", _SETS_PER_SALT
    )
    union_size = size("ngrams") - col("both") + size("anchor_ngrams")
    is_similar = (
        col("both") * min_similarity.denominator
        >= union_size * min_similarity.numerator
    )
    return (
        salted_candidates.join(anchors, ["anchor", "salt"])
        .withColumn(
            "both", size(array_intersect("ngrams", "anchor_ngrams")).cast("long")
        )
        .withColumn("core", when(is_similar, col("anchor")).otherwise(col("doc_id")))
        .select(
            "doc_id",
            "copies",
            "leaders",
            "anchor",
            "core",
            size("ngrams").alias("size"),
        )
    )


def _summarize_linked_sets(
    sets: DataFrame, cores: DataFrame, links: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the cluster id and link count per digest, for sets whose documents have at least one match."""
    core_sizes = cores.groupBy("core").agg(F.sum("copies").alias("core_size"))
    core_members = join_lookup(
        cores.select("doc_id", "copies", "core"), core_sizes, "core", "doc_id"
    )
    link_stats = (
        core_members.selectExpr(
            "doc_id", "core_size - copies AS links", "doc_id AS least"
        )
        .union(links)
        .union(components.selectExpr("node", "0L", "least"))
        .groupBy("doc_id")
        .agg(F.sum("links").alias("links"), F.min("least").alias("least"))
    )
    return (
        sets.join(link_stats, "doc_id", "left")
        .selectExpr(
            "digest",
            "doc_id AS copy_of",
            "coalesce(least, doc_id) AS class_id",
            "copies - 1 + zeroifnull(links) AS n_links",
        )
        .where("n_links > 0")
    )

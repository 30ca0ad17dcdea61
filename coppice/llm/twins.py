"""Collapse sets that are equivalent under a similarity join into one representative.

An n-gram unique to one set adds to that set's size but not to any intersection. Equivalent sets ("twins" in column
names) have the same size and differ only in such n-grams, like documents generated from one template. Any other set
is equally similar to all of them, and their pairwise similarity follows from two counts. Only the set with the
smallest id needs comparing, so an equivalence class costs linear work whether it is above or below the threshold.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, concat_ws, count, explode, expr, when

from coppice.llm.frames import stored
from coppice.operators.skew import join_lookup

# The two halves of a 128-bit digest. Each is an XOR over n-grams, so an n-gram can be removed by XORing it again.
_DIGEST_TERMS = {"low": "ngram", "high": "xxhash64(ngram)"}


def find_equivalent_sets(
    ngram_sets: DataFrame, cores: DataFrame, threshold: Fraction, staging_dir: str
) -> DataFrame:
    """Return each set's representative (``twin``), its class's total ``twin_copies`` and in-class ``inner_links``.

    A set is equivalent to itself. Sets whose unique n-grams alone put them below the threshold are dropped, which
    prunes large groups of unrelated documents that only share a passage. Links within a core are counted elsewhere,
    so equivalent sets are either all in the same core or each in a singleton core.
    """
    core_heads = (
        cores.where("core != doc_id")
        .selectExpr("core AS doc_id", "true AS is_head")
        .distinct()
    )
    shared_core = when(expr("is_head OR core != doc_id"), col("core"))
    size = col("size").cast("long")
    shared_size = col("size") - col("own_ngrams")
    are_similar = (
        shared_size * threshold.denominator
        >= (2 * size - shared_size) * threshold.numerator
    )
    signatures = (
        _digest_shared_ngrams(ngram_sets)
        .join(cores, "doc_id")
        .join(core_heads, "doc_id", "left")
        .where(shared_size * threshold.denominator >= size * threshold.numerator)
        .select(
            "doc_id",
            "copies",
            concat_ws(" ", *_DIGEST_TERMS, size, shared_core).alias("profile"),
            (are_similar & shared_core.isNull()).alias("links_twins"),
        )
    )
    signatures = stored(signatures, "profiles", staging_dir)
    classes = signatures.groupBy("profile").agg(
        F.min("doc_id").alias("twin"),
        F.sum("copies").alias("twin_copies"),
        count("*").alias("sets"),
    )
    equivalent_sets = join_lookup(
        signatures,
        stored(classes.where("sets > 1"), "families", staging_dir),
        "profile",
        "doc_id",
    )
    return equivalent_sets.selectExpr(
        "doc_id",
        "coalesce(twin, doc_id) AS twin",
        "coalesce(twin_copies, copies) AS twin_copies",
        "IF(links_twins, zeroifnull(twin_copies - copies), 0) AS inner_links",
    )


def expand_equivalent_links(
    links: DataFrame, equivalent_sets: DataFrame, staging_dir: str
) -> DataFrame:
    """Propagate each representative's ``links`` to the rest of its class, and add the links within each class."""
    outer_links = links.groupBy(col("doc_id").alias("twin")).agg(
        F.sum("links").alias("outer_links")
    )
    new_links = join_lookup(
        equivalent_sets.where("doc_id != twin OR inner_links > 0"),
        outer_links,
        "twin",
        "doc_id",
    ).selectExpr(
        "doc_id",
        "inner_links + IF(doc_id = twin, 0, zeroifnull(outer_links)) AS links",
        "twin AS least",
    )
    return links.union(stored(new_links.where("links > 0"), "twin_links", staging_dir))


def _digest_shared_ngrams(ngram_sets: DataFrame) -> DataFrame:
    """For each set, count the n-grams found in no other input set (``own_ngrams``) and compute a digest of the rest."""
    unique_ngrams = (
        ngram_sets.select("doc_id", explode("ngrams").alias("ngram"))
        .groupBy("ngram")
        .agg(count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .where("holders = 1")
        .selectExpr(
            "doc_id",
            "1 AS own_ngrams",
            *[f"{term} AS {half}" for half, term in _DIGEST_TERMS.items()],
        )
    )
    full_digest_exprs = [
        f"aggregate(ngrams, 0L, (digest, ngram) -> digest ^ {term})"
        for term in _DIGEST_TERMS.values()
    ]
    by_set = unique_ngrams.union(
        ngram_sets.selectExpr("doc_id", "0", *full_digest_exprs)
    ).groupBy("doc_id")
    return by_set.agg(
        F.sum("own_ngrams").alias("own_ngrams"),
        *[bit_xor(half).alias(half) for half in _DIGEST_TERMS],
    )

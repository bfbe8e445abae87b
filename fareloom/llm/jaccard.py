"""An exact Jaccard self-join on word shingles, using the size-aware method of Deng, Tao and Li (2018).

Two distinct sets that meet the threshold share two tokens in their *prefixes*, which hold their rarest
tokens. A light set (one with a short prefix) enumerates all its token pairs and is joined on those pairs.
A heavy set scans the posting lists of its tokens and counts its overlap with every other set. Candidate
pairs from both paths are then verified against the full sets.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.llm.corpus import select_id_and_text, deduplicate_by_id
from fareloom.llm.shingle_sets import HASH_BITS, build_shingle_sets
from fareloom.operators.graphs import connected_components
from fareloom.operators.grouping import spread_join, with_key_aggregates
from fareloom.sources.scratch import materialize

# Generating, shuffling and sorting one token pair costs about as much as scanning this many postings.
_SUBSET_COST = 16

# A posting list longer than this suggests a large cluster of near-duplicates.
_SKEW_THRESHOLD = 32

# Sentinels for a join key's second token: a token's full posting list, and its list of heavy sets only.
_ALL_SETS, _HEAVY_SETS = -1, -2


@dataclass(frozen=True)
class _Join:
    """Join state: the distinct sets with enough shared shingles to match, and each document's representative."""

    members: DataFrame
    sets: DataFrame
    threshold: Fraction

    @classmethod
    def of(cls, docs: DataFrame, shingle_words: int, threshold: float) -> "_Join":
        if not 0.5 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "the threshold must lie above 0.5 and up to 1, and a shingle needs a word"
            )
        ratio = Fraction(threshold).limit_denominator(10**6)
        sizes, shared = build_shingle_sets(
            deduplicate_by_id(select_id_and_text(docs)), shingle_words
        )
        with_first_id = with_key_aggregates(
            sizes, ["high", "low"], {"first": F.min("doc_id")}, F.col("doc_id")
        )
        representative = F.when(F.col("size") > 0, F.col("first")).otherwise(
            F.col("doc_id")
        )
        members = materialize(
            with_first_id.select(
                "doc_id", "size", representative.alias("representative_id")
            )
        )
        sets = (
            members.filter("doc_id = representative_id")
            .select("doc_id", "size")
            .join(shared, "doc_id")
        )
        eligible = sets.filter(
            F.size("tokens").cast("long") * ratio.denominator
            >= F.col("size") * ratio.numerator
        )
        return cls(members, materialize(eligible), ratio)

    def suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether ``overlap`` meets the threshold for sets of these sizes, using exact integer arithmetic."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            overlap.cast("long") * denominator
            >= (size + other_size - overlap) * numerator
        )

    def postings(self) -> DataFrame:
        """Build the inverted index over prefix tokens.

        ``at_most`` is an upper bound on the overlap with any set for which this is the first or second shared
        token. ``typical`` is higher for sets whose shingles are more frequent.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        min_overlap = F.expr(
            f"int((size * {numerator} + {denominator - 1}) div {denominator})"
        )
        prefix = F.slice("tokens", 1, F.size("tokens") - min_overlap + 2)
        frequency_score = F.aggregate(
            "tokens",
            F.lit(0.0),
            lambda acc, token: acc + F.shiftright(token, HASH_BITS),
        )
        scored = self.sets.withColumns(
            {"typical": frequency_score / F.col("size"), "shared": F.size("tokens")}
        )
        exploded = scored.select(
            "doc_id",
            "size",
            "typical",
            "shared",
            F.posexplode(prefix).alias("place", "token"),
        )
        max_overlap = F.col("shared") - F.col("place") + 1
        return exploded.select(
            "token", "doc_id", "size", "typical", max_overlap.alias("at_most")
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs ``a``, ``b`` that meet the threshold, with their ``similarity``."""
        left = self.sets.toDF("a", "size", "tokens")
        right = self.sets.toDF("b", "other_size", "other_tokens")
        overlap = F.size(F.array_intersect("tokens", "other_tokens"))
        size = F.col("size")
        other_size = F.col("other_size")
        matches = (
            pairs.join(left, "a")
            .join(right, "b")
            .filter(self.suffices(overlap, size, other_size))
        )
        return matches.select(
            "a", "b", (overlap / (size + other_size - overlap)).alias("similarity")
        )

    def crowd_links(self) -> DataFrame:
        """Return verified edges from each set ``a`` to the most ``typical`` set ``b`` on its skewed posting lists."""
        postings = self.postings()
        centre = F.max(F.struct("typical", "doc_id")).alias("centre")
        token_stats = postings.groupBy("token").agg(
            F.count("*").alias("length"), centre
        )
        skewed_tokens = materialize(
            token_stats.filter(F.col("length") > _SKEW_THRESHOLD)
        )
        pairs = (
            postings.join(skewed_tokens, "token")
            .groupBy("doc_id")
            .agg(F.max("centre")["doc_id"])
            .toDF("a", "b")
        )
        return materialize(self.verify(pairs.filter("a != b")))

    def candidates(self, postings: DataFrame, boundary: int | None) -> DataFrame:
        """Return all pairs ``a``, ``b`` with different ``cluster`` values whose prefixes share two tokens."""
        prefixes = materialize(self._useful_prefixes(postings))
        is_heavy = F.size("prefix") > (boundary or choose_size_boundary(prefixes))
        entries = prefixes.select(
            "*", is_heavy.alias("heavy"), F.posexplode("prefix").alias("place", "entry")
        )
        probes = _with_join_keys(
            entries.filter("NOT entry.settled"),
            "probe",
            if_heavy=[_ALL_SETS],
            if_light=[_HEAVY_SETS],
        )
        indexed = _with_join_keys(
            entries, "listed", if_heavy=[_ALL_SETS, _HEAVY_SETS], if_light=[_ALL_SETS]
        )
        probe, other = F.col("probe"), F.col("listed")
        matches = spread_join(probes, indexed, ["token", "second"]).filter(
            (probe["cluster"] != other["cluster"])
            & (other["settled"] | (probe["doc_id"] < other["doc_id"]))
            & self.suffices(
                F.least(probe["at_most"], other["at_most"]),
                probe["size"],
                other["size"],
            )
        )
        matched_tokens = F.sum(F.when(F.col("second") < 0, 1).otherwise(2)).alias(
            "tokens_met"
        )
        # Which set is the probe depends on the posting list, so a pair can match in both directions.
        ids = probe["doc_id"], other["doc_id"]
        pair_counts = matches.groupBy(
            F.least(*ids).alias("a"), F.greatest(*ids).alias("b")
        ).agg(matched_tokens)
        return pair_counts.filter("tokens_met >= 2").select("a", "b")

    def _useful_prefixes(self, postings: DataFrame) -> DataFrame:
        """Prune prefix tokens that cannot match another cluster, and compute the scan cost of those that remain.

        The largest cluster on each posting list is marked ``settled``: its sets are indexed but never probe that list.
        """
        clusters = postings.groupBy("token", "cluster").agg(
            F.count("*").alias("sets"), F.min("size").alias("smallest")
        )
        token_stats = clusters.groupBy("token").agg(
            F.sum("sets").alias("length"),
            F.min("smallest").alias("smallest"),
            F.max(F.struct("sets", "cluster")).alias("main"),
        )
        multi_cluster = postings.join(token_stats.filter("length > main.sets"), "token")
        eligible = multi_cluster.filter(
            self.suffices(F.col("at_most"), F.col("size"), F.col("smallest"))
        )
        in_main_cluster = F.col("cluster") == F.col("main.cluster")
        prefixes = eligible.groupBy("doc_id", "size", "cluster").agg(
            F.sort_array(
                F.collect_list(
                    F.struct("token", "at_most", in_main_cluster.alias("settled"))
                )
            ).alias("prefix"),
            F.sum(
                F.col("length")
                - F.when(in_main_cluster, F.col("main.sets")).otherwise(1)
            ).alias("scan_cost"),
        )
        return prefixes.filter(F.size("prefix") >= 2)


def _with_join_keys(
    entries: DataFrame, side: str, if_heavy: list[int], if_light: list[int]
) -> DataFrame:
    """Build join keys by pairing each prefix token with the given sentinels and, in light sets, each later token."""

    def build_key(second: Column, entry: Column) -> Column:
        return F.struct(
            second.cast("long").alias("second"), entry["at_most"].alias("at_most")
        )

    def build_list_keys(sentinels: list[int]) -> Column:
        return F.array(
            *(build_key(F.lit(sentinel), F.col("entry")) for sentinel in sentinels)
        )

    later_entries = F.slice("prefix", F.col("place") + 2, F.size("prefix"))
    pair_keys = F.transform(
        later_entries, lambda entry: build_key(entry["token"], entry)
    )
    keys = F.when(F.col("heavy"), build_list_keys(if_heavy)).otherwise(
        F.concat(build_list_keys(if_light), pair_keys)
    )
    payload = F.struct("doc_id", "size", "cluster", "entry.settled", "at_most")
    return entries.select("*", F.inline(keys)).select(
        "entry.token", "second", payload.alias(side)
    )


def choose_size_boundary(prefixes: DataFrame) -> int:
    """Choose the power-of-two limit on light ``prefix`` length that minimizes total subset and scan cost."""
    length = F.size("prefix").cast("double")
    saving = F.col("scan_cost") - _SUBSET_COST * length * (length - 1) / 2
    savings_by_exponent = (
        prefixes.groupBy(F.ceil(F.log2(length))).agg(F.sum(saving)).collect()
    )
    cumulative_savings = {1: 0.0}
    for exponent, bucket_saving in sorted(savings_by_exponent):
        cumulative_savings[2**exponent] = (
            cumulative_savings[max(cumulative_savings)] + bucket_saving
        )
    return max(cumulative_savings, key=cumulative_savings.get)


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the documents that each set represents.

    The first DataFrame has ``doc_id``, a greater ``other_id`` and their ``similarity``. The second has every
    ``doc_id`` with its ``n_shingles`` and ``representative_id``, the smallest id with the same set. Parameters
    and edge cases match ``near_duplicate_groups``, which is much cheaper when near-duplicates are common.
    """
    join = _Join.of(docs, shingle_words, threshold)
    edges = join.verify(
        join.candidates(
            join.postings().withColumn("cluster", F.col("doc_id")), boundary
        )
    )
    pairs = edges.select(
        F.least("a", "b").alias("doc_id"),
        F.greatest("a", "b").alias("other_id"),
        "similarity",
    )
    return pairs, join.members.withColumnRenamed("size", "n_shingles")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A document's set holds its distinct n-grams of ``shingle_words`` words, with ASCII letters lowercased; a
    shorter text is one shingle. Two documents share an edge if their Jaccard similarity is at least ``threshold``.

    Identical sets are deduplicated before the join. Sets on skewed posting lists are first compared with the most
    typical set, and those that match it are not compared with each other, as that cannot change the components.
    No other pair is skipped. ``boundary``, the maximum light prefix length, is chosen by estimated cost unless
    given and does not affect the result.

    A null text or one without words has an empty set and matches nothing. Rows with a null id are
    dropped, and the rest are deduplicated by id.
    """
    join = _Join.of(docs, shingle_words, threshold)
    centre_edges = join.crowd_links()
    clustered = join.postings().join(
        centre_edges.select(F.col("a").alias("doc_id"), "b"), "doc_id", "left"
    )
    edges = join.verify(
        join.candidates(
            clustered.withColumn("cluster", F.coalesce("b", "doc_id")), boundary
        )
    )
    components = connected_components(edges.union(centre_edges)).withColumnRenamed(
        "node", "representative_id"
    )
    return join.members.join(components, "representative_id", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "representative_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each group from ``near_duplicate_groups``, with all its columns."""
    docs = deduplicate_by_id(docs)
    duplicates = near_duplicate_groups(docs, shingle_words, threshold).filter(
        "doc_id != component_id"
    )
    return docs.join(
        materialize(duplicates.select("doc_id")), "doc_id", "left_anti"
    ).select(docs["*"])

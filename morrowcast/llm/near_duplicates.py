"""Cluster near-duplicate documents using weighted MinHash over TF-IDF shingles.

Texts that match on a band of consistent weighted samples share an LSH bucket. Two texts in a bucket are linked
if their exact weighted Jaccard similarity reaches the threshold, and clusters are the connected components.

Buckets are never capped or expanded into all pairs:

1. Exact duplicates are collapsed into one text first.
2. Each text is compared with its bucket's leader. This resolves most buckets in linear time.
3. In the remaining buckets, a text is pruned if too little of its weight occurs in other clusters. This exact
   bound removes documents that only share boilerplate, as well as heavily edited copies.
4. Where many texts remain outside the largest cluster, as with pages built from one template, texts are
   regrouped by the rarest shingles they share. This prefix filter is also exact.
5. The remaining unmatched texts are compared with the rest of their groups in tiles of bounded size. A tile
   emits only edges that merge two clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from morrowcast.errors import SettingsError, require_integer
from morrowcast.functions.sql import aliased, literal
from morrowcast.kernels.ragged import nested_lists
from morrowcast.llm.components import connected_components
from morrowcast.llm.shingle_counts import (
    assign_blocks,
    map_weighted_shingles,
    count_repeated_shingles,
)
from morrowcast.llm.shingles import (
    NO_SAMPLE,
    WeightedMinHashSampler,
    Shingles,
    ShingleWeighter,
    band_keys,
    weighted_jaccard_similarities,
)
from morrowcast.llm.tables import (
    DOCUMENT_KEY,
    TEXT,
    Store,
    join_facts,
    scratch_store,
    prefilter_by_keys,
    materialise_shared,
)
from morrowcast.llm.words import blocks
from morrowcast.operators.frames import derive, summarise

_DIGEST_EXPR = "unhex(left(sha2(coalesce(text, ''), 256), 32))"
_EXACT_DUPLICATE_KEY = {"digest": _DIGEST_EXPR, "id": DOCUMENT_KEY["id"]}
_EDGE_TYPE = pa.struct({"one": pa.binary(), "other": pa.binary()})
_MEMBER_COLUMNS = ["circle", "digest", "bytes", "label", "is_probe"]
# Replicating a text to one more group costs about as much as this many comparisons.
_COMPARISONS_PER_COPY = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching and candidate generation.

    Attributes:
        threshold: Minimum weighted Jaccard similarity between the shingles of two near duplicates.
        shingle_words: Lower-cased words per shingle. A shorter text is a single shingle.
        bands, band_samples: With the defaults, a pair at the threshold shares a bucket 99.96% of the time.
        idf_smoothing: Added to the fraction of distinct texts that contain a shingle. With the default, weights
            range from 1, for a shingle in every text, up to 7.9. Without smoothing, edited shingles would gain weight
            relative to the rest of the text as the corpus grows, and large near-duplicate clusters would fragment.
        tile_bytes: Bytes of text on each side of one task's comparisons. Does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 20
    band_samples: int = 5
    idf_smoothing: float = 0.001
    tile_bytes: int = 1 << 20
    seed: int = 0

    def __post_init__(self) -> None:
        for name in ("shingle_words", "bands", "band_samples", "tile_bytes"):
            require_integer(name, getattr(self, name), 1)
        if not 0 < self.threshold <= 1 or self.idf_smoothing < 0:
            raise SettingsError(
                "'threshold' must be above 0 and at most 1, and 'idf_smoothing' must not be negative."
            )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add each row's cluster as ``class_id`` (minimum ``doc_id``), ``class_size`` (row count) and ``class_key``.

    The key identifies a cluster even when ids are null or duplicated. Null and empty texts are duplicates of each
    other; other texts without words match only their exact duplicates. Repeated rows also count as duplicates.
    """
    return join_facts(
        docs, _cluster_texts(docs, config).drop("id", "leads"), {"digest": _DIGEST_EXPR}
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster: the one with the smallest ``doc_id``, with ties broken by content."""
    representatives = (
        _cluster_texts(docs, config).filter("leads").select(*_EXACT_DUPLICATE_KEY)
    )
    return join_facts(
        docs, representatives, _EXACT_DUPLICATE_KEY, "left_semi", once=True
    )


def _cluster_texts(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text, with its minimum ``id`` and cluster. ``leads`` flags the representative."""
    rows = docs.selectExpr(
        *aliased(_EXACT_DUPLICATE_KEY), "bigint(doc_id) AS doc_id", f"{TEXT} AS text"
    )
    with scratch_store(docs.sparkSession) as store:
        aggs = {
            "id": "min(id)",
            "doc_id": "min(doc_id)",
            "copies": "count(*)",
            "bytes": "max(octet_length(text))",
        }
        text_stats = store(summarise(rows, ["digest"], **aggs))
        num_texts, total_bytes = summarise(
            text_stats,
            [],
            texts="greatest(count(*), 1)",
            size="coalesce(sum(bytes), 0)",
        ).first()
        weigher = ShingleWeighter(config.shingle_words, num_texts, config.idf_smoothing)
        # Exact duplicates are dropped map-side, so each task shuffles only its first copy of a text.
        deduplicated = derive(
            rows, number="row_number() OVER (PARTITION BY digest ORDER BY id)"
        ).filter("number = 1")
        texts = store(assign_blocks(deduplicated))
        signatures = store(
            _compute_signatures(
                texts,
                count_repeated_shingles(texts, total_bytes, weigher, store),
                weigher,
                config,
            )
        )

        entries = signatures.filter("has_words").selectExpr(
            "digest", "explode(buckets) AS bucket"
        )
        shared_buckets = store(
            summarise(entries, ["bucket"], bucket_size="count(*)").filter(
                "bucket_size > 1"
            )
        )
        entries = prefilter_by_keys(entries, shared_buckets, "bucket").join(
            shared_buckets, "bucket"
        )
        members = store(entries.join(text_stats.select("digest", "bytes"), "digest"))
        matcher = _CandidateMatcher(
            store(_find_candidates(texts, signatures, members)), weigher, config, store
        )

        components = connected_components(
            matcher.links(_group_by_bucket_leader(members, store)), store
        )
        unresolved = store(
            _group_by_largest_cluster(
                store(_with_cluster_labels(members, components)), store
            )
        )
        components = connected_components(
            matcher.links(matcher.within_reach(unresolved)).union(components), store
        )

        labelled = store(
            _with_cluster_labels(
                text_stats.select("digest", "id", "doc_id", "copies"), components
            )
        )
        clusters = store(
            summarise(
                labelled,
                ["label"],
                head="min(struct(id, digest, doc_id))",
                class_size="sum(copies)",
            )
        )
        return materialise_shared(
            labelled.join(clusters, "label").selectExpr(
                "digest",
                "id",
                "digest = head.digest AS leads",
                "head.doc_id AS class_id",
                "class_size",
                "lower(hex(head.digest)) AS class_key",
            )
        )


def _compute_signatures(
    texts: DataFrame,
    repeated_shingles: DataFrame,
    weigher: ShingleWeighter,
    config: SimilarityConfig,
) -> DataFrame:
    """Compute each text's LSH bucket per band, plus the shingle weights that the exact comparison reuses."""
    sampler = WeightedMinHashSampler(
        config.bands * config.band_samples, weigher.idf(1), config.seed
    )

    def compute_batch_signatures(digests: pa.Array, shingles: Shingles) -> pa.Table:
        samples = sampler.sample(shingles, len(digests))
        return pa.table(
            {
                "digest": digests,
                "has_words": samples[:, 0] != NO_SAMPLE,
                "buckets": nested_lists(band_keys(samples, config.bands)),
                "idf": shingles.packed_idf(len(digests)),
            }
        )

    schema = "digest binary, has_words boolean, buckets array<long>, idf binary"
    return map_weighted_shingles(
        texts, repeated_shingles, weigher, compute_batch_signatures, schema
    )


def _find_candidates(
    texts: DataFrame, signatures: DataFrame, members: DataFrame
) -> DataFrame:
    """Return texts that share a bucket, with their weights. Most share none and are dropped before the shuffle."""
    weights = prefilter_by_keys(
        signatures.select("digest", "idf"), members, "digest"
    ).join(members, "digest", "left_semi")
    return prefilter_by_keys(texts.drop("block"), members, "digest").join(
        weights.hint("merge"), "digest"
    )


def _with_cluster_labels(texts: DataFrame, components: DataFrame) -> DataFrame:
    return derive(
        texts.join(components.toDF("digest", "label"), "digest", "left"),
        label="coalesce(label, digest)",
    )


def _group_by_bucket_leader(members: DataFrame, store: Store) -> DataFrame:
    """Group texts by bucket leader: the member with the largest total bucket size, which is likely the original."""
    scored = derive(members, centrality="sum(bucket_size) OVER (PARTITION BY digest)")
    leaders = store(
        summarise(scored, ["bucket"], circle="max(struct(centrality, digest)).digest")
    )
    groups = (
        members.join(leaders, "bucket").select("circle", "digest", "bytes").distinct()
    )
    return store(derive(groups, label="digest", is_probe="digest = circle"))


def _group_by_largest_cluster(members: DataFrame, store: Store) -> DataFrame:
    """Group multi-cluster buckets by their largest cluster, and mark texts from the other clusters as probes."""
    cluster_sizes = summarise(members, ["bucket", "label"], share="count(*)")
    buckets = summarise(
        cluster_sizes,
        ["bucket"],
        circle="max(struct(share, label)).label",
        classes="count(*)",
    )
    groups = members.join(store(buckets.filter("classes > 1")), "bucket").select(
        "circle", "digest", "bytes", "label"
    )
    return derive(groups.distinct(), is_probe="label != circle")


@dataclass(frozen=True)
class _CandidateMatcher:
    """Verifies candidates by exact similarity. ``texts`` holds all materialised candidate texts and their weights."""

    texts: DataFrame
    weigher: ShingleWeighter
    similarity: SimilarityConfig
    store: Store

    def links(self, groups: DataFrame) -> DataFrame:
        """Compare probes with all texts in their group (``circle``) and return edges between the labels of matches."""
        weigher = self.weigher
        threshold = self.similarity.threshold
        tile_bytes = self.similarity.tile_bytes
        grids = summarise(
            groups,
            ["circle"],
            height=f"least(sum(if(is_probe, bytes, 0)) DIV {tile_bytes} + 1, count_if(is_probe))",
            width=f"least(sum(bytes) DIV {tile_bytes} + 1, count(*))",
            is_mixed="bool_or(is_probe) AND count(*) > 1",
        )
        tile_row = "pmod(xxhash64(digest), height)"
        tile_column = "pmod(xxhash64(digest), width)"
        probe_tiles = f"transform(sequence(0L, width - 1), c -> array({tile_row}, c))"
        candidate_tiles = (
            f"transform(sequence(0L, height - 1), r -> array(r, {tile_column}))"
        )
        replicated = (
            groups.join(self.store(grids.filter("is_mixed")), "circle")
            .join(self.texts, "digest")
            .selectExpr(
                "*",
                f"explode(array_union(if(is_probe, {probe_tiles}, array()), {candidate_tiles})) AS tile",
            )
        )
        entry_expr = (
            f"struct(label, text, idf, is_probe AND tile[0] = {tile_row} AS is_probe)"
        )
        tiles = summarise(
            replicated, ["circle", "tile"], entries=f"collect_list({entry_expr})"
        ).select("entries")

        def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                edges = [
                    edge
                    for tile in batch["entries"]
                    for edge in _match_tile(tile.values, weigher, threshold)
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(edges, _EDGE_TYPE))

        return tiles.mapInArrow(find_edges, "one binary, other binary")

    def within_reach(self, groups: DataFrame) -> DataFrame:
        """Prune texts that cannot reach the similarity threshold with any text in another cluster.

        The upper bound assumes a text shares all its cross-cluster shingles with the lowest-weight text in its group.
        """
        weigher = self.weigher

        def explode_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in blocks(batch["text"]):
                    shingles = weigher.restore(
                        batch["text"][block], batch["idf"][block]
                    )
                    text_keys = (
                        batch[block].drop_columns(["text", "idf"]).take(shingles.owners)
                    )
                    columns = [
                        *text_keys.columns,
                        shingles.hashes,
                        shingles.tf * shingles.idf,
                    ]
                    yield pa.record_batch(
                        columns, ["digest", "class_hash", "shingle", "weight"]
                    )

        labels = groups.selectExpr("digest", "xxhash64(label) AS class_hash").distinct()
        schema = "digest binary, class_hash long, shingle long, weight double"
        shingles = self.store(
            labels.join(self.texts, "digest").mapInArrow(explode_shingles, schema)
        )
        shingle_stats = summarise(
            shingles,
            ["shingle"],
            holders="count(*)",
            is_shared="min(class_hash) < max(class_hash)",
        )
        shingles, shingle_stats = shingles.drop("class_hash"), self.store(
            shingle_stats.filter("is_shared")
        )
        flagged = shingles.join(shingle_stats, "shingle", "left")
        text_weights = summarise(
            flagged,
            ["digest"],
            shared="sum(if(is_shared, weight, 0))",
            total="sum(weight)",
        )
        threshold = literal(self.similarity.threshold)
        candidates = self.store(
            groups.join(text_weights.filter(f"shared / total >= {threshold}"), "digest")
        )
        min_weights = self.store(
            summarise(candidates, ["circle"], lightest="min(total)")
        )
        upper_bound = "shared / (total + greatest(lightest - shared, 0))"
        groups = self.store(
            candidates.join(min_weights, "circle")
            .filter(f"{upper_bound} >= {threshold}")
            .select(*_MEMBER_COLUMNS, "total")
        )

        group_sizes = summarise(
            groups, ["circle"], texts="count(*)", probes="count_if(is_probe)"
        )
        large_groups = self.store(
            group_sizes.filter(f"probes > {_COMPARISONS_PER_COPY}")
        )
        if large_groups.isEmpty():
            return groups.select(*_MEMBER_COLUMNS)
        return self._split(groups, large_groups, shingles, shingle_stats)

    def _split(
        self,
        groups: DataFrame,
        large_groups: DataFrame,
        shingles: DataFrame,
        shingle_stats: DataFrame,
    ) -> DataFrame:
        """Split large groups into one subgroup per rare shingle, where that lowers the estimated cost.

        Every matching pair includes an ``is_probe`` text and an ``is_early`` text. The smaller set becomes the probes.
        """
        members = groups.join(large_groups, "circle", "left_semi")
        aggs = {
            "total": "max(total)",
            "is_probe": "bool_or(is_probe)",
            "circles": "count(*)",
        }
        texts = self.store(summarise(members, ["digest", "bytes", "label"], **aggs))
        entries = self._prefixes(
            texts,
            prefilter_by_keys(shingles, texts, "digest").join(shingle_stats, "shingle"),
        )
        subgroups = summarise(
            entries,
            ["shingle"],
            probes="least(count_if(is_probe), count_if(is_early))",
            by_strays="count_if(is_probe) < count_if(is_early)",
            is_mixed="min(xxhash64(label)) < max(xxhash64(label))",
            members="bit_xor(xxhash64(digest, is_early))",
        )
        # Deduplicate subgroups: overlapping shingles that contain the same rare word select the same texts.
        is_first = "row_number() OVER (PARTITION BY members ORDER BY shingle) = 1"
        subgroups = self.store(
            derive(
                subgroups.filter("is_mixed AND probes > 0"), is_first=is_first
            ).filter("is_first")
        )
        entries = self.store(entries.join(subgroups, "shingle"))
        cost_per_text = f"(probes + {_COMPARISONS_PER_COPY}D)"

        member_costs = members.join(
            summarise(entries, ["digest"], share=f"sum({cost_per_text} / circles)"),
            "digest",
        )
        group_costs = large_groups.join(
            summarise(member_costs, ["circle"], split_work="sum(share)"),
            "circle",
            "left",
        )
        groups_to_split = self.store(
            group_costs.filter(
                f"coalesce(split_work, 0) < texts * {cost_per_text}"
            ).select("circle")
        )
        subgroup_members = derive(
            entries.join(
                members.join(groups_to_split, "circle"), "digest", "left_semi"
            ),
            circle="unhex(hex(shingle))",
            is_probe="if(by_strays, is_probe, is_early)",
        )
        return self.store(
            groups.join(groups_to_split, "circle", "left_anti")
            .select(*_MEMBER_COLUMNS)
            .union(subgroup_members.select(*_MEMBER_COLUMNS))
        )

    def _prefixes(self, texts: DataFrame, shingles: DataFrame) -> DataFrame:
        """Return each text's prefix: the shingles that could be the rarest one it shares with a matching text.

        The pair's overlap is then at most the suffix weight (``rest``) from that shingle on, and excludes all rarer
        shingles. ``is_early`` means the threshold is still reachable if the other text has the same preceding weight.
        """
        threshold = literal(self.similarity.threshold)
        suffix_weight = (
            "sum(weight) OVER (PARTITION BY digest ORDER BY holders DESC, shingle)"
        )
        entries = self.store(
            derive(shingles.join(texts, "digest"), rest=suffix_weight).filter(
                f"rest / total >= {threshold}"
            )
        )
        min_prefix_weights = self.store(
            summarise(entries, ["shingle"], ahead="min(total - rest)")
        )
        entries = entries.join(min_prefix_weights, "shingle").filter(
            f"rest / (total + ahead) >= {threshold}"
        )
        return self.store(
            derive(entries, is_early=f"rest / (2 * total - rest) >= {threshold}")
        )


def _match_tile(
    entries: pa.StructArray, weigher: ShingleWeighter, threshold: float
) -> Iterator[tuple[bytes, bytes]]:
    """Yield a spanning forest of the clusters connected by matching texts, so there are fewer edges than texts."""
    labels, texts, idf, is_probe = entries.flatten()
    labels = labels.dictionary_encode()
    probes = np.flatnonzero(is_probe.to_numpy(zero_copy_only=False))
    label_values = labels.dictionary.to_pylist()
    cluster_ids = labels.indices.to_numpy().copy()
    for probe, similarities in zip(
        probes,
        weighted_jaccard_similarities(weigher.restore(texts, idf), len(texts), probes),
    ):
        matched_ids = list(
            set(cluster_ids[similarities >= threshold].tolist()) - {cluster_ids[probe]}
        )
        if matched_ids:
            yield from (
                (label_values[cluster_ids[probe]], label_values[matched_id])
                for matched_id in matched_ids
            )
            cluster_ids[np.isin(cluster_ids, matched_ids)] = cluster_ids[probe]

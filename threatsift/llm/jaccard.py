"""Exact n-gram Jaccard self-join using blocked multiplication of the incidence matrix.

The matrix has a row per distinct n-gram set and a column per n-gram, so multiplying it by its
transpose gives all pairwise overlaps. Four steps reduce that product without losing any links:

1. Columns with a single entry are dropped, and identical columns merge into one weighted column.
2. A row of ``n`` n-grams needs an overlap of ``threshold * n``. Rows that share less are dropped.
3. Prefix filtering: two rows can only link if their prefixes, the rarest ``n - threshold * n + 1``
   n-grams, intersect (Chaudhuri et al., ICDE 2006). Rows with a common prefix are blocked together.
4. Two blocks are multiplied only if their prefixes intersect and sizes are within the threshold.

N-grams are compared by 64-bit hashes. Counting the links among many distinct variants of one text
takes quadratic time, spread over bounded tiles; the pairs themselves are never shuffled.
Deduplication does not need counts, so it connects such variants with a few tiles per block and then
compares them only with rows outside their component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.llm import postings
from threatsift.llm.arrays import (
    ByteStrings,
    to_list_array,
    mix,
    lengths_to_offsets,
    concat_ranges,
    runs,
    split_batches,
)
from threatsift.llm.links import (
    LINK_COUNTS_SCHEMA,
    LinkAccumulator,
    with_link_components,
)
from threatsift.llm.tables import (
    materialize_lookup_table,
    deduplicate_by_id,
    with_group_aggregates,
)
from threatsift.operators.graph import connected_components
from threatsift.operators.groups import GroupTable, with_group_size
from threatsift.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_scoped,
)

SparseEntries = tuple[np.ndarray, np.ndarray]

# One scatter-add costs about as much as computing this many cells of a dense product.
_DENSE_SPEEDUP = 500
_DENSE_COLUMNS_PER_BATCH = 512
_SPARSE_CELLS_PER_BATCH = 1 << 20
# Up to this many blocks per leader, comparing all block pairs is cheaper than a second pass.
_FEW_BLOCKS = 8
# Zero-based salt that assigns a row to one of its leader's blocks.
_SALT_EXPR = "pmod(xxhash64(node), ceil(load))"


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct n-gram hashes, concatenated, and the count per text."""
    strings = ByteStrings.of(pc.ascii_lower(texts))
    starts, lengths, word_counts = strings.words()
    # Pad texts with too few words so that they form a single n-gram.
    offsets = lengths_to_offsets(np.maximum(word_counts, words))
    padded = np.zeros(offsets[-1] + words - 1, np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = strings.hashes(starts, lengths)
    window_hashes = np.zeros(offsets[-1], np.uint64)
    for position, factor in enumerate(mix(np.arange(words)) | 1):
        window_hashes += padded[position : position + len(window_hashes)] * factor

    shingle_counts = np.maximum(word_counts - words + 1, word_counts > 0)
    hashes = window_hashes[concat_ranges(offsets[:-1], shingle_counts)]
    for start, end in pairwise(lengths_to_offsets(shingle_counts).tolist()):
        hashes[start:end].sort()
    rows = np.repeat(np.arange(len(texts)), shingle_counts)
    distinct_idx, _ = runs(rows, hashes)
    return hashes[distinct_idx], np.bincount(rows[distinct_idx], minlength=len(texts))


def sparse_product(
    left: SparseEntries,
    right: SparseEntries,
    weights: np.ndarray,
    shape: tuple[int, int],
) -> np.ndarray:
    """Return the total weight of the columns shared by each pair of left and right rows.

    Both sides are given as (row, column) indices. Frequent columns use dense multiplication.
    """
    (left_rows, left_columns), (right_rows, right_columns) = left, right
    right_counts = np.bincount(right_columns, minlength=len(weights))
    pair_counts = np.bincount(left_columns, minlength=len(weights)) * right_counts
    is_dense = pair_counts * _DENSE_SPEEDUP > shape[0] * shape[1]
    product = np.zeros(shape)

    dense_columns = np.flatnonzero(is_dense)
    for start in range(0, len(dense_columns), _DENSE_COLUMNS_PER_BATCH):
        batch_columns = dense_columns[start : start + _DENSE_COLUMNS_PER_BATCH]
        weighted = _densify(left, shape[0], batch_columns) * weights[batch_columns]
        product += weighted @ _densify(right, shape[1], batch_columns).T

    sorted_right_rows = right_rows[np.argsort(right_columns)]
    right_offsets = lengths_to_offsets(right_counts)
    match_counts = np.where(is_dense, 0, right_counts)[left_columns]
    for start, size in zip(
        *runs(lengths_to_offsets(match_counts)[:-1] // _SPARSE_CELLS_PER_BATCH)
    ):
        batch = slice(start, start + size)
        columns = left_columns[batch]
        repeats = match_counts[batch]
        flat_idx = np.repeat(left_rows[batch] * shape[1], repeats)
        flat_idx += sorted_right_rows[concat_ranges(right_offsets[columns], repeats)]
        np.add.at(product.ravel(), flat_idx, np.repeat(weights[columns], repeats))
    return product


def _densify(
    entries: SparseEntries, num_rows: int, selected_columns: np.ndarray
) -> np.ndarray:
    rows, columns = entries
    mask = np.isin(columns, selected_columns)
    matrix = np.zeros((num_rows, len(selected_columns)))
    matrix[rows[mask], np.searchsorted(selected_columns, columns[mask])] = 1
    return matrix


@dataclass(frozen=True)
class JaccardJoin:
    """Link documents whose ``words``-word n-gram sets have at least ``percent`` Jaccard similarity.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text shorter than ``words`` is
    one n-gram. Null, empty and blank texts have no n-grams and never match. Rows with a null
    ``doc_id`` are dropped, and duplicate ids are deduplicated by keeping the greatest text. Other
    columns are ignored, and empty input produces empty output.

    ``entries_per_group`` and ``rows_per_block`` bound the data per task regardless of n-gram skew
    and do not affect results. Texts are never split, so a task also needs memory of about 20 times
    the longest text.
    """

    words: int = 5
    percent: int = 75
    entries_per_group: int = 1 << 20
    rows_per_block: int = 1024

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent between 1 and 100")

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``n_shingles``, ``component_id`` and ``n_links`` for each ``doc_id``.

        ``component_id`` is the smallest ``doc_id`` in the connected component.
        """
        texts = deduplicate_by_id(docs.select("doc_id", "text"))
        return materialize_scoped(
            docs.sparkSession, lambda: self._classes(texts, self._all_links)
        )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return :meth:`classes` without ``n_links``; skips most pairs in large components."""
        texts = deduplicate_by_id(docs.select("doc_id", "text"))
        return materialize_scoped(
            docs.sparkSession,
            lambda: self._classes(texts, self._connecting_links).drop("n_links"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each component, with all its columns."""
        docs = deduplicate_by_id(docs)

        def find_duplicate_ids() -> DataFrame:
            components = self._classes(docs, self._connecting_links)
            return components.filter("doc_id != component_id").select("doc_id")

        duplicate_ids = materialize_scoped(docs.sparkSession, find_duplicate_ids)
        return docs.join(
            materialize_lookup_table(duplicate_ids), "doc_id", "left_anti"
        ).select(docs["*"])

    def _classes(
        self, docs: DataFrame, find_links: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
        summarize = partial(_summarize_shingle_sets, words=self.words)
        percent = self.percent
        summaries, metrics = materialize_with_metrics(
            texts.mapInArrow(summarize, "doc_id long, n_shingles long, digest binary"),
            docs=F.count("*"),
            entries=F.sum("n_shingles"),
        )
        by_digest = summaries.filter("n_shingles > 0").groupBy("digest")
        agg_exprs = (
            "min(doc_id) AS node",
            "count(*) AS copies",
            "max(n_shingles) AS size",
        )
        distinct_sets = GroupTable(
            by_digest.agg(*map(F.expr, agg_exprs)),
            ["digest"],
            "copies",
            metrics["docs"],
        )
        incidence = self._incidence(texts, metrics["docs"], metrics["entries"])
        matrix = incidence.join(distinct_sets.table, "node")
        candidates = matrix.filter(f"100 * shared >= {percent} * size").drop("digest")
        components = with_link_components(
            distinct_sets.table, find_links(self._blocks(self._prefixes(candidates)))
        )
        return distinct_sets.hand_out(
            summaries, components, ["component_id", "n_links"], "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "nvl(component_id, doc_id) AS component_id",
            "nvl(n_links, 0) AS n_links",
        )

    def _incidence(
        self, texts: DataFrame, num_docs: int, num_entries: int | None
    ) -> DataFrame:
        """Return each document's merged ``columns``, their ``weights`` and the total weight."""
        num_groups = postings.group_count(num_entries, self.entries_per_group)
        words = self.words
        hot_keys, entries_per_salt = postings.HotKeySalts(), self.entries_per_group // 8
        # An n-gram counts once per document, so a small corpus cannot have hot keys.
        if num_docs > entries_per_salt:
            hot_keys = postings.estimate_hot_keys(
                texts, lambda sample: shingle_sets(sample, words)[0], entries_per_salt
            )

        def emit_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                hashes, sizes = shingle_sets(batch["text"], words)
                doc_ids = np.repeat(batch["doc_id"].to_numpy(), sizes)
                yield postings.post(hashes, doc_ids, num_groups, hot_keys, np.uint64)

        # Salting depends on the batches, so sort to make them deterministic across task retries.
        return (
            texts.sortWithinPartitions("doc_id")
            .mapInArrow(emit_postings, postings.packed_schema("key", "doc", "crowded"))
            .groupBy("group")
            .applyInArrow(
                lambda parcels: _merge_columns(parcels, num_groups),
                postings.packed_schema("doc", "column", "weight"),
            )
            .groupBy("group")
            .applyInArrow(
                _assemble_rows,
                "node long, shared long, columns array<long>, weights array<int>",
            )
        )

    def _prefixes(self, matrix: DataFrame) -> DataFrame:
        """Add each row's ``prefix`` and ``leader``, the smallest node with any prefix column."""
        matrix, metrics = materialize_with_metrics(
            matrix, entries=F.expr("nvl(sum(size(columns)), 0)")
        )
        group_cols = "node", "size", "copies"
        entries = matrix.selectExpr(
            *group_cols, "inline(arrays_zip(columns, weights)) AS (col, weight)"
        )
        with_counts = with_group_aggregates(
            entries, metrics["entries"], ["col"], "rows", first=F.min("node")
        )
        # A column is in the prefix if it and the more frequent ones can reach the required overlap.
        cumulative_weight = (
            "sum(weight) OVER (PARTITION BY node ORDER BY rows DESC, col)"
        )
        agg_exprs = (
            "collect_list(col) AS columns",
            "collect_list(weight) AS weights",
            "collect_list(col) FILTER (WHERE in_prefix) AS prefix",
            "min(first) FILTER (WHERE in_prefix) AS leader",
        )
        return (
            with_counts.filter("rows > 1")
            .selectExpr(
                "*", f"100 * {cumulative_weight} >= {self.percent} * size AS in_prefix"
            )
            .groupBy(*group_cols)
            .agg(*map(F.expr, agg_exprs))
            .filter("leader IS NOT NULL")
        )

    def _blocks(self, df: DataFrame) -> DataFrame:
        """Assign a ``block`` by leader. Small groups share blocks; large groups are salted."""
        load_expr = f"greatest(size(columns) / {self.entries_per_group}, 1 / {self.rows_per_block})"
        df, metrics = materialize_with_metrics(
            df, rows=F.count("*"), blocks=F.expr(f"nvl(ceil(sum({load_expr})), 1)")
        )
        with_load = with_group_aggregates(
            df, metrics["rows"], ["leader"], "led", load=F.sum(F.expr(load_expr))
        )
        shared_block = f"pmod(xxhash64(leader), {metrics['blocks']})"
        salted_block = f"xxhash64(leader, {_SALT_EXPR})"
        return materialize(
            with_load.selectExpr(
                "*", f"IF(load < 0.25, {shared_block}, {salted_block}) AS block"
            )
        )

    def _all_links(self, df: DataFrame) -> DataFrame:
        """Return link counts that include every link exactly once."""
        return self._tallies(df, self._meetings(df))

    def _connecting_links(self, df: DataFrame) -> DataFrame:
        """Return link counts that preserve the components but skip most links within large ones.

        The blocks of a skewed leader form a tree, and the first pass compares each block only
        with its parent.
        """
        skewed_df = df.filter(f"load > {_FEW_BLOCKS}")
        if skewed_df.isEmpty():
            return self._all_links(df)
        parent_expr = f"xxhash64(leader, {_SALT_EXPR} DIV {_FEW_BLOCKS}) AS other"
        parent_edges = skewed_df.selectExpr("leader", "block", parent_expr)
        tree_edges = parent_edges.union(
            parent_edges.select("leader", "other", "block")
        ).distinct()
        first_pass = materialize(self._tallies(df, tree_edges))
        components = connected_components(
            first_pass.selectExpr("node AS a", "root AS b")
        )
        with_sizes = with_group_size(components, "component", "members")
        large_components = with_sizes.filter(f"members > {self.rows_per_block}")
        # Rows outside large components have a null component; the struct makes the join null-safe.
        regrouped = df.join(large_components, "node", "left").selectExpr(
            *("node", "size", "copies", "columns", "weights", "prefix"),
            "nvl2(component, xxhash64(component), leader) AS leader",
            "struct(component) AS known",
        )
        df = self._blocks(regrouped)
        return first_pass.union(self._tallies(df, self._meetings(df)))

    def _meetings(self, df: DataFrame) -> DataFrame:
        """Return the candidate ``other`` blocks for each ``leader`` and ``block``.

        If the input has a ``known`` component column, pairs within a component are excluded.
        """
        known_cols = [name for name in df.columns if name == "known"]
        size_bounds = F.min("least").alias("least"), F.max("most").alias("most")
        prefixes = df.selectExpr(
            "explode(prefix)",
            "block",
            "leader",
            *known_cols,
            "size AS least",
            "size AS most",
        )
        left = materialize(
            prefixes.groupBy("col", "block", "leader", *known_cols).agg(*size_bounds)
        )
        right = left.groupBy("col", "block", *known_cols).agg(*size_bounds)
        if known_cols:
            # Join through the components so that block pairs within one are never generated.
            component_pairs = left.withColumnRenamed("known", "own").join(
                left.select("col", "known").distinct(), "col"
            )
            left = component_pairs.filter("own.component IS NULL OR own != known")
        return (
            left.alias("a")
            .join(right.alias("b"), ["col", *known_cols])
            .filter(f"100 * a.most >= {self.percent} * b.least")
            .filter(f"100 * b.most >= {self.percent} * a.least")
            .selectExpr("leader", "a.block", "b.block AS other")
            .distinct()
        )

    def _tallies(self, df: DataFrame, block_pairs: DataFrame) -> DataFrame:
        """Shuffle rows to their tiles, the ``(low, high)`` block pairs, and count links in each."""
        tiles = df.join(block_pairs, ["leader", "block"]).selectExpr(
            "least(block, other) AS low",
            "greatest(block, other) AS high",
            "block <= other AS is_left",
            "block >= other AS is_right",
            *("node", "size", "copies", "columns", "weights"),
        )
        percent = self.percent
        return tiles.groupBy("low", "high").applyInArrow(
            lambda tile: _compare_tile(tile, percent), LINK_COUNTS_SCHEMA
        )


def _summarize_shingle_sets(
    batches: Iterator[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        hashes, sizes = shingle_sets(batch["text"], words)
        digests = [
            hashlib.blake2b(hashes[start:end], digest_size=16).digest()
            for start, end in pairwise(lengths_to_offsets(sizes).tolist())
        ]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_shingles": sizes, "digest": digests}
        )


def _merge_columns(parcels: pa.Table, num_groups: int) -> pa.Table:
    """Merge shared n-grams by the hash of their document set, then regroup them by document."""
    key, doc, is_hot = postings.unpack_entries(
        parcels, key=np.uint64, doc=np.int64, crowded=bool
    )
    shared_idx, lengths, is_hot_key = postings.shared(key, doc, is_hot)
    starts = lengths_to_offsets(lengths)[:-1]
    doc_ids = doc[shared_idx]
    column_ids = np.where(
        is_hot_key, key[shared_idx[starts]], np.add.reduceat(mix(doc_ids), starts)
    )
    column_ids, unique_idx, weights = np.unique(
        column_ids, return_index=True, return_counts=True
    )
    doc_ids = doc_ids[concat_ranges(starts[unique_idx], lengths[unique_idx])]
    merged = postings.pack_by_group(
        postings.hash_to_group(mix(doc_ids), num_groups),
        doc=doc_ids,
        column=np.repeat(column_ids, lengths[unique_idx]),
        weight=np.repeat(weights.astype(np.int32), lengths[unique_idx]),
    )
    return pa.table(merged)


def _assemble_rows(parcels: pa.Table) -> pa.Table:
    doc, column, weight = postings.unpack_entries(
        parcels, doc=np.int64, column=np.int64, weight=np.int32
    )
    order = np.lexsort((column, doc))
    starts, _ = runs(doc[order], column[order])
    weight = np.add.reduceat(weight[order], starts)
    doc = doc[order[starts]]
    column = column[order[starts]]
    starts, counts = runs(doc)
    return pa.table(
        {
            "node": doc[starts],
            "shared": np.add.reduceat(weight, starts),
            "columns": to_list_array(column, lengths_to_offsets(counts)),
            "weights": to_list_array(
                weight.astype(np.int32), lengths_to_offsets(counts)
            ),
        }
    )


def _compare_tile(tile: pa.Table, percent: int) -> pa.Table:
    column_lists = tile["columns"].combine_chunks()
    rows = pc.list_parent_indices(column_lists).to_numpy()
    encoded = column_lists.flatten().dictionary_encode()
    columns = encoded.indices.to_numpy()
    weights = np.zeros(len(encoded.dictionary))
    weights[columns] = pc.list_flatten(tile["weights"]).to_numpy()

    def select_entries(row_mask: np.ndarray) -> SparseEntries:
        entry_mask = row_mask[rows]
        return (np.cumsum(row_mask) - 1)[rows[entry_mask]], columns[entry_mask]

    is_left = tile["is_left"].to_numpy()
    is_right = tile["is_right"].to_numpy()
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(is_right)
    overlaps = sparse_product(
        select_entries(is_left),
        select_entries(is_right),
        weights,
        (len(left), len(right)),
    )
    scaled_sizes = percent * tile["size"].to_numpy()
    a, b = np.nonzero(
        (100 + percent) * overlaps >= scaled_sizes[left, None] + scaled_sizes[right]
    )
    a, b = left[a], right[b]
    is_unique_pair = (a < b) | ~is_right[a]
    accumulator = LinkAccumulator(tile["node"].to_numpy(), tile["copies"].to_numpy())
    accumulator.add(a[is_unique_pair], b[is_unique_pair])
    return accumulator.table()

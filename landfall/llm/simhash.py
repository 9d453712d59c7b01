"""Near-duplicate detection using SimHash fingerprints and anchor-point covering.

Fingerprints are deduplicated first, so any number of exact copies costs one row. The distinct ones
are replicated to the anchors of :mod:`landfall.llm.covering_code` and compared per anchor, which
finds every matching pair. A skewed anchor is split into tiles of bounded size, and each tile emits
a spanning forest instead of all its pairs. Connected components then merge the forests.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from landfall.llm.arrays import unpack_lists, mix64, slice_by_budget, concat_ranges
from landfall.llm.covering_code import AnchorCover
from landfall.llm.hash_filter import HashFilter
from landfall.llm.tasks import MIB, Columns, select_id_and_text, map_batches, map_slices
from landfall.llm.words import Words
from landfall.operators.components import connected_components
from landfall.operators.joins import salted_join
from landfall.storage.scratch import ScratchTables, materialize

_SEED = 42
_PROBES_DDL = "anchor long, fingerprint long, at_home boolean"
_RANK_DDL = "struct<no_id: boolean, id: long, text_hash: long>"


def simhash_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit SimHash ``fingerprint`` as a long, and ``text_hash``.

    A bit is set if it is set in over half of the XXH64 hashes of the text's shingles, after ASCII
    lowercasing. A text with fewer than ``shingle_words`` words is treated as one shingle. A null
    text, or one without words, has fingerprint zero.
    """
    texts = select_id_and_text(docs).withColumn("text_hash", _text_hash())
    schema = "doc_id long, fingerprint long, text_hash long"
    return map_slices(
        texts, partial(_compute_fingerprints, shingle_words), schema, size=MIB
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 4, tile_size: int = 1024
) -> DataFrame:
    """Return (``left``, ``right``) edges with the same connectivity as all near-duplicate pairs.

    ``fingerprints`` must be distinct and is scanned several times. A task compares about
    ``tile_size`` by ``tile_size`` fingerprints at once.
    """
    cover = AnchorCover(max_distance)
    with ScratchTables() as tables:
        home_probes = tables.write(
            map_batches(
                fingerprints, partial(_generate_probes, cover, None), _PROBES_DDL
            )
        )
        probe_fn = partial(
            _generate_probes, cover, HashFilter.of(home_probes, "anchor")
        )
        probes = tables.write(map_batches(fingerprints, probe_fn, _PROBES_DDL))
        compare_fn = partial(_compare_tiles, max_distance)
        return materialize(
            map_batches(
                _build_tiles(probes, tile_size), compare_fn, "left long, right long"
            )
        )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 1024,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's lowest id).

    Documents are connected when their fingerprints are within Hamming distance ``max_distance``.
    Texts without words all have fingerprint zero and are matched as usual. Duplicate rows get equal
    results. Null ids are included, but ``component_id`` is null only if all ids in the group are.
    """
    fingerprints = materialize(
        simhash_fingerprints(docs, shingle_words).drop("text_hash")
    )
    with ScratchTables() as tables:
        deduped = tables.write(_min_per_key(fingerprints, "fingerprint", "doc_id"))
        with_roots = tables.write(
            _with_component_roots(deduped, max_distance, tile_size)
        )
        component_ids = _min_per_key(with_roots, "root", "doc_id").toDF(
            "root", "component_id"
        )
        labeled = salted_join(with_roots, component_ids, ["root"], "fingerprint")
        components = materialize(labeled.select("fingerprint", "component_id"))
    grouped = salted_join(fingerprints, components, ["fingerprint"], "doc_id")
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 1024,
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each of the :func:`near_duplicate_groups`.

    Null ids sort last, and the text hash breaks ties. Rows with a shared or null id are therefore
    kept if their texts form separate groups. Exact duplicate rows are reduced to one.
    """
    ranked = simhash_fingerprints(docs, shingle_words).select(
        "fingerprint", _rank("text_hash")
    )
    with ScratchTables() as tables:
        deduped = tables.write(_min_per_key(ranked, "fingerprint", "rank"))
        with_roots = _with_component_roots(deduped, max_distance, tile_size)
        min_ranks = materialize(_min_per_key(with_roots, "root", "rank").select("rank"))
    rows = docs.select(_rank(_text_hash()), struct(docs["*"]).alias("row"))
    return (
        rows.join(min_ranks, "rank", "left_semi")
        .dropDuplicates(["rank"])
        .select("row.*")
    )


def _text_hash() -> Column:
    return xxhash64(col("text").cast("string")).alias("text_hash")


def _rank(text_hash: Column | str) -> Column:
    doc_id = col("doc_id").cast("long")
    # Match the stored schema's nullable fields. A cast in the join key would add a later shuffle.
    return struct(doc_id.isNull(), doc_id, text_hash).cast(_RANK_DDL).alias("rank")


def _min_per_key(rows: DataFrame, key_col: str, value_col: str) -> DataFrame:
    return rows.groupBy(key_col).agg(F.min(value_col).alias(value_col))


def _with_component_roots(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Add the connected component ``root`` to a materialized table of distinct fingerprints."""
    edges = find_fingerprint_edges(
        fingerprints.select("fingerprint"), max_distance, tile_size
    )
    roots = connected_components(edges, "left", "right").toDF("fingerprint", "root")
    with_roots = fingerprints.join(roots, "fingerprint", "left")
    return with_roots.withColumn("root", coalesce("root", "fingerprint"))


def _compute_fingerprints(
    shingle_words: int, rows: pa.RecordBatch
) -> Iterator[Columns]:
    words = Words.split(rows["text"], lower=True)
    counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
    )
    row_idx = np.repeat(np.arange(len(counts)), counts)
    starts = concat_ranges(words.offsets[:-1], counts)
    stops = np.minimum(starts + shingle_words, words.offsets[row_idx + 1])
    data = words.data.tobytes()
    bounds = zip(words.starts[starts].tolist(), (words.starts[stops] - 1).tolist())
    hashes = np.array(
        [xxh64_intdigest(data[start:end], _SEED) for start, end in bounds], "<u8"
    )

    # Deriving bit counts from per-byte histograms is much cheaper than counting bits directly.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
    bit_counts = [
        np.bincount(256 * row_idx + byte, minlength=256 * len(counts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = np.packbits(
        2 * np.hstack(bit_counts) > counts[:, None], axis=1, bitorder="little"
    )
    fingerprints = bits.view("<i8").ravel()
    yield {
        "doc_id": rows["doc_id"],
        "fingerprint": fingerprints,
        "text_hash": rows["text_hash"],
    }


def _generate_probes(
    cover: AnchorCover, inhabited: HashFilter | None, rows: pa.RecordBatch
) -> Iterator[Columns]:
    """Emit probes for each fingerprint's home anchors and any nearby anchors in ``inhabited``.

    ``inhabited`` is an optional filter of all home anchors. Other anchors have nothing to compare.
    """
    for chunk in slice_by_budget(np.full(rows.num_rows, cover.most_visits), MIB // 4):
        fingerprints = rows["fingerprint"][chunk].to_numpy()
        for row_idx, anchor, is_home in cover.visits(fingerprints):
            key = mix64(anchor)
            emit_mask = inhabited.may_hold(key) if inhabited else is_home
            yield {
                "anchor": key[emit_mask].view(np.int64),
                "fingerprint": fingerprints[row_idx[emit_mask]],
                "at_home": is_home[emit_mask],
            }


def _build_tiles(probes: DataFrame, tile_size: int) -> DataFrame:
    """Tile each anchor's matrix of home probes by all probes, as one row of two arrays per tile."""
    grids = (
        probes.groupBy("anchor")
        .agg(count_if("at_home").alias("residents"), count("*").alias("visitors"))
        .filter((col("residents") > 0) & (col("visitors") > 1))
        .select(
            "anchor",
            ceil(col("residents") / tile_size).alias("height"),
            ceil(col("visitors") / tile_size).alias("width"),
        )
    )
    height = col("height")
    width = col("width")
    salt = xxhash64("fingerprint")

    def assign_tile(row: Column, column: Column, is_home_side: bool) -> Column:
        return struct(
            (row * width + column).alias("tile"), lit(is_home_side).alias("resident")
        )

    home_tiles = transform(
        sequence(lit(0), width - 1),
        lambda column: assign_tile(pmod(salt, height), column, True),
    )
    probe_tiles = transform(
        sequence(lit(0), height - 1),
        lambda row: assign_tile(row, pmod(salt, width), False),
    )
    assignments = when(col("at_home"), concat(home_tiles, probe_tiles)).otherwise(
        probe_tiles
    )
    return (
        salted_join(probes, grids, ["anchor"], "fingerprint")
        .select("anchor", "fingerprint", inline(assignments))
        .groupBy("anchor", "tile")
        .agg(
            collect_list(when(col("resident"), col("fingerprint"))).alias("residents"),
            collect_list(when(~col("resident"), col("fingerprint"))).alias("visitors"),
        )
        .select("residents", "visitors")
    )


def _compare_tiles(max_distance: int, tiles: pa.RecordBatch) -> Iterator[Columns]:
    sides = (unpack_lists(tiles[side]) for side in ("residents", "visitors"))
    edges = []
    for home_side, probe_side in zip(
        *(np.split(flat.to_numpy(), offsets[1:-1]) for flat, offsets in sides)
    ):
        distances = np.bitwise_count((home_side[:, None] ^ probe_side).view(np.uint64))
        rows, columns = np.nonzero(distances <= max_distance)
        nodes = np.concatenate((home_side, probe_side))
        edges.append(_spanning_forest(nodes, rows, columns + len(home_side)))
    nodes, endpoints = np.unique(np.hstack(edges).ravel(), return_inverse=True)
    left, right = _spanning_forest(nodes, *endpoints.reshape(2, -1))
    yield {"left": left, "right": right}


def _spanning_forest(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a two-row array of non-root nodes and their roots. Input edges index ``nodes``."""
    root = np.arange(len(nodes))
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    return np.stack((nodes, nodes[root]))[:, nodes != nodes[root]]

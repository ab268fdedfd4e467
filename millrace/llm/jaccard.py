"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Every set is cut into the segments of its size band (see ``segments``). A set with more segments
   of its own than it may differ from a partner has no partner. That settles most documents, and of
   equal sets only one goes on.
2. The others index each segment's subset and its one-deletion neighbourhood. Looking a segment up
   as it is accounts for one difference, and looking up its neighbours for a second. Each set skips
   its costliest lookups, so a passage that many documents share brings no candidates (see
   ``segment_index``).
3. Candidates are verified on their whole sets, in tiles of a bounded size (see ``tiles``).
   Where a family is too large for its neighbouring blocks to settle it, the candidates that are
   left must pass a second exact test (see ``prefixes``), and are then packed into new blocks.

A *member* is a set in one band. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.frames import prefilter_by_keys, union_all
from millrace.llm import arrays, parcels, prefixes, segment_index, tiles
from millrace.llm.frames import document_key, with_row_index
from millrace.llm.segments import Segmentation
from millrace.llm.words import NON_WHITESPACE, TextBytes, Words
from millrace.operators.graphs import connected_components
from millrace.storage import release_shuffles, saved, saved_briefly

_PROFILE_SCHEMA = """
    doc_id bigint, text_hash bigint, n_shingles bigint, fingerprint binary, signatures binary,
    bands array<struct<
        band bigint, is_home boolean, tolerance bigint, spare bigint, n_signatures bigint>>
"""
_LINK_SCHEMA = "a bigint, b bigint, similarity double"
# A set of more shingles than this takes up the room of several in a block.
_SHINGLES_PER_SLOT = 512


class JaccardJoin:
    """Links the documents whose shingle sets have a similarity of at least ``threshold``.

    Words lie between ASCII white space, with A to Z in lower case. A text of fewer words than
    ``shingle_words`` has one shingle of them all. A null, empty or blank text has an empty set and
    links with nothing. Texts of any length are read whole. Every row is a document, also when its
    id is null or repeated, so repeated rows link with each other. Other columns are ignored, and
    an empty table gives empty results. A task holds about ``entries_per_task`` index entries, or
    two blocks of ``block_sets`` sets, at a time.
    """

    def __init__(
        self,
        documents: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        block_sets: int = 512,
        entries_per_task: int = parcels.ENTRIES_PER_BUCKET,
    ):
        self._documents = documents
        self._shingle_words = shingle_words
        self._segmentation = Segmentation(threshold)
        self._block_sets = block_sets
        self._entries_per_task = entries_per_task
        texts = documents.select(document_key().alias("key"), "text").select(
            "key.*", "text"
        )
        self._rows, suspects = self._screened(texts, entries_per_task)
        release_shuffles(documents.sparkSession)
        with saved_briefly(self._with_shingles(suspects, texts)) as members:
            release_shuffles(documents.sparkSession)
            allocated = segment_index.holdings(
                members, self._segmentation, entries_per_task
            )
            with saved_briefly(allocated) as holdings:
                release_shuffles(documents.sparkSession)
                self._met = tiles.find_collisions(holdings)
            self._members = _block_candidate_members(members, self._met, block_sets)

    def components(self) -> DataFrame:
        """Each row's ``doc_id``, ``n_shingles`` and ``component_id``, the least id it reaches.

        ``class_id`` is the least id among the documents with exactly the same set.
        """
        return self._labelled().select(
            "doc_id", "n_shingles", "component_id", "class_id"
        )

    def pairs(self) -> DataFrame:
        """Every link between two classes, as ``class_id``, ``other_id`` and ``similarity``.

        Unlike the components, these grow with the square of a group of near copies.
        """
        members = self._members.withColumn("party", F.col("class"))
        in_tiles = [_build_adjacent_tiles(members)]
        if not (wide := _find_wide_families(members)).isEmpty():
            unsettled, met = self._unsettled(members.join(wide, "family"))
            in_tiles += [
                _build_adjacent_tiles(unsettled),
                _build_nonadjacent_tiles(unsettled, met),
            ]
        links = self._verified(union_all(in_tiles), spanning=False).distinct()
        names = self._rows.filter("row = class").select("class", "class_id")
        named = links.join(names.toDF("a", "a_id"), "a").join(
            names.toDF("b", "b_id"), "b"
        )
        return named.selectExpr(
            "if(b_id < a_id, b_id, a_id) AS class_id",
            "if(b_id < a_id, a_id, b_id) AS other_id",
            "similarity",
        )

    def survivors(self) -> DataFrame:
        """One row of each component, that of the least id, and every row without words."""
        labelled = saved(self._labelled()).withColumn(
            "key", F.struct("doc_id", "text_hash")
        )
        leaders = (
            labelled.filter("n_shingles > 0")
            .groupBy("component")
            .agg(F.expr("min_by(key, struct(doc_id IS NULL, key)) AS key"))
            .selectExpr("key", "true AS once")
        )
        wordless = (
            labelled.filter("n_shingles = 0")
            .selectExpr("key", "false AS once")
            .distinct()
        )
        repeats = labelled.groupBy("key").agg(F.count("*").alias("n_rows"))
        wanted = saved(leaders.union(wordless).join(repeats, "key"))
        release_shuffles(wanted.sparkSession)

        rows = self._documents.select(
            document_key().alias("key"), F.struct("*").alias("row")
        )
        kept = rows.join(wanted.filter("n_rows = 1 OR NOT once"), "key", "left_semi")
        if not (repeated := wanted.filter("n_rows > 1 AND once")).isEmpty():
            # The rebalance leaves the join free to split a row that is repeated very often.
            copies = rows.join(repeated, "key", "left_semi").hint("rebalance")
            kept = kept.union(copies.dropDuplicates(["key"]))
        return kept.select("row.*")

    def _screened(
        self, texts: DataFrame, entries_per_task: int
    ) -> tuple[DataFrame, DataFrame]:
        """Every row with its class of equal sets, and the members that may have a partner."""
        profile = partial(_compute_profiles, self._segmentation, self._shingle_words)
        identified = texts.mapInArrow(profile, _PROFILE_SCHEMA).withColumn(
            "row", F.monotonically_increasing_id()
        )
        with saved_briefly(identified) as profiles:
            classes = (
                profiles.filter("n_shingles > 0")
                .groupBy("fingerprint")
                .agg(F.expr("min(row) AS class"), F.expr("min(doc_id) AS class_id"))
            )
            rows = profiles.join(saved(classes), "fingerprint", "left")
            rows = saved(rows.drop("bands", "fingerprint", "signatures"))

            signed = profiles.selectExpr(
                "transform(bands, own -> 2 * row + int(own.is_home)) AS members",
                "bands.n_signatures AS counts",
                "signatures",
            )
            suspects = (
                profiles.selectExpr("row", "inline(bands)")
                .withColumn("member", F.expr("2 * row + int(is_home)"))
                .join(
                    segment_index.count_shared_signatures(signed, entries_per_task),
                    "member",
                    "left",
                )
                .filter("n_signatures - nvl(n_shared, 0) <= tolerance")
                .select("row", "member", "band", "is_home", "spare")
                .join(rows.filter("row = class"), "row")
            )
            return rows, saved(suspects.drop("row", "class_id"))

    def _with_shingles(self, suspects: DataFrame, texts: DataFrame) -> DataFrame:
        wanted = suspects.withColumn("key", F.struct("doc_id", "text_hash"))
        found = (
            prefilter_by_keys(texts, suspects, ["doc_id"])
            .select(F.struct("doc_id", "text_hash").alias("key"), "text")
            .join(wanted, "key")
            .select("member", "class", "band", "is_home", "spare", "n_shingles", "text")
        )
        schema = (
            found.drop("text").schema.toDDL() + ", top_hash bigint, shingles binary"
        )
        attach = partial(_attach_shingles, self._shingle_words)
        return found.mapInArrow(attach, schema).dropDuplicates(["member"])

    def _labelled(self) -> DataFrame:
        """The rows with their components. Sets already known to be connected are not compared."""
        alone = self._members.withColumn("party", F.col("class"))
        links = saved(self._verified(_build_adjacent_tiles(alone), spanning=True))
        components = connected_components(links).toDF("class", "component")

        if not (wide := _find_wide_families(alone)).isEmpty():
            unsettled, met = self._unsettled(
                _assign_parties(alone.join(wide, "family"), components)
            )
            links = links.union(
                saved(self._verified(_build_adjacent_tiles(unsettled), spanning=True))
            )
            grouped = _assign_parties(
                unsettled, connected_components(links).toDF("class", "component")
            )
            more = self._verified(_build_nonadjacent_tiles(grouped, met), spanning=True)
            components = connected_components(links.union(more)).toDF(
                "class", "component"
            )

        classes = self._rows.filter("row = class").join(components, "class")
        least = saved(
            classes.groupBy("component").agg(F.expr("min(class_id) AS least_id"))
        )
        return self._rows.join(
            components.join(least, "component"), "class", "left"
        ).withColumns(
            {
                "component": F.coalesce("component", "class"),
                "class_id": F.coalesce("class_id", "doc_id"),
                "component_id": F.coalesce("least_id", "class_id", "doc_id"),
            }
        )

    def _unsettled(self, members: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The members that may yet link with another party, in new blocks, and their meetings.

        Segments shared by chance tie ever more groups into one family as a corpus grows. Prefixes
        part them again, so only the groups that still overflow a block fetch their segments' keys.
        Each party lies in one piece, so a large one faces few blocks of outsiders.
        """
        by_prefix = prefixes.build_index_entries(
            members, self._segmentation, self._entries_per_task
        )
        met = tiles.find_cross_party_collisions(by_prefix)
        related = members.drop("family").join(tiles.assign_families(met), "member")
        if not (
            crowded := _get_oversized_family_members(related, self._block_sets)
        ).isEmpty():
            cheaper = tiles.select_cheaper_collisions(self._met, met, crowded)
            met = saved(met.join(crowded, "member", "left_anti").unionByName(cheaper))
            related = members.drop("family").join(tiles.assign_families(met), "member")
        release_shuffles(members.sparkSession)
        starts = saved(
            related.groupBy("family", "party").agg(F.expr("min(block) AS start"))
        )
        blocks = _assign_blocks(
            related.join(starts, ["family", "party"]),
            ["start", "party"],
            self._block_sets,
        )
        return saved(members.drop("family", "block").join(blocks, "member")), met

    def _verified(self, in_tiles: DataFrame, spanning: bool) -> DataFrame:
        segmentation = self._segmentation
        return (
            in_tiles.select("tile", "class", "party", "shingles", "probed", "posted")
            .groupBy("tile")
            .applyInArrow(
                lambda tile: _verify_candidates(segmentation, tile, spanning),
                _LINK_SCHEMA,
            )
        )


def _block_candidate_members(
    members: DataFrame, met: DataFrame, block_sets: int
) -> DataFrame:
    """The members that have candidates, with their keys and blocks. Similar sets lie together."""
    keys = met.groupBy("member").agg(
        F.expr("collect_list(if(probes, key, NULL)) AS probed"),
        F.expr("collect_list(if(posts, key, NULL)) AS posted"),
    )
    blocks = _assign_blocks(
        members.join(tiles.assign_families(met), "member"), ["top_hash"], block_sets
    )
    sets = members.select(
        "member", "class", "band", "is_home", "n_shingles", "shingles"
    )
    return saved(sets.join(blocks, "member").join(keys, "member"))


def _assign_blocks(
    members: DataFrame, within_family: list[str], block_sets: int
) -> DataFrame:
    """Each ``member`` with its ``family`` and ``block``, when families lie in the given order."""
    order = ["band", "family", *within_family, "member"]
    ordered = with_row_index(
        saved(members.select(*order, "n_shingles")), order, "number"
    )
    places = f"ceil(max(n_shingles) / {_SHINGLES_PER_SLOT})"
    # There are a few dozen bands.
    capacities = saved(
        ordered.groupBy("band").agg(F.expr(f"ceil({block_sets} / {places}) AS n"))
    )
    return ordered.join(F.broadcast(capacities), "band").selectExpr(
        "member", "family", "shiftleft(band, 48) + number DIV n AS block"
    )


def _find_wide_families(members: DataFrame) -> DataFrame:
    """Each ``family`` that has members in blocks that are no neighbours."""
    spans = members.groupBy("family").agg(F.expr("max(block) - min(block) AS span"))
    return saved(spans.filter("span > 1").select("family"))


def _get_oversized_family_members(members: DataFrame, block_sets: int) -> DataFrame:
    """Each ``member`` of a family too large for one block, with its ``block`` and ``party``."""
    places = F.expr(f"sum(ceil(n_shingles / {_SHINGLES_PER_SLOT})) AS n_places")
    large = saved(
        members.groupBy("family").agg(places).filter(F.col("n_places") > block_sets)
    )
    return saved(members.join(large, "family").select("member", "block", "party"))


def _assign_parties(members: DataFrame, components: DataFrame) -> DataFrame:
    """The members, with all that are known to be connected in one ``party``."""
    labelled = members.join(components, "class", "left")
    return labelled.withColumn("party", F.coalesce("component", "class")).drop(
        "component"
    )


def _build_adjacent_tiles(members: DataFrame) -> DataFrame:
    """Every block with the next. These tiles hold all of any family that fits into a block."""
    both = "array(array(block - 1, block), array(block, block + 1))"
    return members.selectExpr("*", f"explode({both}) AS tile")


def _build_nonadjacent_tiles(members: DataFrame, met: DataFrame) -> DataFrame:
    """Members in the tiles of blocks that are no neighbours, where they have candidates."""
    holdings = met.join(members.select("member", "block", "party"), "member")
    visits = tiles.find_candidate_block_pairs(holdings).filter(
        "abs(block - other_block) > 1"
    )
    tile = F.expr("sort_array(array(block, other_block))")
    return (
        members.join(visits, ["block", "party"])
        .withColumn("tile", tile)
        .drop("other_block")
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    shingles, bounds, _ = arrays.row_value_counts(
        *Words(TextBytes.of(texts), NON_WHITESPACE).shingles(width)
    )
    return shingles, bounds


def _compute_profiles(
    segmentation: Segmentation, width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        texts = batch["text"]
        parts = [
            _compute_signatures(segmentation, width, texts[chunk])
            for chunk in arrays.iter_text_slices(texts)
        ]
        n_shingles, fingerprints, signatures = map(
            np.concatenate, zip(*parts, strict=True)
        )
        bands, band_bounds = segmentation.bands(n_shingles)
        sizes = n_shingles[arrays.row_indices(band_bounds)]
        kept = segment_index.capped_signature_indices(signatures)
        kept_bounds = np.searchsorted(
            kept, arrays.lengths_to_bounds(segmentation.n_segments[bands])
        )
        members = {
            "band": bands,
            "is_home": segmentation.is_home(sizes, bands),
            "tolerance": segmentation.tolerance(sizes, bands),
            "spare": segmentation.spare_lookups(sizes, bands),
            "n_signatures": np.diff(kept_bounds),
        }
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": n_shingles,
                "fingerprint": arrays.pack_binary(
                    fingerprints, 2 * np.arange(len(batch) + 1)
                ),
                "signatures": arrays.pack_binary(
                    signatures[kept], kept_bounds[band_bounds]
                ),
                "bands": arrays.to_list_array(
                    pa.record_batch(members).to_struct_array(), band_bounds
                ),
            }
        )


def _compute_signatures(
    segmentation: Segmentation, width: int, texts: pa.Array
) -> tuple[np.ndarray, ...]:
    """The sizes of some texts' sets, two hashes of each set, and their members' signatures."""
    shingles, bounds = _build_shingle_sets(texts, width)
    sums = [
        arrays.row_sums(hashes, bounds) for hashes in (shingles, arrays.mix64(shingles))
    ]
    bands, band_bounds = segmentation.bands(np.diff(bounds))
    owners = arrays.row_indices(band_bounds)
    sizes = np.diff(bounds)[owners]
    elements = shingles[arrays.concat_ranges(bounds[owners], sizes)]
    signatures, _, _ = segmentation.signatures(
        elements, arrays.lengths_to_bounds(sizes), bands
    )
    return np.diff(bounds), np.ravel(sums, "F"), signatures


def _attach_shingles(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        shingles, bounds = _build_shingle_sets(batch["text"], width)
        yield (
            batch.drop_columns("text")
            .append_column(
                "top_hash", pa.array(shingles[bounds[1:] - 1].view(np.int64))
            )
            .append_column("shingles", arrays.pack_binary(shingles, bounds))
        )


def _verify_candidates(
    segmentation: Segmentation, tile: pa.Table, spanning: bool
) -> pa.Table:
    """The tile's candidates that reach the threshold; if ``spanning``, just enough to connect."""
    hashes, bounds = arrays.unpack_binary(tile["shingles"], np.uint64)
    universe = pa.array(hashes).dictionary_encode()
    elements = universe.indices.to_numpy()
    sizes = np.diff(bounds)
    is_own = np.zeros(len(universe.dictionary), bool)
    classes = tile["class"].to_numpy()
    parties = tile["party"].to_numpy().copy()

    found = [(classes[:0], classes[:0], np.zeros(0))]
    for own, others in _iter_candidates(tile):
        may_link = (sizes[others] <= sizes[own]) & segmentation.links(
            sizes[others], sizes[own]
        )
        others = others[may_link & (parties[others] != parties[own])]
        if not len(others):
            continue
        own_elements = elements[bounds[own] : bounds[own + 1]]
        is_own[own_elements] = True
        in_both = is_own[elements[arrays.concat_ranges(bounds[others], sizes[others])]]
        is_own[own_elements] = False
        shared = np.add.reduceat(
            in_both, arrays.lengths_to_bounds(sizes[others])[:-1], dtype=np.int64
        )
        together = sizes[own] + sizes[others] - shared
        linked = np.flatnonzero(segmentation.links(shared, together))
        if spanning:
            joined, one_each = np.unique(parties[others[linked]], return_index=True)
            parties[np.isin(parties, joined)] = parties[own]
            linked = linked[one_each]
        ends = classes[own], classes[others[linked]]
        found.append(
            (np.minimum(*ends), np.maximum(*ends), (shared / together)[linked])
        )
    return pa.table(
        list(map(np.concatenate, zip(*found, strict=True))), ["a", "b", "similarity"]
    )


def _iter_candidates(tile: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Each row that probes, with the rows that are posted under its keys."""
    probed, posted = (tile[name].combine_chunks() for name in ("probed", "posted"))
    by_key = np.argsort(posted.flatten().to_numpy())
    keys = posted.flatten().to_numpy()[by_key]
    posters = pc.list_parent_indices(posted).to_numpy()[by_key]
    starts, stops = (
        np.searchsorted(keys, probed.flatten(), side) for side in ("left", "right")
    )
    bounds = arrays.lengths_to_bounds(probed.value_lengths().to_numpy())
    for row in np.flatnonzero(np.diff(bounds)):
        own = slice(bounds[row], bounds[row + 1])
        hits = posters[arrays.concat_ranges(starts[own], stops[own] - starts[own])]
        yield row, np.flatnonzero(np.bincount(hits))

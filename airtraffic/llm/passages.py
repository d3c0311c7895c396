"""Remove passages that are exact or near duplicates of text in an earlier document.

1. Each text's compact windows are joined across the hashes of a band into runs of passages that share a signature.
2. Each run is matched to the first occurrence of its signature in the corpus, in one shuffle of packed runs. To avoid
   skew, a task sends only a few runs of a hot signature to that signature's shuffle bucket. The rest look up the first
   occurrence in a join that Spark can split, so even a passage in a third of all documents does not overload a task.
3. Every passage of a matched run is verified against the text at the first occurrence. Neighboring passages are
   verified too, because an edited word may have changed their signatures.
4. Passages that fail verification may still be identical to each other, in which case they all fail. They are compared
   by fingerprint, within each task and then across tasks, so no exact repeat is missed because an unrelated text had
   its signature first.
5. Runs that are not yet fully removed are compared with all other occurrences of their signature, in tiles of bounded
   size, so no near repeat is missed that way either. An inverted index of each tile's shingles prunes the candidates
   that cannot match.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtraffic.llm import parcels, tiles
from airtraffic.llm.batches import (
    as_bytes,
    slice_by_budget,
    distinct,
    find_group_starts,
    split_batches,
    list_array,
    map_text_chunks,
    sizes_to_offsets,
    pack_binary_array,
    concat_ranges,
    struct_array,
    unpack_binary_array,
)
from airtraffic.llm.corpus import (
    Materializer,
    interim_results,
    materialize_and_release,
    materialize_with_ids,
    select_id_and_text,
)
from airtraffic.llm.windows import build_compact_windows, interval_join
from airtraffic.llm.words import (
    GOLDEN_GAMMA,
    Words,
    mix64,
    generate_hash_multipliers,
    shingle_hashes,
    split_words,
)
from airtraffic.operators.relational import materialize_lookup

# Source texts are fetched in segments of this many words. Each is fetched once, however many documents repeat it.
SEGMENT_WORDS = 512
# A highly repetitive text has a match for every word, so each row is limited to the matches of this many words.
PAGE_WORDS = 1 << 18
WORDS_PER_STEP = 1 << 16
PASSAGES_PER_STEP = 1 << 12
BLOCK_ROWS = 1 << 12
# Each band's runs take almost as much disk space as the texts, so only this many bands are shuffled at a time.
BANDS_PER_PASS = 4
RUNS_PER_STEP = 1 << 19
# Bytes of input text per shuffle bucket (`lot`), which keeps buckets small regardless of corpus size.
LOT_TEXT_BYTES = 2 << 20
MIN_LOTS = 1 << 12
# Maximum number of runs per signature that one batch sends to the signature's shuffle bucket.
CROWD_RUNS = 16
SALTS = 256
# How far inserted or deleted words may shift the ends of a passage relative to the source text.
DRIFT_WORDS = 5
# A run is shuffled as one long. Its passages start `far` to `near` words before the anchor, its first min-hash.
RUN = np.dtype([("far", "u1"), ("near", "u1"), ("band", "<u2"), ("anchor", "<u4")])
REMOVED_PASSAGES = "array<struct<first_word: long, words: long, source_id: long>>"


@dataclass(frozen=True)
class Passages:
    """Passage deduplication settings. Candidate pairs agree on all `band_hashes` min-hashes of one of the `bands`.

    `bands` defaults to the smallest number that misses a pair exactly at the similarity threshold with probability at
    most `miss_rate`.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    bands: int | None = None
    band_hashes: int = 2
    seed: int = 0
    miss_rate: float = 1e-3

    def __post_init__(self) -> None:
        counts = (
            self.shingle_words,
            self.width,
            1 if self.bands is None else self.bands,
            self.band_hashes,
        )
        if not (
            min(counts) > 0
            and self.width <= 256
            and 0 < self.similarity <= 1
            and 0 < self.miss_rate < 1
        ):
            raise ValueError(f"parameters out of range: {self}")
        if self.bands is None:
            band_miss_rate = 1 - self.similarity**self.band_hashes
            object.__setattr__(
                self,
                "bands",
                (
                    math.ceil(math.log(self.miss_rate, band_miss_rate))
                    if band_miss_rate
                    else 1
                ),
            )

    @property
    def width(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def reach(self) -> int:
        """Number of neighboring passages verified on each side of a match, equal to the average run length."""
        return self.width // (2 * self.band_hashes)

    @property
    def margin(self) -> int:
        """Words of padding on each side of a segment, to cover every passage anchored in it and those within `reach`."""
        return self.min_words + self.reach + DRIFT_WORDS

    @property
    def lead(self) -> int:
        """Shingles of context on each side of an anchor, to cover every passage with that anchor."""
        return self.width - 1 + DRIFT_WORDS


def remove_repeated_passages(
    docs: DataFrame, method: Passages = Passages()
) -> DataFrame:
    """Return all rows with repeats removed from `text` and reported in `removed_words` and `removed_passages`.

    A repeat is `min_words` consecutive words that match a passage of the same length in a document with a smaller
    `doc_id`: their shingle sets meet the Jaccard threshold, and the first and last shingle also occur in the source.
    Words are split on ASCII whitespace, with A-Z lowercased. Every exact repeat is found; banding misses a near repeat
    with probability at most `miss_rate`. Overlapping repeats are removed as one passage, reported with its word offset
    in the original text and the id of a source document.

    Null, empty and short texts, and texts that only repeat themselves, are unchanged; a text made up entirely of repeats
    becomes empty. Rows with a null id are excluded from matching. Rows that share an id are not compared with each other.
    Other columns pass through unless they share a name with an output column, and an empty input returns no rows.
    """
    texts = select_id_and_text(docs).filter(F.col("doc_id").isNotNull())
    with interim_results(docs.sparkSession) as materialize:
        matches = _find_signature_matches(texts, method, materialize)
        verified_spans = materialize_and_release(
            _merge_overlapping_repeats(
                _find_verified_repeats(texts, matches, method, materialize), method
            )
        )
        unresolved_texts = _get_unresolved_texts(
            texts, materialize(_locate_anchors(texts, matches, verified_spans, method))
        )
    all_spans = verified_spans.union(
        _merge_overlapping_repeats(
            _find_remaining_repeats(unresolved_texts, method), method
        )
    )
    spans, ids = materialize_with_ids(
        all_spans.groupBy("doc_id").agg(
            F.array_agg(F.struct("variant", "span")).alias("all")
        )
    )
    rows = docs.drop("removed_words", "removed_passages").withColumn(
        "text", F.col("text").cast("string")
    )
    rows = rows.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )

    affected = (
        rows.join(ids, "doc_id", "left_semi")
        .withColumn("variant", F.hash("text"))
        .join(spans, "doc_id")
    )
    variant_spans = F.filter("all", lambda entry: entry["variant"] == F.col("variant"))[
        "span"
    ]
    affected = affected.select("row", "text", variant_spans.alias("spans"))
    unaffected = rows.join(ids, "doc_id", "left_anti").select(
        "row", "text", F.array().cast(REMOVED_PASSAGES).alias("removed_passages")
    )
    result = map_text_chunks(
        affected, partial(_remove_spans, method), unaffected.schema
    ).union(unaffected)
    removed_words = F.aggregate(
        "removed_passages.words",
        F.lit(0).cast("long"),
        lambda total, words: total + words,
    )
    return result.withColumn(
        "row", F.col("row").withField("text", F.col("text"))
    ).select("row.*", removed_words.alias("removed_words"), "removed_passages")


def _merge_overlapping_repeats(repeats: DataFrame, method: Passages) -> DataFrame:
    """Pre-aggregate repeats that start in the same block of `min_words` words into one `span`, since they must overlap."""
    span = F.struct(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.min("source_id").alias("source_id"),
    )
    grouped = repeats.groupBy(
        "doc_id", "variant", F.floor(F.col("first") / method.min_words)
    )
    return grouped.agg(span.alias("span")).select("doc_id", "variant", "span")


def _join_texts(texts: DataFrame, requests: DataFrame) -> DataFrame:
    materialized, ids = materialize_with_ids(requests)
    return texts.join(ids, "doc_id", "left_semi").join(
        materialized.hint("merge"), "doc_id"
    )


def _find_signature_matches(
    texts: DataFrame, method: Passages, materialize: Materializer
) -> DataFrame:
    """Return each document's `runs` whose signatures first occur in a `segment` of `source_id`, offset by `shift` words."""
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    lots = max(MIN_LOTS, text_bytes // LOT_TEXT_BYTES)
    with interim_results(texts.sparkSession) as materialize_pass:
        pass_matches = [
            _find_band_matches(texts, method, bands, lots, materialize_pass)
            for bands in batched(range(method.bands), BANDS_PER_PASS)
        ]
        schema = (
            "doc_id long, source_id long, segment long, shift long, runs array<long>"
        )
        return materialize(
            parcels.map_buckets(
                reduce(lambda rows, other: rows.union(other), pass_matches),
                _group_aligned_runs,
                schema,
            )
        )


def _find_band_matches(
    texts: DataFrame,
    method: Passages,
    bands: tuple[int, ...],
    lots: int,
    materialize: Materializer,
) -> DataFrame:
    """Find runs whose signatures occur in multiple documents.

    Returns (document id, run, source id, source position) records, packed by document into `lots` shuffle buckets.
    """
    runs = texts.mapInArrow(
        partial(_pack_signature_runs, method, bands, lots), parcels.PACKED_SCHEMA
    )
    results = materialize(
        parcels.map_buckets(
            runs,
            partial(_match_runs_in_buckets, lots),
            f"{parcels.PACKED_SCHEMA}, kind string",
        )
    )
    matched, origins, deferred = (
        results.filter(F.col("kind") == kind)
        for kind in ("matched", "origins", "waiting")
    )
    first_occurrences = parcels.explode_records(
        origins, "signature", "source_id", "place"
    ).hint("merge")
    hot_runs = deferred.join(
        first_occurrences, F.col("lot") == F.col("signature")
    ).drop("kind", "signature")
    return matched.drop("kind").union(
        hot_runs.mapInArrow(
            partial(_resolve_hot_signatures, lots), parcels.PACKED_SCHEMA
        )
    )


def _iter_signature_runs(
    method: Passages, bands: tuple[int, ...], rows: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Yield an array of (signature, document id, run) records for each band."""
    words = _tokenize_lowercase(rows)
    shingles = shingle_hashes(words.hashes(), method.shingle_words)
    doc_starts = words.bounds[:-1]
    doc_ends = words.bounds[1:] - method.shingle_words + 1
    for band in bands:
        multipliers = generate_hash_multipliers(
            method.bands * method.band_hashes, method.seed
        ).reshape(method.bands, -1)[band]
        permuted_hashes = (
            (shingles * multiplier >> 32).astype(np.uint32)
            for multiplier in multipliers
        )
        joined = interval_join(
            [
                build_compact_windows(hashes, doc_starts, doc_ends, method.width)
                for hashes in permuted_hashes
            ]
        )
        anchors = joined.centres[0]
        counts = np.diff(np.searchsorted(anchors, words.bounds))
        runs = np.empty(len(anchors), RUN)
        runs["far"], runs["near"] = anchors - joined.first, anchors - joined.last
        runs["band"], runs["anchor"] = band, anchors - doc_starts.repeat(counts)
        # Min-hashes are biased toward small values, so mix their sum before using it to assign a shuffle bucket.
        signatures = mix64(multipliers @ shingles[joined.centres]).view(np.int64)
        yield np.column_stack(
            [signatures, rows["doc_id"].to_numpy().repeat(counts), runs.view("<i8")]
        )


def _pack_signature_runs(
    method: Passages,
    bands: tuple[int, ...],
    lots: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffered, count = [], 0
    for rows in split_batches(batches, "text"):
        for runs in _iter_signature_runs(method, bands, rows):
            buffered.append(runs)
            count += len(runs)
            if count >= RUNS_PER_STEP:
                yield from _pack_by_signature(lots, np.concatenate(buffered))
                buffered, count = [], 0
    if count:
        yield from _pack_by_signature(lots, np.concatenate(buffered))


def _pack_by_signature(lots: int, runs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pack runs into shuffle buckets by signature.

    Only the first few runs and the last run of a hot signature go to its bucket. The rest are deferred and spread over
    arbitrary buckets.
    """
    runs = runs.take(np.argsort(runs[:, 0]), axis=0)
    group_starts, sizes = parcels.find_equal_runs(runs[:, 0])
    group_starts = group_starts[sizes > CROWD_RUNS]
    sizes = sizes[sizes > CROWD_RUNS]
    hot_idx = concat_ranges(group_starts, sizes)
    runs[hot_idx] = runs[hot_idx[np.lexsort(runs[hot_idx].T[::-1])]]
    is_deferred = np.zeros(len(runs), bool)
    is_deferred[concat_ranges(group_starts + CROWD_RUNS - 1, sizes - CROWD_RUNS)] = True
    direct = runs.compress(~is_deferred, axis=0)
    deferred = runs.compress(is_deferred, axis=0)
    yield parcels.pack_records(direct, parcels.hash_to_buckets(direct[:, 0], lots))
    if len(deferred):
        yield parcels.pack_records(
            deferred,
            (runs.sum() % lots + np.arange(len(deferred)) * lots // len(runs)) % lots,
        )


def _match_runs_in_buckets(lots: int, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Match the runs that are in their signature's shuffle bucket to the first occurrence of that signature.

    Also emits the deferred runs, keyed by signature, and the first occurrences of hot signatures.
    """
    runs, bucket = parcels.unpack_records(rows, 3)
    is_deferred = parcels.hash_to_buckets(runs[:, 0], lots) != bucket
    deferred = runs.compress(is_deferred, axis=0)
    runs = runs.compress(~is_deferred, axis=0)
    signature, doc_id, run = runs.take(np.argsort(runs[:, 0]), axis=0).T
    group_starts, sizes = parcels.find_equal_runs(signature)
    duplicate_idx = concat_ranges(group_starts[sizes > 1], sizes[sizes > 1])
    sizes = sizes[sizes > 1]
    signature = signature[duplicate_idx]
    doc_id = doc_id[duplicate_idx]
    run = run[duplicate_idx]
    group_starts = sizes_to_offsets(sizes)[:-1]

    source_id = np.minimum.reduceat(doc_id, group_starts)
    source_pos = np.minimum.reduceat(
        np.where(doc_id == source_id.repeat(sizes), run >> 32, 1 << 32), group_starts
    )
    is_shared = np.maximum.reduceat(doc_id, group_starts) > source_id
    matched_runs = np.column_stack(
        [doc_id, run, source_id.repeat(sizes), source_pos.repeat(sizes)]
    )
    hot_origins = np.column_stack([signature[group_starts], source_id, source_pos])[
        is_shared & (sizes >= CROWD_RUNS)
    ]
    outputs = {
        "matched": _pack_by_document(
            lots, matched_runs.compress(is_shared.repeat(sizes), axis=0)
        ),
        "origins": parcels.pack_records(
            hot_origins, parcels.hash_to_buckets(hot_origins[:, 0], lots)
        ),
        "waiting": parcels.pack_records(deferred, deferred[:, 0]),
    }
    return (
        batch.append_column("kind", pa.repeat(kind, len(batch)))
        for kind, batch in outputs.items()
        if len(batch)
    )


def _resolve_hot_signatures(
    lots: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in split_batches(batches, "records"):
        runs, sizes = unpack_binary_array(rows["records"], np.int64)
        source_columns = (
            rows[name].to_numpy().repeat(sizes // 3) for name in ("source_id", "place")
        )
        yield _pack_by_document(
            lots, np.column_stack([runs[1::3], runs[2::3], *source_columns])
        )


def _pack_by_document(lots: int, matched_runs: np.ndarray) -> pa.RecordBatch:
    """Pack runs into shuffle buckets by document, dropping those that are their signature's first occurrence."""
    doc_id, run, source_id, source_pos = matched_runs.T
    later_idx = np.flatnonzero((doc_id != source_id) | (run >> 32 != source_pos))
    bucket = parcels.hash_to_buckets(mix64(doc_id[later_idx].view(np.uint64)), lots)
    order = np.argsort(bucket)
    return parcels.pack_records(
        matched_runs.take(later_idx[order], axis=0), bucket[order]
    )


def _group_aligned_runs(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Collect the distinct runs for each document, source, segment and shift into one row."""
    doc_id, run, source_id, source_pos = parcels.unpack_records(rows, 4)[0].T
    keys = {
        "doc_id": doc_id,
        "source_id": source_id,
        "segment": source_pos // SEGMENT_WORDS,
        "shift": source_pos - (run >> 32),
    }
    grouped = (
        pa.table(keys | {"run": run})
        .group_by(list(keys), use_threads=False)
        .aggregate([("run", "distinct")])
    )
    yield from grouped.select([*keys, "run_distinct"]).rename_columns(
        [*keys, "runs"]
    ).to_batches()


def _find_verified_repeats(
    texts: DataFrame, matches: DataFrame, method: Passages, materialize: Materializer
) -> DataFrame:
    """Return verified repeats, starting at words `first` to `last`. `variant` distinguishes texts that share an id."""
    page = F.floor(F.shiftright(F.array_min("runs"), 32) / PAGE_WORDS).alias("page")
    match = F.struct("source_id", "segment", "shift", "runs")
    matched_texts = _join_texts(
        texts, matches.groupBy("doc_id", page).agg(F.array_agg(match).alias("matches"))
    )
    excerpts = matched_texts.withColumn("variant", F.hash("text")).mapInArrow(
        partial(_extract_excerpts, method),
        "doc_id long, variant int, source_id long, segment long, shift long, start long, words binary, owed binary",
    )
    required_segments = matches.groupBy(F.col("source_id").alias("doc_id")).agg(
        F.collect_set("segment").alias("segments")
    )
    source_texts = _join_texts(texts, required_segments)
    segments = source_texts.mapInArrow(
        partial(_extract_segments, method),
        "source_id long, segment long, source binary",
    )
    # Each word is encoded as a four-byte hash.
    source_offset = (
        F.col("start")
        + F.col("shift")
        - F.col("segment") * SEGMENT_WORDS
        + method.margin
        - DRIFT_WORDS
    )
    aligned_source = F.substring(
        "source",
        (4 * source_offset + 1).cast("int"),
        F.length("words") + 4 * 2 * DRIFT_WORDS,
    )
    results = materialize(
        excerpts.join(
            materialize(segments.distinct()).hint("merge"), ["source_id", "segment"]
        )
        .withColumn("source", aligned_source)
        .mapInArrow(
            lambda batches: map(
                partial(_verify_excerpts, method),
                split_batches(batches, "source", 4 * WORDS_PER_STEP),
            ),
            "doc_id long, variant int, repeated array<struct<source_id: long, first: long, last: long>>,"
            " failed array<struct<fingerprint: long, first: long, last: long>>",
        )
    )
    repeated = results.select("doc_id", "variant", F.inline("repeated"))
    # Find each fingerprint's minimum id in two stages: per salt, then across the few rows that hold a salt's minimum.
    salt = F.pmod(F.hash("doc_id"), SALTS)
    failed = results.select(F.inline("failed"), "doc_id", "variant")
    salted = failed.withColumn(
        "source_id", F.min("doc_id").over(Window.partitionBy("fingerprint", salt))
    )
    cross_salt_window = Window.partitionBy(
        "fingerprint", F.when(F.col("source_id") < F.col("doc_id"), salt)
    )
    exact_matches = salted.withColumn(
        "source_id", F.min("source_id").over(cross_salt_window)
    )
    repeats = repeated.union(
        exact_matches.select("doc_id", "variant", "source_id", "first", "last")
    )
    return repeats.filter(F.col("source_id") < F.col("doc_id"))


def _get_unresolved_texts(texts: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return the texts with anchors in unresolved LSH buckets, one row per page of anchors."""
    page = F.floor(F.col("anchor") / PAGE_WORDS).alias("page")
    pages = _filter_unresolved_buckets(anchors).groupBy("doc_id", "variant", page)
    page_anchors = pages.agg(
        F.array_agg(F.struct("bucket", "anchor", "far", "near")).alias("places")
    )
    return _join_texts(texts, page_anchors).filter(F.col("variant") == F.hash("text"))


def _find_remaining_repeats(unresolved_texts: DataFrame, method: Passages) -> DataFrame:
    """Find repeats in the runs that `_find_verified_repeats` did not fully cover.

    Each run is compared with every occurrence of its signature in earlier documents, not just the first.
    """
    contexts = unresolved_texts.mapInArrow(
        partial(_extract_anchor_contexts, method),
        "doc_id long, variant int, bucket long, anchor long, far int, near int, words binary",
    )
    # Deduplicate identical contexts. Only unresolved ones need to keep their document and anchor positions.
    is_unresolved = F.col("far").isNotNull()
    owner = F.when(is_unresolved, F.struct("doc_id", "variant")).alias("owner")
    members = materialize_and_release(
        contexts.groupBy("bucket", "words", "far", "near", owner)
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.array_agg(F.when(is_unresolved, F.col("anchor"))).alias("anchors"),
        )
        .select("bucket", "words", "far", "near", "doc_id", "owner.variant", "anchors")
    )
    bucket_sizes = members.groupBy("bucket").agg(
        F.count("*").alias("members"), F.count_if(~is_unresolved).alias("settled_rows")
    )
    tiled = tiles.tile_across_blocks(
        members.join(materialize_lookup(bucket_sizes), "bucket"),
        F.xxhash64("words"),
        BLOCK_ROWS,
        ~is_unresolved,
        F.col("settled_rows"),
    )
    schema = (
        "doc_id long, variant int, anchors array<long>, source_id long, before long"
    )
    repeats = tiles.compare_tiles(
        tiled, ["bucket"], lambda rows, _: _search_tiles(method, rows), schema
    )
    start = F.col("anchor") - F.col("before")
    return (
        materialize_and_release(repeats)
        .withColumn("anchor", F.explode("anchors"))
        .select(
            "doc_id", "variant", "source_id", start.alias("first"), start.alias("last")
        )
    )


def _locate_anchors(
    texts: DataFrame, matches: DataFrame, verified_spans: DataFrame, method: Passages
) -> DataFrame:
    """Return the anchors of all matched runs, with an LSH `bucket` derived from their signature's first occurrence.

    Unresolved passages, which may still have words to remove, start `far` to `near` words before the anchor. Both
    columns are null if there are none.
    """
    span_window = Window.partitionBy("doc_id", "variant").orderBy("span")
    previous_end = (
        F.max("span.last").over(span_window.rowsBetween(Window.unboundedPreceding, -1))
        + method.min_words
    )
    removed_ranges = (
        verified_spans.withColumn("opens", F.col("span.first") > previous_end)
        .withColumn("stretch", F.count_if("opens").over(span_window))
        .groupBy("doc_id", "variant", "stretch")
        .agg(F.min("span.first").alias("first"), F.max("span.last").alias("last"))
        .groupBy("doc_id", "variant")
        .agg(F.array_agg(F.struct("first", "last")).alias("gone"))
    )
    variants = texts.select("doc_id", F.hash("text").alias("variant")).distinct()
    anchor = F.shiftright("run", 32)
    far, near = (
        F.shiftright("run", bits).bitwiseAND(255).cast("int") for bits in (0, 8)
    )
    is_removed = F.exists(
        "gone",
        lambda span: (span["first"] <= anchor - far) & (anchor - near <= span["last"]),
    )
    is_unresolved = (F.col("doc_id") > F.col("source_id")) & ~F.coalesce(
        is_removed, F.lit(False)
    )
    bucket = F.xxhash64("source_id", anchor + F.col("shift"))
    return (
        matches.join(
            variants.join(removed_ranges, ["doc_id", "variant"], "left").hint("merge"),
            "doc_id",
        )
        .withColumn("run", F.explode("runs"))
        .select("doc_id", "variant", bucket, anchor, far, near, is_unresolved)
        .toDF("doc_id", "variant", "bucket", "anchor", "far", "near", "is_open")
        .withColumns(
            {bound: F.when(F.col("is_open"), F.col(bound)) for bound in ("far", "near")}
        )
        .groupBy("doc_id", "variant", "bucket", "anchor")
        .agg(F.max("far").alias("far"), F.min("near").alias("near"))
    )


def _filter_unresolved_buckets(anchors: DataFrame) -> DataFrame:
    """Keep anchors in LSH buckets where an unresolved document has an earlier one, up to the last unresolved document."""
    last_unresolved_id = F.max(F.when(F.col("far").isNotNull(), F.col("doc_id")))
    buckets = anchors.groupBy("bucket").agg(
        F.min("doc_id").alias("earliest"), last_unresolved_id.alias("latest")
    )
    unresolved = buckets.filter(F.col("earliest") < F.col("latest")).drop("earliest")
    return anchors.join(materialize_lookup(unresolved), "bucket").filter(
        F.col("doc_id") <= F.col("latest")
    )


def _tokenize_lowercase(rows: pa.RecordBatch) -> Words:
    return split_words([text.lower() for text in as_bytes(rows["text"])])


def _iter_span_codes(
    words: Words, row_idx: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield the word codes of the given spans in chunks, zero-padding positions outside a text."""
    codes = np.append(words.hashes().astype(np.uint32), np.uint32(0))
    for chunk in slice_by_budget(sizes, WORDS_PER_STEP):
        doc_starts = words.bounds[row_idx[chunk]]
        doc_ends = words.bounds[row_idx[chunk] + 1]
        positions = concat_ranges(doc_starts + starts[chunk], sizes[chunk])
        positions[
            (positions < doc_starts.repeat(sizes[chunk]))
            | (positions >= doc_ends.repeat(sizes[chunk]))
        ] = -1
        yield chunk, pack_binary_array(codes[positions], sizes[chunk])


def _extract_excerpts(
    method: Passages, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract each match's words. `owed` flags the passages to fingerprint if verification fails: those of band 0."""
    for rows in split_batches(batches, "text"):
        matches, row_idx = (
            rows["matches"].flatten(),
            rows["matches"].value_parent_indices().to_numpy(),
        )
        runs = matches.field("runs").flatten().to_numpy().view(RUN)
        run_counts = matches.field("runs").value_lengths().to_numpy()
        first, last = (
            runs["anchor"].astype(np.int64) - runs[bound] for bound in ("far", "near")
        )
        tokens = _tokenize_lowercase(rows)
        run_offsets = sizes_to_offsets(run_counts)[:-1]
        starts = np.maximum(np.minimum.reduceat(first, run_offsets) - method.reach, 0)
        last_starts = np.maximum.reduceat(last, run_offsets)
        trailing_words = (
            np.diff(tokens.bounds)[row_idx] - method.min_words - last_starts
        )
        passage_counts = (
            last_starts + np.clip(trailing_words, 0, method.reach) - starts + 1
        )
        offsets = sizes_to_offsets(passage_counts)
        fallback_mask = np.zeros(passage_counts.sum(), np.uint8)
        fallback_mask[
            concat_ranges(
                first + (offsets[:-1] - starts).repeat(run_counts),
                (last - first + 1) * (runs["band"] == 0),
            )
        ] = 1
        for chunk, words in _iter_span_codes(
            tokens, row_idx, starts, passage_counts + method.min_words - 1
        ):
            packed_mask = pack_binary_array(
                fallback_mask[offsets[chunk.start] : offsets[chunk.stop]],
                passage_counts[chunk],
            )
            yield pa.record_batch(
                {
                    name: rows[name].take(row_idx[chunk])
                    for name in ("doc_id", "variant")
                }
                | {
                    name: matches.field(name)[chunk]
                    for name in ("source_id", "segment", "shift")
                }
                | {"start": starts[chunk], "words": words, "owed": packed_mask}
            )


def _extract_segments(
    method: Passages, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in split_batches(batches, "text"):
        segment_ids = rows["segments"].flatten().to_numpy()
        row_idx = rows["segments"].value_parent_indices().to_numpy()
        sizes = np.full(len(segment_ids), SEGMENT_WORDS + 2 * method.margin)
        for chunk, words in _iter_span_codes(
            _tokenize_lowercase(rows),
            row_idx,
            segment_ids * SEGMENT_WORDS - method.margin,
            sizes,
        ):
            ids = rows["doc_id"].take(row_idx[chunk])
            yield pa.record_batch(
                {"source_id": ids, "segment": segment_ids[chunk], "source": words}
            )


def _extract_anchor_contexts(
    method: Passages, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the words around each anchor."""
    for rows in split_batches(batches, "text"):
        anchors, row_idx = (
            rows["places"].flatten(),
            rows["places"].value_parent_indices().to_numpy(),
        )
        starts = anchors.field("anchor").to_numpy() - method.lead
        sizes = np.full(len(anchors), 2 * method.lead + method.shingle_words)
        for chunk, words in _iter_span_codes(
            _tokenize_lowercase(rows), row_idx, starts, sizes
        ):
            yield pa.record_batch(
                {
                    name: rows[name].take(row_idx[chunk])
                    for name in ("doc_id", "variant")
                }
                | {
                    name: anchors.field(name)[chunk]
                    for name in ("bucket", "anchor", "far", "near")
                }
                | {"words": words}
            )


def _search_tiles(method: Passages, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield unresolved passages that match an earlier document in their tile, with their offset `before` the anchor."""
    bounds = np.append(find_group_starts(rows, ["bucket", "low", "high"]), len(rows))
    sizes = np.diff(bounds)
    for chunk in slice_by_budget(sizes, BLOCK_ROWS):
        batch, tile_ids = rows[bounds[chunk.start] : bounds[chunk.stop]], bounds[
            chunk
        ].repeat(sizes[chunk])
        batch = batch.take(np.lexsort((batch["doc_id"].to_numpy(), tile_ids)))
        ids = batch["doc_id"].to_numpy()
        codes = unpack_binary_array(batch["words"], np.uint32)[0]
        shingles = shingle_hashes(
            np.pad(codes, (0, method.shingle_words - 1)), method.shingle_words
        )
        index = _ShingleIndex(
            method,
            shingles.reshape(len(batch), -1)[:, : 2 * method.lead + 1],
            tile_ids,
            ids,
        )
        far = batch["far"].fill_null(-1).to_numpy()
        near = batch["near"].fill_null(0).to_numpy()
        row, words_before = np.arange(len(batch)).repeat(far - near + 1), concat_ranges(
            near, far - near + 1
        )
        source_ids = index.sources(row, method.lead - words_before)
        is_repeat = source_ids < ids[row]
        yield pa.record_batch(
            {
                name: batch[name].take(row[is_repeat])
                for name in ("doc_id", "variant", "anchors")
            }
            | {"source_id": source_ids[is_repeat], "before": words_before[is_repeat]}
        )


class _ShingleIndex:
    """Inverted index from each context's shingles to the earlier documents in the same tile that contain them.

    Contexts must be sorted by tile and id. For each row and column of `shingles`, the posting list is the `counts`
    entries of `holders` starting at offset `heads`.
    """

    def __init__(
        self,
        method: Passages,
        shingles: np.ndarray,
        tile_ids: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        self.method = method
        self.shingles = np.ascontiguousarray(shingles)
        self.ids = ids
        # Pack each key's position into its low bits so a plain sort can replace a much slower stable sort.
        position_bits = shingles.size.bit_length()
        positions = np.arange(shingles.size)
        keys = (
            (shingles + tile_ids.view(np.uint64)[:, None] * GOLDEN_GAMMA)
            .ravel()
            .view(np.int64)
        )
        keys = np.sort(keys << position_bits | positions)
        order = keys & (1 << position_bits) - 1
        self.holders = order // shingles.shape[1]
        new_shingle, new_doc, new_row = (
            np.append(True, values[1:] != values[:-1])
            for values in (keys >> position_bits, ids[self.holders], self.holders)
        )
        posting_starts = np.maximum.accumulate(positions * new_shingle)
        self.heads, self.counts = np.empty((2, *shingles.shape), np.int64)
        self.heads.ravel()[order] = posting_starts
        self.counts.ravel()[order] = (
            np.maximum.accumulate(positions * (new_shingle | new_doc)) - posting_starts
        )
        # `least_sizes` is a lower bound on the number of distinct shingles in any passage of a row's tile.
        duplicate_counts = np.bincount(
            self.holders[~(new_shingle | new_row)], minlength=len(ids)
        )
        _, tile_starts, tile_idx = np.unique(
            tile_ids, return_index=True, return_inverse=True
        )
        self.least_sizes = (
            method.width - np.maximum.reduceat(duplicate_counts, tile_starts)[tile_idx]
        )

    def sources(self, row: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Return the id of an earlier document matching the passage at each row and start, or its own id if none does."""
        source_ids = self.ids[row]
        eligible_idx = np.flatnonzero(
            (self.counts[row, start] > 0)
            & (self.counts[row, start + self.method.width - 1] > 0)
        )
        for offset in range(0, len(eligible_idx), PASSAGES_PER_STEP):
            chunk = eligible_idx[offset : offset + PASSAGES_PER_STEP]
            source_ids[chunk] = self._search(row[chunk], start[chunk])
        return source_ids

    def _search(self, row: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Scan each passage's probed posting lists in doubling batches, earliest first, until matched or exhausted."""
        windows = sliding_window_view(
            self.shingles, self.method.width + 2 * DRIFT_WORDS, axis=1
        )
        flat_shingles = self.shingles.ravel()
        (passage, posting_starts, counts), source_ids, scan_size = (
            self._probes(row, start),
            self.ids[row],
            1,
        )
        while (
            is_pending := (counts > 0) & (source_ids[passage] == self.ids[row[passage]])
        ).any():
            passage = passage[is_pending]
            posting_starts = posting_starts[is_pending]
            counts = counts[is_pending]
            sizes = np.minimum(counts, scan_size)
            for chunk in slice_by_budget(sizes, PASSAGES_PER_STEP):
                query_idx, candidate_row = (
                    passage[chunk].repeat(sizes[chunk]),
                    self.holders[concat_ranges(posting_starts[chunk], sizes[chunk])],
                )
                # Deduplicate and prefilter: probes often return the same candidate, and most candidates lack an endpoint.
                query_idx, candidate_row = np.divmod(
                    distinct(query_idx * len(self.ids) + candidate_row), len(self.ids)
                )
                query, candidate = (
                    side * self.shingles.shape[1] + start[query_idx]
                    for side in (row[query_idx], candidate_row)
                )
                eligible_idx = _endpoints_match(
                    self.method,
                    flat_shingles,
                    query,
                    flat_shingles,
                    candidate - DRIFT_WORDS,
                )
                if not len(eligible_idx):
                    continue
                query_idx, candidate_row = (
                    query_idx[eligible_idx],
                    candidate_row[eligible_idx],
                )
                query, candidate = (
                    windows[side, start[query_idx] - DRIFT_WORDS].ravel()
                    for side in (row[query_idx], candidate_row)
                )
                is_repeat = _is_near_duplicate(
                    self.method,
                    query,
                    candidate,
                    np.arange(DRIFT_WORDS, len(query), windows.shape[2]),
                )
                np.minimum.at(
                    source_ids, query_idx[is_repeat], self.ids[candidate_row[is_repeat]]
                )
            posting_starts = posting_starts + sizes
            counts = counts - sizes
            scan_size = 2 * scan_size
        return source_ids

    def _probes(
        self, row: np.ndarray, start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Select probe shingles for each passage such that any matching text must contain at least one.

        Uses the first or last shingle, or a prefix filter (the rarest shingles, one more than the threshold allows to be
        missing), whichever has the fewest postings. Returns each probe's passage index, posting offset and posting count.
        """
        similarity = self.method.similarity
        columns = start[:, None] + np.arange(self.method.width)
        entries = (
            self.counts[row[:, None], columns] << 32 | self.heads[row[:, None], columns]
        )
        rarer_endpoint = np.minimum(entries[:, :1], entries[:, -1:])
        entries.sort()
        is_distinct = np.diff(entries, prepend=-1) != 0
        set_size = is_distinct.sum(axis=1)
        min_overlap = similarity * np.maximum(
            set_size, (set_size + self.least_sizes[row]) / (1 + similarity)
        )
        # The epsilon prevents floating-point error from raising the required overlap by one shingle.
        in_prefix = is_distinct & (
            is_distinct.cumsum(axis=1)
            <= (set_size - np.ceil(min_overlap - 1e-9) + 1)[:, None]
        )
        use_endpoint = rarer_endpoint >> 32 <= ((entries >> 32) * in_prefix).sum(
            axis=1, keepdims=True
        )
        passage, column = np.nonzero(
            np.hstack([use_endpoint, in_prefix & ~use_endpoint])
        )
        probes = np.hstack([rarer_endpoint, entries])[passage, column]
        return passage, probes & 0xFFFFFFFF, probes >> 32


def _verify_excerpts(method: Passages, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Verify a batch of excerpts, concatenated and aligned with their sources, which are longer on both sides."""
    (codes, counts), (source, sizes) = unpack_binary_array(
        rows["words"], np.uint32
    ), unpack_binary_array(rows["source"], np.uint32)
    fallback_mask, passage_counts = unpack_binary_array(rows["owed"], bool)
    offsets = sizes_to_offsets(sizes) + DRIFT_WORDS
    words = np.zeros_like(source)
    is_mismatch = np.ones(len(source), bool)
    positions = concat_ranges(offsets[:-1], counts)
    words[positions], is_mismatch[positions] = codes, codes != source[positions]

    shingles = shingle_hashes(words, method.shingle_words)
    starts = concat_ranges(offsets[:-1], passage_counts)
    is_repeat = np.zeros(len(source), bool)
    is_repeat[starts] = _is_near_duplicate(
        method, shingles, shingle_hashes(source, method.shingle_words), starts
    )
    (first, last), failed = (
        _extend_repeats(method, is_repeat, is_mismatch),
        starts[fallback_mask & ~is_repeat[starts]],
    )
    fingerprints = sliding_window_view(shingles, method.width)[
        failed
    ] @ generate_hash_multipliers(method.width, method.seed)

    ids = rows["doc_id"].to_numpy().repeat(sizes)
    source_ids = rows["source_id"].to_numpy().repeat(sizes)
    exact_repeats, is_unresolved = _find_exact_repeats(
        failed, fingerprints, ids[failed]
    )
    repeats = np.hstack([[source_ids[first], first, last], exact_repeats])
    source_id, first, last = repeats[:, np.argsort(repeats[1])]

    text_shifts = rows["start"].to_numpy() - offsets[:-1]
    repeat_counts = np.diff(np.searchsorted(first, offsets))
    runs = struct_array(
        source_id=source_id,
        first=first + text_shifts.repeat(repeat_counts),
        last=last + text_shifts.repeat(repeat_counts),
    )
    row = np.searchsorted(offsets, failed[is_unresolved], "right") - 1
    failed_spans, failed_counts = _merge_overlapping_exact_repeats(
        method,
        rows,
        row,
        failed[is_unresolved] + text_shifts[row],
        fingerprints[is_unresolved],
    )
    return (
        rows.select(["doc_id", "variant"])
        .append_column("repeated", list_array(runs, repeat_counts))
        .append_column("failed", list_array(failed_spans, failed_counts))
        .filter(repeat_counts + failed_counts > 0)
    )


def _find_exact_repeats(
    starts: np.ndarray, fingerprints: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find runs of passages whose fingerprints also occur in a document with a smaller id.

    Returns each run's source id, first start and last start, and a mask of the passages that remain unresolved.
    """
    group_idx = np.unique(fingerprints, return_inverse=True)[1]
    min_ids = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, group_idx, ids)
    is_unresolved = ids == min_ids[group_idx]
    repeat_starts = starts[~is_unresolved]
    source_ids = min_ids[group_idx][~is_unresolved]
    is_run_start = np.diff(repeat_starts, prepend=-2) > 1
    return (
        np.array(
            [
                source_ids[is_run_start],
                repeat_starts[is_run_start],
                repeat_starts[np.roll(is_run_start, -1)],
            ]
        ),
        is_unresolved,
    )


def _merge_overlapping_exact_repeats(
    method: Passages,
    rows: pa.RecordBatch,
    row: np.ndarray,
    starts: np.ndarray,
    fingerprints: np.ndarray,
) -> tuple[pa.Array, np.ndarray]:
    """Merge overlapping identical passages, as in periodic text. Return the spans and the span count per row."""
    keys = np.array(
        [
            rows["variant"].to_numpy()[row],
            rows["doc_id"].to_numpy()[row],
            fingerprints.view(np.int64),
        ]
    )
    order = np.lexsort((starts, *keys))
    is_span_start = np.ones(len(order), bool)
    is_span_start[1:] = np.diff(keys[:, order]).any(axis=0) | (
        np.diff(starts[order]) > method.min_words
    )
    endpoints = np.array([order[is_span_start], order[np.roll(is_span_start, -1)]])
    first, last = endpoints[:, np.argsort(endpoints[0])]
    spans = struct_array(
        fingerprint=keys[2, first], first=starts[first], last=starts[last]
    )
    return spans, np.bincount(row[first], minlength=len(rows))


def _is_near_duplicate(
    method: Passages, shingles: np.ndarray, source: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return whether the passage at each start is an exact or near duplicate of the aligned passage in `source`."""
    mismatch_cumsum = sizes_to_offsets(shingles != source)
    is_repeat = mismatch_cumsum[starts + method.width] == mismatch_cumsum[starts]
    inexact_idx = np.flatnonzero(~is_repeat)
    inexact_idx = inexact_idx[
        _endpoints_match(
            method,
            shingles,
            starts[inexact_idx],
            np.pad(source, DRIFT_WORDS),
            starts[inexact_idx],
        )
    ]
    # Tag each shingle's lowest bit with its side, so one sort gives the combined size of both sets and their union size.
    tagged = (shingles << 1, source << 1 | 1)
    combined = np.hstack(
        [
            sliding_window_view(side, method.width)[starts[inexact_idx]]
            for side in tagged
        ]
    )
    combined.sort()
    adjacent_xor = combined[:, 1:] ^ combined[:, :-1]
    total_sizes, union_sizes = (
        1 + (adjacent_xor > threshold).sum(axis=1, dtype=np.uint16)
        for threshold in (0, 1)
    )
    is_repeat[inexact_idx] = (
        total_sizes - union_sizes
    ) / union_sizes >= method.similarity
    return is_repeat


def _endpoints_match(
    method: Passages,
    shingles: np.ndarray,
    starts: np.ndarray,
    source: np.ndarray,
    search_starts: np.ndarray,
) -> np.ndarray:
    """Return the indices of passages whose first and last shingles occur in `source` within the allowed drift.

    `search_starts` gives the earliest position in `source` at which each passage may start.
    """
    match_idx = np.arange(len(starts))
    drift = np.arange(2 * DRIFT_WORDS + 1)[:, None]
    for endpoint in (0, method.width - 1):
        match_idx = match_idx[
            (
                source[search_starts[match_idx] + endpoint + drift]
                == shingles[starts[match_idx] + endpoint]
            ).any(axis=0)
        ]
    return match_idx


def _extend_repeats(
    method: Passages, is_repeat: np.ndarray, is_mismatch: np.ndarray
) -> np.ndarray:
    """Return the first and last start of each run of repeats, extended in both directions while the words match."""
    run_starts, run_stops = (
        np.flatnonzero(np.diff(is_repeat, prepend=False, append=False)).reshape(-1, 2).T
    )
    mismatches = np.concatenate([[-1], np.flatnonzero(is_mismatch), [len(is_mismatch)]])
    left_idx, right_idx = np.searchsorted(
        mismatches, [run_starts, run_stops - 1 + method.min_words]
    )
    return np.array(
        [mismatches[left_idx - 1] + 1, mismatches[right_idx] - method.min_words]
    )


def _remove_spans(method: Passages, rows: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(as_bytes(rows["text"]))
    spans = rows["spans"]
    first_starts, last_starts, source_ids = (
        spans.values.field(name).to_numpy() for name in ("first", "last", "source_id")
    )
    texts, removed = [], []
    for row, (low, high) in enumerate(pairwise(spans.offsets.to_pylist())):
        word_offset = words.bounds[row]
        word_count = words.bounds[row + 1] - words.bounds[row]
        order = low + np.lexsort((source_ids[low:high], first_starts[low:high]))
        order = order[first_starts[order] + method.min_words <= word_count]
        running_end = np.maximum.accumulate(
            np.minimum(last_starts[order] + method.min_words, word_count)
        )
        is_span_start = first_starts[order] > np.concatenate([[-1], running_end])[:-1]
        first = first_starts[order][is_span_start]
        end = running_end[np.roll(is_span_start, -1)]
        removed.append(np.array([first, end - first, source_ids[order][is_span_start]]))
        # Remove each passage together with its trailing whitespace.
        byte_offsets = np.append(
            words.starts[word_offset : word_offset + word_count],
            words.origins[row + 1] - 1,
        )
        retained_ranges = zip(
            [words.origins[row], *byte_offsets[end]],
            [*byte_offsets[first], byte_offsets[-1]],
        )
        text = b"".join(words.joined[begin:stop] for begin, stop in retained_ranges)
        texts.append(text.rstrip() if word_count in end else text)
    first_word, length, source_id = np.concatenate(removed, axis=1)
    passages = struct_array(first_word=first_word, words=length, source_id=source_id)
    is_null = rows["text"].is_null().to_numpy(zero_copy_only=False)
    return pa.record_batch(
        {
            "row": rows["row"],
            "text": pa.array(texts, pa.binary(), mask=is_null).view(pa.string()),
            "removed_passages": list_array(
                passages, [row_spans.shape[1] for row_spans in removed]
            ),
        }
    )

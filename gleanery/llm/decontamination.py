"""Find and remove the passages of a corpus that come from benchmark items.

Each task streams the words of its texts through a suffix automaton of the items and tracks the longest match. A match
counts as a hit once it reaches a length threshold or covers enough of an item. The corpus is not shuffled as long as
the benchmark fits in one automaton. A larger benchmark is sharded. One pass over the corpus then finds candidate spans
by their window hashes, and routes each span to the shards that contain one of its windows.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    flatten,
    floor,
    inline,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from gleanery.execution import join_large, stage
from gleanery.functions.batched import map_rows
from gleanery.functions.columns import union_all
from gleanery.llm.batches import (
    arrow_schema,
    left_join_results,
    doc_key,
    map_text_partitions,
    map_text_slices,
    temp_column_name,
    sanitize_text,
    with_struct_fields,
)
from gleanery.llm.key_filter import key_filter, might_contain
from gleanery.llm.ragged import parent_indices, run_offsets, to_lists
from gleanery.llm.spans import (
    RANGES_TYPE,
    merge_ranges,
    merge_ranges_column,
    replace_ranges,
)
from gleanery.llm.suffix_automaton import ROOT, SuffixAutomaton
from gleanery.llm.words import (
    coverage_mask,
    mix,
    split_words,
    window_hashes,
    word_boundaries,
)
from gleanery.operators.common.ordering import ArbitraryOrder, with_running_sum

# All ASCII characters except digits and lowercase letters.
SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
# An automaton uses about 150 times as much memory as its items.
SHARD_BYTES = 1 << 20
SPAN_BYTES_PER_TASK = 16 << 20

MATCH_FIELDS = f"n_words long, hit_ranges {RANGES_TYPE}, item_ids array<string>"
# The text with its hits removed (null if it has none), and whether the removal creates a new hit.
REMOVAL_FIELDS = "cut_text string, is_hit_again boolean"


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds for a hit: at least ``length`` words, or the fraction ``coverage`` of an item's words."""

    length: int = 10
    coverage: float = 1.0

    def window(self, n_item_words: int) -> int:
        """Return the minimum match length, in words, that counts as a hit for an item."""
        return max(
            1, min(self.length, math.ceil(round(self.coverage * n_item_words, 9)))
        )


class _Matcher:
    """A suffix automaton over benchmark items that marks each state representing an item window."""

    def __init__(self, items: pa.Table, limits: MatchThresholds) -> None:
        words = split_words(pc.ascii_lower(items["text"].combine_chunks()), SEPARATORS)
        encoded = words.values.dictionary_encode()
        tokens = encoded.indices.to_pylist()
        sequences = [
            tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])
        ]
        self._vocabulary = encoded.dictionary
        self._automaton = SuffixAutomaton(sequences)
        self._shortest = min(
            (limits.window(len(sequence)) for sequence in sequences if sequence),
            default=1,
        )

        link = self._automaton.link
        length = self._automaton.length
        self._marks = defaultdict(lambda: defaultdict(set))
        for item_id, sequence in zip(items["item_id"].to_pylist(), sequences):
            window = limits.window(len(sequence))
            for state in self._automaton.window_states(sequence, window):
                self._marks[state][window].add(item_id)
        self._nearest_mark = [ROOT] * len(link)
        for state in sorted(range(1, len(link)), key=length.__getitem__):
            self._nearest_mark[state] = (
                state if state in self._marks else self._nearest_mark[link[state]]
            )

    def _windows(self, tokens: Sequence[int]) -> Iterator[tuple[int, int, int]]:
        """Yield the end offset, length and state of each item window found in the tokens."""
        nearest_mark = self._nearest_mark
        link = self._automaton.link
        for end, (state, match_length) in enumerate(self._automaton.stream(tokens), 1):
            while state := nearest_mark[state]:
                for window in self._marks[state]:
                    if window <= match_length:
                        yield end, window, state
                state = link[state]

    def match(self, texts: pa.Array) -> tuple:
        words = split_words(pc.ascii_lower(texts), SEPARATORS)
        tokens = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        text_indices = parent_indices(words.offsets)
        # An out-of-vocabulary word resets the automaton, so only stream runs of known words long enough to match.
        boundaries = run_offsets(tokens >= 0, text_indices)
        is_candidate = (np.diff(boundaries) >= self._shortest) & (
            tokens[boundaries[:-1]] >= 0
        )
        hits = [[] for _ in range(len(texts))]
        marks = [set() for _ in range(len(texts))]
        for start, stop in zip(
            boundaries[:-1][is_candidate].tolist(),
            boundaries[1:][is_candidate].tolist(),
        ):
            text_index = int(text_indices[start])
            offset = start - int(words.offsets[text_index])
            for end, window, state in self._windows(tokens[start:stop].tolist()):
                hits[text_index].append((offset + end - window, offset + end))
                marks[text_index].add((state, window))
        item_ids = (
            {
                item_id
                for state, window in text_marks
                for item_id in self._marks[state][window]
            }
            - {None}
            for text_marks in marks
        )
        return (
            np.diff(words.offsets),
            list(map(merge_ranges, hits)),
            list(map(sorted, item_ids)),
        )

    def match_and_cut(self, texts: pa.Array) -> tuple:
        n_words, hits, item_ids = self.match(texts)
        cleaned = pa.array(
            [
                _remove_word_ranges(texts[i].as_py(), ranges) if ranges else None
                for i, ranges in enumerate(hits)
            ],
            pa.string(),
        )
        return (
            n_words,
            hits,
            item_ids,
            cleaned,
            list(map(bool, self.match(cleaned.fill_null(""))[1])),
        )


def _remove_word_ranges(text: str, ranges: Iterable[tuple[int, int]]) -> str:
    starts, ends = word_boundaries(pc.ascii_lower(text).as_py(), SEPARATORS)
    return replace_ranges(
        text, ((starts[start], ends[end - 1], "") for start, end in ranges)
    )


def _match_items(items: DataFrame, limits: MatchThresholds, cut: bool) -> Column:
    """Return a struct of ``MATCH_FIELDS``, plus ``REMOVAL_FIELDS`` if ``cut``. The items must fit in one automaton."""
    table = items.select("item_id", "text").toArrow()

    def match_partition(slices: Iterator[pa.Array]) -> Iterator[tuple]:
        matcher = _Matcher(table, limits)
        return map(matcher.match_and_cut if cut else matcher.match, slices)

    return map_text_partitions(
        match_partition,
        f"{MATCH_FIELDS}, {REMOVAL_FIELDS}" if cut else MATCH_FIELDS,
        sanitize_text(),
    )


def _hash_item_windows(limits: MatchThresholds, texts: pa.Array) -> tuple:
    """Return each item's window width and window hashes."""
    words = split_words(pc.ascii_lower(texts), SEPARATORS)
    items = np.split(words.hashes(), words.offsets[1:-1])
    widths = [limits.window(len(item)) for item in items]
    keys = (
        mix(window_hashes(item, width))[: len(item) - width + 1]
        for item, width in zip(items, widths)
    )
    return widths, [item_keys.view(np.int64) for item_keys in keys]


def _find_candidate_spans(
    windows: Broadcast, widths: Sequence[int], texts: pa.Array
) -> tuple:
    """Return each text's word count and the spans covered by windows that pass the key filter."""
    words = split_words(pc.ascii_lower(texts), SEPARATORS)
    hashes, candidates = words.hashes(), []
    for width in widths:
        window_starts, _ = words.windows(width)
        keys = mix(window_hashes(hashes, width)[window_starts]).view(np.int64)
        candidates.append(
            np.stack([window_starts, window_starts + width, keys])[
                :, might_contain(windows, keys)
            ]
        )
    candidates = np.concatenate(candidates, axis=1)
    window_starts, window_ends, keys = candidates[:, np.argsort(candidates[0])]
    is_covered = coverage_mask(window_starts, window_ends, len(hashes))
    text_indices = parent_indices(words.offsets)
    boundaries = run_offsets(is_covered, text_indices)
    span_starts = boundaries[:-1][is_covered[boundaries[:-1]]]
    span_lengths = np.diff(boundaries)[is_covered[boundaries[:-1]]]
    span_keys = to_lists(
        keys, np.append(np.searchsorted(window_starts, span_starts), len(window_starts))
    )
    fields = [
        span_starts - words.offsets[text_indices[span_starts]],
        words.joined(span_starts, span_lengths, " "),
        span_keys,
    ]
    spans = pa.StructArray.from_arrays(fields, ["first", "stretch", "keys"])
    return np.diff(words.offsets), to_lists(
        spans, np.searchsorted(span_starts, words.offsets)
    )


class _BenchmarkShards:
    """Staged benchmark items with their ``shard``, and a routing table from window hash to shards."""

    def __init__(self, items: DataFrame, limits: MatchThresholds) -> None:
        fields = "width int, keys array<long>"
        windows = with_struct_fields(
            items,
            map_text_slices(partial(_hash_item_windows, limits), fields, col("text")),
        )
        self._items = items.select("shard", "item_id", "text")
        self._limits = limits
        self._routes = stage(
            windows.select("shard", "width", explode("keys").alias("key")).distinct()
        )
        widths = [
            width for (width,) in self._routes.select("width").distinct().collect()
        ]
        self._find_stretches = partial(
            _find_candidate_spans, key_filter(self._routes), widths or [1]
        )

    def _hits(self, spans: DataFrame) -> DataFrame:
        """Match each distinct span against its shards. Hot shards are salted, so several tasks build their automaton."""
        limits = self._limits
        fields = f"stretch string, hit_ranges {RANGES_TYPE}, item_ids array<string>"
        distinct_spans = stage(spans.select("stretch", "keys").distinct())
        schema = arrow_schema(fields)
        digest = sha2("stretch", 256).alias("digest")
        keys = distinct_spans.select(digest, "keys").select(
            "digest", explode("keys").alias("key")
        )
        routes = keys.join(self._routes, "key").select("digest", "shard").distinct()
        routed_spans = stage(
            distinct_spans.select(digest, "stretch").join(routes, "digest")
        )
        n_salts = ceil(F.sum(octet_length("stretch")) / SPAN_BYTES_PER_TASK).alias(
            "shares"
        )
        salt_counts = stage(routed_spans.groupBy("shard").agg(n_salts))
        salted_spans = routed_spans.join(salt_counts, "shard").select(
            "shard", pmod(xxhash64("digest"), "shares"), "stretch"
        )
        replicated_items = self._items.join(salt_counts, "shard").withColumn(
            "shares", expr("explode(sequence(0L, shares - 1))")
        )

        def match_shard(shard_spans: pa.Table, items: pa.Table) -> pa.Table:
            _, *match_columns = _Matcher(items, limits).match(
                shard_spans["stretch"].combine_chunks()
            )
            return pa.table([shard_spans["stretch"], *match_columns], schema=schema)

        salted_spans = salted_spans.toDF("shard", "share", "stretch")
        replicated_items = replicated_items.toDF("shard", "item_id", "text", "share")
        return (
            salted_spans.groupBy("shard", "share")
            .cogroup(replicated_items.groupBy("shard", "share"))
            .applyInArrow(match_shard, fields)
        )

    def match(self, texts: DataFrame) -> DataFrame:
        """Return the ``MATCH_FIELDS`` for each ``key``, scanning the texts once."""
        fields = "n_words long, stretches array<struct<first: long, stretch: string, keys: array<long>>>"
        scanned = stage(
            with_struct_fields(
                texts, map_text_slices(self._find_stretches, fields, col("text"))
            ).drop("text")
        )
        spans = scanned.select("key", inline("stretches"))
        absolute_ranges_sql = "transform(hit_ranges, hit -> struct(int(first + hit.start) AS start, int(first + hit.end) AS end))"
        hits = spans.join(stage(self._hits(spans)), "stretch").withColumn(
            "hit_ranges", expr(absolute_ranges_sql)
        )
        combined = union_all(
            scanned.select("key", "n_words"),
            hits.select("key", "hit_ranges", "item_ids"),
        )
        combined = combined.groupBy("key").agg(
            F.max("n_words").alias("n_words"),
            flatten(collect_set("hit_ranges")).alias("hit_ranges"),
            sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
        return stage(
            combined.withColumn("hit_ranges", merge_ranges_column("hit_ranges"))
        )


def _with_matches(
    docs: DataFrame,
    column_name: str,
    benchmark: DataFrame,
    limits: MatchThresholds,
    shard_bytes: int,
) -> DataFrame:
    """Add a struct column ``column_name`` holding the ``MATCH_FIELDS`` and ``REMOVAL_FIELDS``."""
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    item_bytes = octet_length(concat_ws(" ", "item_id", "text")) + 1
    if items.agg(zeroifnull(F.sum(item_bytes))).first()[0] <= shard_bytes:
        return docs.withColumn(column_name, _match_items(items, limits, cut=True))

    items = with_running_sum(
        items, "reach", item_bytes, ArbitraryOrder(items, "item_id", "text")
    )
    items = stage(items.withColumn("shard", floor(col("reach") / shard_bytes)))
    shards = _BenchmarkShards(items, limits)
    texts = docs.select(doc_key().alias("key"), sanitize_text().alias("text"))
    matches = shards.match(texts)
    clean_text = map_rows(
        lambda text, hits: _remove_word_ranges(text, map(dict.values, hits)),
        "string",
        "text",
        "hit_ranges",
    )
    changed = join_large(
        texts, matches.filter(size("hit_ranges") > 0), "key"
    ).dropDuplicates(["key"])
    changed = stage(changed.select("key", clean_text.alias("text")))
    rechecked = shards.match(changed).select(
        "key", (size("hit_ranges") > 0).alias("is_hit_again")
    )
    matches = matches.join(
        changed.withColumnRenamed("text", "cut_text").join(rechecked, "key"),
        "key",
        "left",
    )
    matches = matches.fillna({"is_hit_again": False})
    return left_join_results(
        docs,
        matches.select("key", struct(*matches.drop("key").columns).alias(column_name)),
    )


def _count_hits(ranges: Column) -> Column:
    return aggregate(
        ranges, lit(0).cast("long"), lambda acc, hit: acc + hit["end"] - hit["start"]
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: MatchThresholds = MatchThresholds(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_ranges`` (word offsets), ``n_hit``, ``item_ids`` (sorted strings) and ``clean_text``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of digits, letters (A-Z are lowercased) and
    non-ASCII characters. ``clean_text`` is the text with the hit ranges removed. A null text has no words and stays
    null, and each row is matched independently and in full. An item without words matches nothing. Null item ids are
    omitted and duplicate ids are listed once. Existing columns with the same names are overwritten, and empty input
    returns no rows.
    """
    column_name = temp_column_name()
    matches = col(column_name)
    columns = {field: matches[field] for field in ("n_words", "hit_ranges", "item_ids")}
    columns |= {
        "n_hit": _count_hits(matches["hit_ranges"]),
        "clean_text": coalesce(matches["cut_text"], "text"),
    }
    return (
        _with_matches(docs, column_name, benchmark, limits, shard_bytes)
        .withColumns(columns)
        .drop(column_name)
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: MatchThresholds = MatchThresholds(),
    max_hit_share: float = 0.5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every passage that :func:`find_contamination` would report, preserving all columns.

    A document is dropped if hits cover more than ``max_hit_share`` of its words, or if the words around a removed
    passage form a new hit. Documents without hits, including those with null text, are returned unchanged.
    """
    column_name = temp_column_name()
    matches = col(column_name)
    should_drop = matches["is_hit_again"] | (
        _count_hits(matches["hit_ranges"]) > max_hit_share * matches["n_words"]
    )
    retained_docs = _with_matches(
        docs, column_name, benchmark, limits, shard_bytes
    ).filter(~should_drop)
    return retained_docs.withColumn("text", coalesce(matches["cut_text"], "text")).drop(
        column_name
    )

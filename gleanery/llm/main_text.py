"""Extract the main text of web pages by their line-block distribution.

After markup is stripped, a page is a sequence of lines. Summing line lengths over a sliding window gives a text density
that is near zero for menus and layout and high for prose. The main text consists of dense runs, each ending where the
density drops to zero. Density is computed over the whole page, and tags only determine which runs belong together.
Pages are processed row by row, without a shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    array_repeat,
    col,
    concat,
    flatten,
    get,
    least,
    length,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from gleanery.functions.arrays import bind, indexes
from gleanery.functions.batched import map_rows
from gleanery.llm.batches import temp_column_name, sanitize_text
from gleanery.llm.markup import strip_markup

LINES = "array<struct<text: string, own_chars: int, unit: int, holder: int, is_headline: boolean>>"


@dataclass(frozen=True)
class LineBlockSettings:
    """Thresholds and weights for line-block extraction.

    A block is ``window`` consecutive lines, excluding link text, and a run is a sequence of non-empty blocks. A run is
    dense if one of its blocks reaches ``surge_chars`` characters, or the peak block length if that is lower.

    Content units (text in an ``article``, text in ``main`` and other text) are scored by length, multiplied by
    ``headline_weight`` if they contain the page's headline and by ``mark_weight`` for the first semantically tagged
    unit. Dense runs are kept from the top-scoring unit and from any unit at least ``dominance`` times as long, so
    misleading tags cannot exclude the page's main run. Sparser runs under the same headline as a dense run are kept too.
    """

    window: int = 2
    surge_chars: int = 200
    headline_weight: float = 8.0
    mark_weight: float = 2.5
    dominance: float = 4.0


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda total, value: total + value)


def _build_line_blocks(lines: Column, window: int) -> Column:
    """Return block lengths. Block n ends at line n, so a run spans its own lines plus ``window - 1`` trailing blocks."""
    padded = concat(array_repeat(lit(0), window - 1), lines["own_chars"])
    return bind(
        padded,
        lambda lengths: transform(
            lengths, lambda _, i: _array_sum(F.slice(lengths, i + 1, window))
        ),
    )


def _find_text_runs(lines: Column, blocks: Column, window: int) -> Column:
    """Return a struct for each run of non-empty blocks.

    It holds the ``first`` line index, line ``count``, ``peak`` block length, total non-link characters (``mass``) and
    the run's position in the page structure.
    """

    def find_boundaries(step: int) -> Column:
        return F.filter(
            indexes(blocks),
            lambda i: (blocks[i] > 0) & (zeroifnull(get(blocks, i + step)) == 0),
        )

    def build_run(first: Column, last: Column) -> Column:
        count = last - first + 2 - window
        run_lines = F.slice(lines, first + 1, count)
        return struct(
            first.alias("first"),
            count.alias("count"),
            array_max(F.slice(blocks, first + 1, last - first + 1)).alias("peak"),
            _array_sum(run_lines["own_chars"]).alias("mass"),
            lines[first]["unit"].alias("unit"),
            array_max(run_lines["holder"]).alias("holder"),
            array_max(run_lines["is_headline"]).alias("has_headline"),
        )

    return zip_with(find_boundaries(-1), find_boundaries(1), build_run)


def _select_main_runs(runs: Column, settings: LineBlockSettings) -> Column:
    """Keep the runs of the top-scoring content unit and of any unit at least ``dominance`` times as long."""
    first_tagged_unit = get(array_remove(runs["unit"], 0), 0)

    def score_unit(unit: Column, position: Column) -> Column:
        unit_runs = F.filter(runs, lambda run: run["unit"] == unit)
        headline_boost = when(
            array_max(unit_runs["has_headline"]), settings.headline_weight
        ).otherwise(1.0)
        tag_boost = when(unit == first_tagged_unit, settings.mark_weight).otherwise(1.0)
        n_chars = _array_sum(unit_runs["mass"])
        return struct(
            n_chars * headline_boost * tag_boost,
            -position,
            n_chars.alias("mass"),
            unit.alias("unit"),
        )

    def select_units(units: Column) -> Column:
        best = array_max(units)
        return F.filter(
            units,
            lambda unit: (unit == best)
            | (unit["mass"] >= settings.dominance * best["mass"]),
        )["unit"]

    selected_units = bind(
        transform(array_distinct(runs["unit"]), score_unit), select_units
    )
    return bind(
        selected_units,
        lambda units: F.filter(runs, lambda run: array_contains(units, run["unit"])),
    )


def _flag_dense_runs(runs: Column, min_peak_chars: int) -> Column:
    """Flag dense runs with ``is_surge``. A standalone headline is also flagged if the next run is dense."""

    def flag_run(run: Column, next_run: Column, threshold: Column) -> Column:
        is_dense_run_headline = (
            run["has_headline"]
            & ~next_run["has_headline"]
            & (next_run["peak"] >= threshold)
        )
        return run.withField(
            "is_surge",
            (run["peak"] >= threshold) | is_dense_run_headline.eqNullSafe(True),
        )

    threshold = least(array_max(runs["peak"]), lit(min_peak_chars))
    return bind(
        threshold,
        lambda min_peak: transform(
            runs, lambda run, i: flag_run(run, get(runs, i + 1), min_peak)
        ),
    )


def _select_content_lines(lines: Column, runs: Column) -> Column:
    def select_run_lines(
        run: Column, next_run: Column, container_ids: Column
    ) -> Column:
        in_dense_container = array_contains(container_ids, run["holder"])
        extends_to_next = in_dense_container & (next_run["holder"] == run["holder"])
        count = when(extends_to_next, next_run["first"] - run["first"]).when(
            run["is_surge"] | in_dense_container, run["count"]
        )
        run_lines = F.slice(lines, run["first"] + 1, count.otherwise(0))
        return F.filter(run_lines, lambda line: line["unit"] == run["unit"])

    container_ids = array_remove(
        array_distinct(F.filter(runs, lambda run: run["is_surge"])["holder"]), 0
    )
    lines_by_run = bind(
        container_ids,
        lambda ids: transform(
            runs, lambda run, i: select_run_lines(run, get(runs, i + 1), ids)
        ),
    )
    return array_remove(flatten(lines_by_run)["text"], "")


def _extract_main_lines(lines: Column, settings: LineBlockSettings) -> Column:
    text_runs = bind(
        _build_line_blocks(lines, settings.window),
        lambda blocks: _find_text_runs(lines, blocks, settings.window),
    )
    text_runs = bind(text_runs, lambda runs: _select_main_runs(runs, settings))
    text_runs = bind(
        text_runs, lambda runs: _flag_dense_runs(runs, settings.surge_chars)
    )
    return bind(text_runs, lambda runs: _select_content_lines(lines, runs))


def extract_main_text(
    pages: DataFrame, settings: LineBlockSettings = LineBlockSettings()
) -> DataFrame:
    """Add the main ``text`` of ``html`` and its length ``n_chars``, replacing existing columns with these names.

    Character references are decoded, whitespace within a block is collapsed to single spaces, and blocks are joined
    with newlines. Null, empty or boilerplate-only HTML yields an empty string. Pages are never truncated, rows are
    processed independently, and empty input returns no rows. If candidate texts tie, the first is selected.
    """
    lines_col = temp_column_name()
    stripped = pages.withColumn(
        lines_col, map_rows(strip_markup, LINES, sanitize_text("html"))
    )
    extracted = stripped.withColumn(
        "text", array_join(_extract_main_lines(col(lines_col), settings), "\n")
    ).drop(lines_col)
    return extracted.withColumn("n_chars", length("text").cast("long"))

"""Statistics of one array value. They stay in the JVM and take at most n log n steps for n elements."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    call_function,
    expr,
    get,
    lit,
    named_struct,
    sort_array,
    struct,
    transform,
)

Expression = Callable[[Column], Column]

_WITH_INDEXES = (
    "transform({}, (item, index) -> named_struct('item', item, 'index', index))"
)


def bind(value: Column | str, body: Expression | str) -> Column:
    """Evaluate ``value`` once and hand it to ``body``, a Python function or an SQL lambda.

    Used directly inside another lambda, a value would be evaluated again for every element.
    """
    if isinstance(body, str):
        return call_function("transform", array(value), expr(body))[0]
    return transform(array(value), lambda bound: body(bound))[0]


def let(name: str, value: str, body: str) -> str:
    """:func:`bind` within SQL text."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _pair_struct(left: Column | str, right: Column | str) -> Column:
    return named_struct(lit("left"), left, lit("right"), right)


def indexes(items: Column | str) -> Column:
    """The indexes, from 0, of all elements."""
    return transform(items, lambda _, index: index)


def non_null_indexes(items: Column | str) -> Column:
    """The indexes of the non-null elements."""
    return bind(
        items,
        "items -> array_compact(transform(items, (item, index) -> if(item IS NULL, null, index)))",
    )


def take(items: Column | str, at: Column | str) -> Column:
    """The elements at the given indexes; null if either array is."""
    picked = "transform(pair.right, index -> get(pair.left, index))"
    return bind(
        _pair_struct(items, at), f"pair -> if(pair.left IS NULL, null, {picked})"
    )


def count(items: Column | str, condition: Expression) -> Column:
    """The number of elements that satisfy the condition."""
    return array_size(F.filter(items, condition))


def find(items: Column | str, condition: Expression) -> Column:
    """The first element that satisfies the condition, or null."""
    return get(F.filter(items, condition), 0)


def null_count(items: Column | str) -> Column:
    """The number of null elements."""
    return array_size(call_function("filter", items, expr("item -> item IS NULL")))


def value_count(items: Column | str) -> Column:
    """The number of non-null elements."""
    return array_size(array_compact(items))


def distinct_count(items: Column | str) -> Column:
    """The number of distinct non-null elements."""
    return array_size(array_distinct(array_compact(items)))


def fill_nulls(items: Column | str, fill: Column) -> Column:
    """The elements with each null replaced by ``fill``."""
    return bind(
        _pair_struct(items, fill),
        "pair -> transform(pair.left, item -> coalesce(item, pair.right))",
    )


def total(counts: Column | str) -> Column:
    """The sum of whole numbers, none of which may be null."""
    return bind(counts, "counts -> aggregate(counts, 0L, (sum, count) -> sum + count)")


def moments(numbers: Column | str) -> Column:
    """``struct<count, mean, squares>`` of non-null numbers; the last is the sum of their squared deviations."""
    mean = "if(array_min(xs) = array_max(xs), xs[0], try_divide(aggregate(xs, 0D, (sum, x) -> sum + x), size(xs)))"
    squares = "aggregate(xs, 0D, (sum, x) -> sum + (x - mean) * (x - mean))"
    found = f"named_struct('count', array_size(xs), 'mean', mean, 'squares', {squares})"
    return bind(numbers, f"xs -> {let('mean', mean, found)}")


def correlation(first: Column | str, second: Column | str) -> Column:
    """Pearson's r over the places where both arrays have a number; null if either is constant there."""
    points = "zip_with(pair.left, pair.right, (x, y) -> if(x + y IS NULL, null, named_struct('x', x, 'y', y)))"
    # Measuring from the first point keeps the sums accurate, and those of a constant array exactly 0.
    x, y = "(p.x - ps[0].x)", "(p.y - ps[0].y)"
    terms = {"x": x, "y": y, "xx": f"{x} * {x}", "xy": f"{x} * {y}", "yy": f"{y} * {y}"}
    sums = ", ".join(
        f"'{name}', aggregate(ps, 0D, (sum, p) -> sum + {term})"
        for name, term in terms.items()
    )
    r = "try_divide(s.n * s.xy - s.x * s.y, sqrt((s.n * s.xx - s.x * s.x) * (s.n * s.yy - s.y * s.y)))"
    summed = let(
        "ps", f"array_compact({points})", f"named_struct('n', array_size(ps), {sums})"
    )
    return bind(_pair_struct(first, second), f"pair -> {let('s', summed, r)}")


def histogram(numbers: Column | str, bins: int) -> Column:
    """The counts in equal-width bins from the least to the greatest number; null if there is none."""
    margin = "if(array_min(xs) = array_max(xs), 0.5D, 0D)"
    span = f"named_struct('low', array_min(xs) - {margin}, 'high', array_max(xs) + {margin})"
    hits = f"transform(xs, x -> least({bins}, 1 + floor(try_divide({bins} * (x - span.low), span.high - span.low))))"
    counts = (
        f"transform(sequence(1, {bins}), bin -> size(filter(hits, hit -> hit = bin)))"
    )
    counted = let("hits", let("span", span, hits), counts)
    return bind(array_compact(numbers), f"xs -> if(size(xs) > 0, {counted}, null)")


def top_k_by(items: Column | str, by: Expression, limit: int) -> Column:
    """The elements with the greatest non-null number ``by``, the earlier on a tie."""

    def top(bound: Column) -> Column:
        keys = transform(
            bound,
            lambda item, index: struct((-by(item)).alias("key"), index.alias("index")),
        )
        best = f"keys -> slice(sort_array(filter(keys, k -> k.key IS NOT NULL)), 1, {limit}).index"
        return take(bound, bind(keys, best))

    return bind(items, top)


def interpolation_sql(low: str, high: str, position: str) -> str:
    """SQL for the value at a fractional position, given the values at the whole positions around it."""
    return f"if({low} = {high}, {low}, {low} * (1 - ({position}) % 1) + {high} * (({position}) % 1))"


def quantiles(numbers: Column | str, probabilities: list[float]) -> Column:
    """The exact, linearly interpolated quantiles of the non-null elements; nulls if there are none."""
    positions = (
        f"(array_size(xs) - 1) * double({probability})" for probability in probabilities
    )
    values = (
        interpolation_sql(f"get(xs, int({at}))", f"get(xs, int(ceil({at})))", at)
        for at in positions
    )
    return bind(sort_array(array_compact(numbers)), f"xs -> array({', '.join(values)})")


def median(numbers: Column | str) -> Column:
    """The exact median of the non-null elements; null if there are none."""
    return quantiles(numbers, [0.5])[0]


def frequencies(items: Column | str) -> Column:
    """``array<struct<frequency, value>>`` of the distinct non-null elements, in ascending order of value."""
    starts = "array_compact(transform(xs, (x, index) -> if(x <=> get(xs, index - 1), null, index)))"
    runs = """transform(starts, (start, no) ->
        named_struct('frequency', coalesce(get(starts, no + 1), size(xs)) - start, 'value', xs[start]))"""
    return bind(
        sort_array(array_compact(items)), f"xs -> {let('starts', starts, runs)}"
    )


def mode(items: Column | str) -> Column:
    """``struct<frequency, value>`` of the most frequent non-null element, the smallest on a tie; null if none."""
    first_largest = "runs -> get(runs, int(array_position(runs.frequency, array_max(runs.frequency))) - 1)"
    return bind(frequencies(items), first_largest)


def ranks(items: Column | str) -> Column:
    """Each element's place, from 0, in ascending order. Equal elements keep their order."""
    ascending = f"sort_array({_WITH_INDEXES.format('items')}).index"
    return bind(items, f"items -> sort_array({_WITH_INDEXES.format(ascending)}).index")


def ordinal_encode(items: Column | str) -> Column:
    """Each element's place, from 0, among the distinct elements in ascending order. None may be null."""
    in_order = "runs -> flatten(transform(runs, (run, code) -> array_repeat(code, run.frequency)))"
    return bind(
        items, lambda values: take(bind(frequencies(values), in_order), ranks(values))
    )


def first_occurrence_indexes(items: Column | str) -> Column:
    """The ascending indexes of the non-null elements that equal no earlier one."""
    firsts = "filter(pairs, (pair, no) -> NOT pair.item <=> get(pairs, no - 1).item)"
    ordered = f"sort_array({_WITH_INDEXES.format('items')})"
    return bind(items, f"items -> sort_array({let('pairs', ordered, firsts)}.index)")


def forward_backward_fill(items: Column | str) -> Column:
    """Each null replaced by the nearest earlier element, else the nearest later one. One must be non-null."""
    known = "array_compact(transform(xs, (x, index) -> if(x IS NULL, null, index)))"
    stretched = """flatten(transform(known, (index, no) ->
        array_repeat(xs[index], coalesce(get(known, no + 1), size(xs)) - if(no = 0, 0, index))))"""
    return bind(items, f"xs -> {let('known', known, stretched)}")

"""Train and evaluate models for all CSV documents in the catalog in a single job.

Type inference, train/validation splitting and scaling happen within each document's row. The examples are then
distributed across the cluster, and the models for all documents are fitted together. Multiclass uses one-vs-rest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gleanery.execution import broadcast_if_small, run_concurrently, materialize
from gleanery.functions import arrays
from gleanery.functions.columns import union_all
from gleanery.functions.inline_tables import (
    format_numbers,
    filter_without_pushdown,
    with_column_fields,
    transpose,
)
from gleanery.operators.cleaning.imputation import MISSING
from gleanery.operators.cleaning.inline import fill_nulls_with_median
from gleanery.operators.modeling import metrics
from gleanery.operators.modeling.grouped_linear import LINEAR_SCORE, fit_linear_models
from gleanery.operators.modeling.grouped_trees import TreeSettings, tree_estimates
from gleanery.operators.modeling.split import SEED, TRAIN, VALID, VALID_SHARE
from gleanery.operators.modeling.task import OK, document_tasks
from gleanery.operators.profiling import roles
from gleanery.operators.profiling.documents import classify_inline_columns

NO_FEATURES_ERROR = "No column is left to predict the target from."
FIT_FAILED_ERROR = "The numbers are too large for the model, or its fit has no optimum."

# Co-locate examples in blocks so each block is aggregated before a shuffle, while a large table spans many blocks.
ROWS_KEPT_TOGETHER = 2_000


def _drop_unlabelled_rows(tasks: DataFrame) -> DataFrame:
    """Drop rows with a null target from each table and reclassify its columns on the remaining rows."""
    labelled = with_column_fields(
        tasks.withColumn("kept_rows", arrays.non_null_indexes("labels")),
        cells=lambda column: arrays.take(column["cells"], "kept_rows"),
        numbers=lambda column: arrays.take(column["numbers"], "kept_rows"),
        times=lambda column: arrays.take(column["times"], "kept_rows"),
    )
    return classify_inline_columns(labelled)


def _is_training() -> Column:
    """Flag training rows by ordering each class by hash and sampling validation rows at even intervals.

    The validation set size is exact, and each class is stratified to within one row.
    """
    num_rows = array_size("labels").cast("bigint")
    num_valid = ceil(num_rows * VALID_SHARE.numerator / VALID_SHARE.denominator)

    def sort_key(label: Column, row_index: Column) -> Column:
        return struct(when(isnotnull("classes"), label), xxhash64(lit(SEED), row_index))

    ranks = arrays.ranks(zip_with("labels", "kept_rows", sort_key))
    return transform(
        ranks, lambda rank: (rank * num_valid) % num_rows + num_valid < num_rows
    )


def _z_scores(numbers: Column) -> Column:
    def standardize(train_stats: Column) -> Column:
        stddev = arrays.bind(
            train_stats, "m -> if(m.squares = 0, 1, sqrt(m.squares / m.count))"
        )
        return transform(numbers, lambda value: (value - train_stats["mean"]) / stddev)

    return arrays.bind(
        arrays.moments(F.filter(numbers, lambda _, i: get("is_training", i))),
        standardize,
    )


def _feature_values(column: Column) -> Column:
    numbers = arrays.bind(fill_nulls_with_median(column["numbers"]), _z_scores)
    codes = arrays.ordinal_encode(arrays.fill_nulls(column["cells"], lit(MISSING)))
    return when(column["numbers"].isNotNull(), numbers).otherwise(
        codes.cast("array<double>")
    )


def document_examples(documents: DataFrame) -> DataFrame:
    """Return column-major ``features``, ``labels`` and ``is_training`` flags for each document that can be modelled.

    For classification tasks, the labels are indexes into ``classes``.
    """
    tasks = document_tasks(documents)
    tasks = _drop_unlabelled_rows(filter_without_pushdown(tasks, col("verdict") == OK))
    is_classification = col("task") == roles.CLASSIFICATION
    numbers = arrays.take("target.numbers", "kept_rows")
    texts = arrays.take("labels", "kept_rows")
    codes = coalesce(arrays.ordinal_encode(numbers), arrays.ordinal_encode(texts))
    classes = coalesce(
        format_numbers(arrays.frequencies(numbers)["value"]),
        arrays.frequencies(texts)["value"],
    )

    def is_feature(column: Column) -> Column:
        return roles.is_usable(column["role"]) & (
            column["stats"]["position"] != col("target.stats.position")
        )

    class_size_sql = "bigint(size(filter(labels, label -> label = no)))"
    metadata_columns = {
        "feature_columns": col("table.name"),
        "feature_kinds": expr(
            f"transform(table, c -> nvl2(c.numbers, '{roles.NUMERIC}', '{roles.CATEGORICAL}'))"
        ),
        "class_sizes": expr(
            f"transform(classes, (name, no) -> struct(name AS class, {class_size_sql} AS row_count))"
        ),
    }
    return (
        tasks.withColumn("classes", when(is_classification, classes))
        .withColumn(
            "labels",
            when(is_classification, codes.cast("array<double>")).otherwise(numbers),
        )
        .withColumn("is_training", _is_training())
        .withColumn("table", F.filter("table", is_feature))
        .withColumns(
            {"features": transform("table", _feature_values), **metadata_columns}
        )
        .select(
            "document_id",
            *metrics.RUN_COLUMNS,
            "classes",
            "features",
            "labels",
            "is_training",
        )
    )


def _bin_values(values: Column, max_bins: int) -> Column:
    """Bin values by scaling their dense rank down to at most ``max_bins`` bins."""
    bins_sql = f"transform(codes, code -> int(code * least(1, {max_bins} / (top + 1))))"
    return arrays.bind(
        arrays.ordinal_encode(values),
        f"codes -> {arrays.let('top', 'array_max(codes)', bins_sql)}",
    )


def _example_rows(examples: DataFrame, feature_bins: int) -> DataFrame:
    """Explode documents into one row per example and ``group``.

    A group is a document and the ``output`` to learn: a class index, or 0 for regression.
    """
    is_finite = "forall(flatten(array_append(features, labels)), x -> abs(x) < 1e150)"
    zipped = arrays_zip(
        arrays.indexes("labels"),
        "is_training",
        "labels",
        transpose(col("features")),
        transpose(
            transform("features", lambda values: _bin_values(values, feature_bins))
        ),
    )
    rows = examples.filter(f"size(features) > 0 AND {is_finite}").select(
        "document_id",
        "classes",
        inline(zipped).alias("row", "is_training", "label", "x", "bins"),
    )
    outputs_sql = "if(classes IS NULL, array(0), sequence(int(size(classes) = 2), size(classes) - 1))"
    return rows.withColumn("output", explode(expr(outputs_sql))).selectExpr(
        "struct(document_id, output) AS group",
        "classes IS NOT NULL AS is_logistic",
        *("row", "is_training", "label", "bins"),
        "array_prepend(x, 1D) AS x",
        "if(classes IS NULL, label, double(label = output)) AS y",
    )


def _predict_linear(rows: DataFrame) -> DataFrame:
    scored = rows.join(
        broadcast_if_small(fit_linear_models(rows.filter("is_training"), penalty=1.0)),
        "group",
    )
    scored = scored.withColumn("score", expr(LINEAR_SCORE))
    return scored.selectExpr(
        "group", "row", "if(is_logistic, 1 / (1 + exp(-score)), score) AS estimate"
    )


def predict_examples(
    examples: DataFrame, tree_settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return ``split``, ``label``, ``prediction`` and ``estimate`` for each ``model`` and ``row``.

    ``examples`` comes from :func:`document_examples`. For binary classification, ``estimate`` is the probability of
    the second class.
    """
    rows = _example_rows(examples, tree_settings.feature_bins)
    rows = materialize(rows.repartition("group", expr(f"row DIV {ROWS_KEPT_TOGETHER}")))
    linear, ensembles = run_concurrently(
        rows.sparkSession,
        lambda: _predict_linear(rows),
        lambda: materialize(tree_estimates(rows, tree_settings)),
    )
    ensembles = ensembles.unpivot(
        ["group", "row"], ["forest", "boosted"], "model", "estimate"
    )
    estimates = union_all(linear.withColumn("model", lit("linear")), ensembles)
    by_example = estimates.join(rows, ["group", "row"]).groupBy(
        col("group.document_id").alias("document_id"),
        "model",
        "row",
        "is_training",
        "is_logistic",
        "label",
    )
    argmax_sql = "if(count(*) = 1, double(max(estimate) > 0.5), max_by(group.output, struct(estimate, -group.output)))"
    prediction = expr(f"if(is_logistic, {argmax_sql}, max(estimate)) AS prediction")
    return by_example.agg(prediction, F.max("estimate").alias("estimate")).selectExpr(
        "document_id",
        "if(is_logistic AND model = 'linear', 'logistic', model) AS model",
        f"if(is_training, '{TRAIN}', '{VALID}') AS split",
        *("row", "label", "prediction", "estimate"),
    )


def compare_document_models(
    documents: DataFrame, tree_settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Build a leaderboard for each document that can be modelled. A document with no features gets one error row."""
    examples = materialize(document_examples(documents))
    keys = ["document_id", "model"]
    scored = predict_examples(examples, tree_settings).withColumnRenamed(
        "estimate", "probability"
    )
    scored = materialize(
        scored.join(examples.select("document_id", "classes"), "document_id")
    )
    decoded_labels = {
        name: expr(f"classes[int({name})]") for name in ("label", "prediction")
    }
    classified = scored.filter("classes IS NOT NULL").withColumns(decoded_labels)
    model_metrics = metrics.classification_metrics(
        classified, keys, expr("if(size(classes) = 2, classes[1], null)")
    )
    model_metrics = union_all(
        model_metrics,
        metrics.regression_metrics(scored.filter("classes IS NULL"), keys),
    )

    model_names = "if(size(features) > 0, array(if(classes IS NULL, 'linear', 'logistic'), 'forest', 'boosted'), null)"
    models = examples.selectExpr(
        "document_id", *metrics.RUN_COLUMNS, f"explode_outer({model_names}) AS model"
    )
    error = when(isnull("model"), NO_FEATURES_ERROR).when(
        isnull("valid_score"), FIT_FAILED_ERROR
    )
    return metrics.leaderboard(
        models.join(model_metrics, keys, "left").withColumn("error", error),
        ["document_id"],
    )

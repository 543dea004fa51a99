"""Infer a document's format and display name from its file name."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat_ws,
    lit,
    regexp_like,
    regexp_replace,
    substring_index,
    translate,
    when,
)

from gleanery.functions.text import (
    collapse_whitespace,
    concat_text,
    empty_to_null,
    squash,
)

# Display names of known subjects, in order of precedence. A match requires at least one keyword from each group.
SUBJECT_NAMES = {
    "고객 이탈 데이터": [("churn", "고객이탈")],
    "심장 질환 데이터": [("heart", "cardio", "심장")],
    "아동-어머니 IQ 데이터": [("child", "아동"), ("mother", "mom", "어머니"), ("iq",)],
}
# Generic words in file names that do not identify a subject.
FILLER_WORDS = ("csv", "data", "dataset", "processed")


def has_csv_title(title: Column | str) -> Column:
    """Check whether a title ends in ``.csv`` (case-insensitive), which marks the document as tabular."""
    return regexp_like(title, lit(r"(?i)\.csv\z"))


def last_segment(path: Column | str) -> Column:
    """Return the path segment after the last slash."""
    return substring_index(path, "/", -1)


def humanize_file_name(title: Column | str) -> Column:
    """Make a file name readable: ``exports/bike-rental_data.csv`` becomes ``bike rental 데이터``."""
    words = translate(
        regexp_replace(last_segment(title), r"(?!\A)\.[^.]++\z", ""), "-_", "  "
    )
    filler_pattern = (
        rf"(?i)(?<![\p{{L}}\p{{N}}])(?:{'|'.join(FILLER_WORDS)})(?![\p{{L}}\p{{N}}])"
    )
    subject = empty_to_null(
        collapse_whitespace(regexp_replace(words, filler_pattern, " "))
    )
    return concat_text(coalesce(subject, lit("CSV")), " 데이터")


def inferred_name(title: Column | str, column_names: Column) -> Column:
    """Infer a display name from keywords in the title or column names, falling back to the humanised file name."""
    search_text = concat_ws(" ", squash(title), squash(array_join(column_names, "")))
    subject_matches = [
        when(
            search_text.rlike(
                r"(?s)\A" + "".join(f"(?=.*?(?:{'|'.join(group)}))" for group in groups)
            ),
            name,
        )
        for name, groups in SUBJECT_NAMES.items()
    ]
    return coalesce(*subject_matches, humanize_file_name(title))

"""Tokenise names and questions for keyword matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_union,
    arrays_overlap,
    expr,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from gleanery.functions.text import null_to_empty, text_array

# Words too common in file names and questions to identify a document.
STOP_WORDS = (
    "csv",
    "txt",
    "md",
    "pdf",
    "file",
    "data",
    "dataset",
    "train",
    "test",
    "about",
    "explain",
    "설명",
    "데이터",
    "파일",
    "문서",
    "대해",
    "대한",
    "관련",
)

# Korean-English synonym pairs. Each pair is applied once, in this order.
SYNONYMS = [
    ["지하철", "subway"],
    ["전철", "subway"],
    ["아파트", "apartment"],
    ["부동산", "apartment"],
    ["가격", "price"],
    ["기상", "weather"],
    ["날씨", "weather"],
    ["심장", "heart"],
    ["질환", "disease"],
]

MIN_TOKEN_LENGTH = 2


def tokenize(text: Column | str) -> Column:
    """Split text into distinct lowercase tokens, excluding numbers, single characters and stop words."""
    words = regexp_extract_all(
        lower(null_to_empty(text)), lit(f"([0-9a-z가-힣]{{{MIN_TOKEN_LENGTH},}})")
    )
    return array_except(
        F.filter(words, lambda word: word.rlike("[^0-9]")), expr(text_array(STOP_WORDS))
    )


def with_synonyms(tokens: Column | str) -> Column:
    """Expand an array of tokens with their synonyms."""
    return aggregate(
        expr(f"array({', '.join(map(text_array, SYNONYMS))})"),
        tokens,
        lambda acc, pair: when(
            arrays_overlap(acc, pair), array_union(acc, pair)
        ).otherwise(acc),
    )


def search_tokens(text: Column | str) -> Column:
    """Tokenise text and expand the result with synonyms."""
    return with_synonyms(tokenize(text))

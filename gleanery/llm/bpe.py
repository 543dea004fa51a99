"""Byte-level byte pair encoding (BPE) and decoding, run as queries on an in-memory DuckDB database in each task.

A word is a set of token-position rows. Each step of a recursive query joins them with the merge table and merges
every word's leftmost lowest-ranked pair, until no mergeable pairs remain. No shuffle is required.
"""

import base64
import itertools
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from gleanery.errors import GleaneryError
from gleanery.llm.batches import map_text_partitions, sanitize_text, with_struct_fields
from gleanery.llm.ragged import (
    slices_by_weight,
    from_lists,
    lengths_to_offsets,
    parent_indices,
    to_lists,
)

# Pre-tokenization for the 50k byte-level vocabularies: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_VOCABULARY_BYTES = 32 << 20
MAX_REMEMBERED_WORDS = 340_000
SLICE_BYTES = 1 << 20
ROWS_PER_QUERY = 120_000
LONG_WORD_BYTES = 256

MERGE_LEFTMOST_PAIR_SQL = """
    WITH choices AS (
        SELECT word, min((merged::BIGINT << 32) + place) AS choice
        FROM tokens JOIN merges USING (token, next_token) WHERE NOT is_final GROUP BY word),
    pairs AS (SELECT word, (choice >> 32)::INT AS merged, (choice & 4294967295)::INT AS chosen FROM choices)
    SELECT word,
           CASE WHEN place > chosen THEN place - 1 ELSE place END,
           CASE WHEN place = chosen + 1 THEN merged ELSE token END,
           CASE WHEN place = chosen - 1 THEN merged ELSE next_token END,
           chosen IS NULL
    FROM tokens LEFT JOIN pairs USING (word)
    WHERE NOT is_final AND place IS DISTINCT FROM chosen"""

# Merges all occurrences of the same pair in one step. In a run of such pairs, every second token is removed.
MERGE_ALL_OCCURRENCES_SQL = """
    WITH pairs AS (
        SELECT word, place, token, merged, min(merged) OVER (PARTITION BY word) AS lowest
        FROM tokens LEFT JOIN merges USING (token, next_token) WHERE NOT is_final),
    survivors AS (
        SELECT word, place, CASE WHEN merged = lowest THEN merged ELSE token END AS token, lowest FROM pairs
        QUALIFY (place - coalesce(max(CASE WHEN merged = lowest THEN 0 ELSE place + 1 END) OVER (
            PARTITION BY word ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) % 2 = 0)
    SELECT word, (row_number() OVER in_word - 1)::INT, token, lead(token, 1, -1) OVER in_word, lowest IS NULL
    FROM survivors WINDOW in_word AS (PARTITION BY word ORDER BY place)"""

MERGE_TO_FIXPOINT_SQL = """
    WITH RECURSIVE merges AS (SELECT * FROM merge_table WHERE {usable}),
    tokens (word, place, token, next_token, is_final) AS (SELECT *, false FROM byte_tokens UNION ALL ({step}))
    SELECT word, token FROM tokens WHERE is_final ORDER BY word, place"""

CONCATENATE_TOKENS_SQL = """
    SELECT text_no, CASE WHEN count(digits) = count(*) THEN unhex(string_agg(digits, '' ORDER BY place)) END AS bytes
    FROM text_tokens LEFT JOIN token_table USING (token) GROUP BY text_no"""


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank, which is also the token id, and the pattern that splits text into words."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise GleaneryError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a ``.tiktoken`` file with one Base64 token and its rank per line. Executors do not need the file."""
        if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
            raise GleaneryError(
                f"{path} is too large for a vocabulary that every task holds."
            )
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def token_table(self) -> pa.Table:
        """Return each token id with its bytes, hex-encoded because the raw bytes may not be valid text."""
        token_ids = pa.array(self.ranks.values(), pa.int32())
        hex_strings = pa.array(map(bytes.hex, self.ranks))
        return pa.table({"token": token_ids, "digits": hex_strings})

    def merge_table(self) -> pa.Table:
        """Return all mergeable token pairs. ``is_rising`` means the merged rank exceeds that of each multi-byte part."""
        ranks, rows = self.ranks, []
        for token, rank in ranks.items():
            for parts in (
                (token[:split_pos], token[split_pos:])
                for split_pos in range(1, len(token))
            ):
                if parts[0] in ranks and parts[1] in ranks:
                    is_rising = all(
                        len(part) == 1 or ranks[part] < rank for part in parts
                    )
                    rows.append((ranks[parts[0]], ranks[parts[1]], rank, is_rising))
        columns = np.array(rows, np.int32).reshape(-1, 4).T
        return pa.table(
            [*columns[:3], columns[3] > 0],
            ["token", "next_token", "merged", "is_rising"],
        )


def _database(**tables: pa.Table) -> duckdb.DuckDBPyConnection:
    """Load the tables into an in-memory database that uses the task's single core and never spills to disk."""
    database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
    # The queries already put the smaller side of each join last, and the optimizer cannot estimate a recursive CTE's size.
    database.execute(
        "SET disabled_optimizers = 'join_order,build_side_probe_side'"
    ).fetchall()
    for name, table in tables.items():
        database.from_arrow(table).create(name)
    return database


def _decode(database: duckdb.DuckDBPyConnection, id_lists: pa.ListArray) -> pa.Array:
    lengths = id_lists.value_lengths().fill_null(0).to_numpy()
    decoded = [b""] * len(id_lists)
    for block in slices_by_weight(lengths, ROWS_PER_QUERY):
        text_indices = (
            block.start + parent_indices(lengths_to_offsets(lengths[block]))
        ).astype(np.int32)
        positions = np.arange(len(text_indices), dtype=np.int32)
        tokens = id_lists[block].flatten()
        database.register(
            "text_tokens",
            pa.table({"text_no": text_indices, "place": positions, "token": tokens}),
        )
        for index, content in database.execute(CONCATENATE_TOKENS_SQL).fetchall():
            decoded[index] = content
    return pa.array(decoded, pa.binary())


class _WordEncoder:
    """Encodes words as lists of token ids."""

    def __init__(
        self, database: duckdb.DuckDBPyConnection, ranks: dict[bytes, int]
    ) -> None:
        self._database, self._ranks = database, ranks
        self._byte_tokens = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self._long_word_step = None

    def _merge(
        self, words: Sequence[bytes], step_sql: str, predicate: str = "true"
    ) -> Iterator[pa.ListArray]:
        lengths = np.fromiter(map(len, words), np.int64)
        for block in slices_by_weight(lengths, ROWS_PER_QUERY):
            tokens = self._byte_tokens[np.frombuffer(b"".join(words[block]), np.uint8)]
            offsets = lengths_to_offsets(lengths[block])
            next_tokens = np.roll(tokens, -1)
            next_tokens[offsets[1:] - 1] = -1
            word_indices = parent_indices(offsets).astype(np.int32)
            positions = (np.arange(len(word_indices)) - offsets[word_indices]).astype(
                np.int32
            )
            rows = pa.table(
                {
                    "word": word_indices,
                    "place": positions,
                    "token": tokens,
                    "next_token": next_tokens,
                }
            )
            self._database.register("byte_tokens", rows)
            merged = self._database.sql(
                MERGE_TO_FIXPOINT_SQL.format(step=step_sql, usable=predicate)
            ).to_arrow_table()
            yield to_lists(
                merged["token"].to_numpy(),
                lengths_to_offsets(np.bincount(merged["word"].to_numpy())),
            )

    def _merge_long(self, words: Sequence[bytes]) -> Iterator[pa.ListArray]:
        """Merge multiple pairs per step when that gives the same tokens, as one per step is quadratic in word length.

        This is safe if ``is_rising`` merges alone produce every token, as in any unmodified BPE-trained vocabulary.
        """
        if words and self._long_word_step is None:
            encoded_vocab = self._merge(
                list(filter(None, self._ranks)), MERGE_LEFTMOST_PAIR_SQL, "is_rising"
            )
            can_merge_all = all(
                len(tokens.values) == len(tokens) for tokens in encoded_vocab
            )
            self._long_word_step = (
                MERGE_ALL_OCCURRENCES_SQL if can_merge_all else MERGE_LEFTMOST_PAIR_SQL
            )
        return self._merge(words, self._long_word_step)

    def encode(self, words: Sequence[bytes]) -> pa.ListArray:
        """Return the token ids for each word. A word already in the vocabulary is encoded as a single token."""
        in_vocab, short, long = [], [], []
        for index, word in enumerate(words):
            (
                in_vocab
                if word in self._ranks
                else long if len(word) > LONG_WORD_BYTES else short
            ).append(index)
        parts = [
            pa.array(
                [[self._ranks[words[index]]] for index in in_vocab],
                pa.list_(pa.int32()),
            ),
            *self._merge([words[index] for index in short], MERGE_LEFTMOST_PAIR_SQL),
            *self._merge_long([words[index] for index in long]),
        ]
        return pa.concat_arrays(parts).take(np.argsort(in_vocab + short + long))


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False, decode: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, replacing any columns with those names. There are no special tokens.

    The ids are an array or, if ``packed``, little-endian 32-bit integers in one binary value. With ``decode``, the
    same task also decodes them into the binary column ``decoded`` as a round-trip check.

    Null or empty text has no tokens. Each row is encoded in full and independently, so document ids and duplicates
    have no effect, and empty input produces no rows. Each task encodes a distinct word once and caches up to
    ``MAX_REMEMBERED_WORDS`` words.
    """
    tables = {
        "merge_table": vocabulary.merge_table(),
        "token_table": vocabulary.token_table(),
    }

    def encode(slices: Iterator[pa.Array]) -> Iterator[list]:
        split = regex.compile(vocabulary.pattern).findall
        with _database(**tables) as database:
            encoder, cache = _WordEncoder(database, vocabulary.ranks), None
            for texts in slices:
                if cache is None or len(cache) > MAX_REMEMBERED_WORDS:
                    word_index, cache = defaultdict(
                        itertools.count().__next__
                    ), encoder.encode([])
                word_ids = [
                    np.fromiter(map(word_index.__getitem__, split(text)), np.int32)
                    for text in texts.to_pylist()
                ]
                new_words = [
                    word.encode()
                    for word in itertools.islice(word_index, len(cache), None)
                ]
                cache = pa.concat_arrays([cache, encoder.encode(new_words)])
                token_ids, word_offsets = from_lists(
                    cache.take(np.concatenate(word_ids))
                )
                offsets = word_offsets[
                    lengths_to_offsets(np.fromiter(map(len, word_ids), np.int64))
                ]
                id_lists = to_lists(token_ids, offsets)
                result = (
                    [
                        ids.tobytes()
                        for ids in np.split(token_ids.astype("<u4"), offsets[1:-1])
                    ]
                    if packed
                    else id_lists
                )
                yield [
                    result,
                    np.diff(offsets),
                    *([_decode(database, id_lists)] if decode else []),
                ]

    ddl = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long{', decoded binary' if decode else ''}"
    return with_struct_fields(
        docs, map_text_partitions(encode, ddl, sanitize_text(), SLICE_BYTES)
    )


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``token_ids`` array into the binary column ``decoded``, replacing any column with that name.

    A null or empty array decodes to empty bytes. An array containing a null or unknown id decodes to null.
    """
    token_table = vocabulary.token_table()

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _database(token_table=token_table) as database:
            yield from (_decode(database, id_lists) for id_lists in batches)

    decoded = arrow_udf(decode, "binary").asNondeterministic()(
        col("token_ids").cast("array<int>")
    )
    return df.withColumn("decoded", decoded)

"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapcast.llm.corpus import SCHEMAS, WORD_PATTERN
from lapcast.llm.staging import MAX_BROADCAST_BYTES_CONF

NO_BROADCAST_CONF = {
    MAX_BROADCAST_BYTES_CONF: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Column names used by the operators, for testing name collisions with input columns.
COLLIDING_COLUMNS = (
    "doc row_key salt key start bytes digest fingerprint sketch score lang_pred leaks spans kept "
    "path ticket epoch draw n_tokens copy text_hash trains chunk result payload original identity"
).split()


def table(spark, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with a few partitions from tuples and a DDL schema."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def documents(spark, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) tuples; trailing fields are optional."""
    return table(spark, rows, SCHEMAS["documents"])


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add a literal string column for each name in ``COLLIDING_COLUMNS``."""
    return df.withColumns({name: lit("mine") for name in COLLIDING_COLUMNS})


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne su ta ri vé do pü"
) -> str:
    """Generate random words from the syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_edge_case_rows(long_text_words: int = 200_000) -> list[tuple]:
    """Return (doc_id, text) rows with nulls, blanks, duplicates, ties, special characters and one long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "One"),
        (5, "ÉCOLE  Straße ΟΔΟΣ é ́x 東京 🙂\x00 it's\x0b\x1cend\r\n"),
        (6, generate_text(6, 120)),
        (6, generate_text(6, 120)),
        (6, generate_text(7, 90)),
        (None, generate_text(8, 100)),
        (None, generate_text(9, 100)),
        (-(2**62), generate_text(8, 100)),
        (2**62, generate_text(10, long_text_words)),
    ]


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples."""
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def split_ascii_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def expected_fold(row_id: int | None, n_folds: int) -> int | None:
    """Return the CRC32-based fold assignment for an ID, or None for a null ID."""
    return None if row_id is None else zlib.crc32(str(row_id).encode()) % n_folds


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of plain tuples."""
    return [tuple(row) for row in df.collect()]

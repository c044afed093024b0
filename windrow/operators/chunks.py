"""Build sliding windows from short, overlapping chunks of a sequence.

Positions are bucketed into chunks, and the first tokens of each chunk are also copied to the previous chunk. Every
window is then fully contained in exactly one chunk, so chunks are independent regardless of sequence length. Each
chunk becomes one row with an array of tokens, and its windows are slices of that array.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, collect_set, sort_array, struct

from windrow.settings import require_positive

_MIN_CHUNK_TOKENS = 256

# SQL to concatenate context vectors, by type. array_join does not support binary, but Spark strings can hold any bytes.
_CONCAT_SQL_BY_TYPE = {
    "array": "flatten({})",
    "string": "array_join({}, '')",
    "binary": "binary(array_join(cast({} AS array<string>), ''))",
}


def position_bucket_sql(bucket_size: int) -> str:
    """Return SQL for the bucket index of ``pos``. Unlike ``div``, it always rounds down."""
    return f"(pos div {bucket_size} - int(pos % {bucket_size} < 0))"


def with_overlap(
    tokens: DataFrame, window_size: int, bucket_size: int, bucket_col: str
) -> DataFrame:
    """Emit each token once per bucket in which a window containing it starts, with the index in ``bucket_col``."""
    bucket = position_bucket_sql(bucket_size)
    buckets = f"if(pmod(pos, {bucket_size}) < {window_size}, array({bucket} - 1, {bucket}), array({bucket}))"
    return tokens.selectExpr("*", f"explode({buckets}) AS {bucket_col}")


def chunk_length(window_size: int) -> int:
    """Return a chunk length small enough to fit in one row and large enough to keep the overlap overhead low."""
    require_positive(window_size=window_size)
    return max(_MIN_CHUNK_TOKENS, 4 * window_size)


@dataclass(frozen=True)
class Chunking:
    """Transforms tokens (``group``, ``pos``, ``token_id``, ...) into windows within each ``group``."""

    window_size: int
    group: str

    def deal(self, tokens: DataFrame) -> DataFrame:
        """Assign each token a ``_chunk``, duplicating the tokens at the start of a chunk into the previous one."""
        return with_overlap(
            tokens, self.window_size, chunk_length(self.window_size), "_chunk"
        )

    def close(self, chunk_tokens: DataFrame, drop_repeats: bool = False) -> DataFrame:
        """Aggregate to one row per chunk, with ``_tokens`` sorted by position.

        The array size is bounded by the chunk length. With ``drop_repeats``, the bound also holds for input with
        duplicate rows, and each task deduplicates before the shuffle.
        """
        token = struct(
            "pos",
            *(
                name
                for name in chunk_tokens.columns
                if name not in (self.group, "_chunk", "pos")
            ),
        )
        tokens = collect_set(token) if drop_repeats else collect_list(token)
        return chunk_tokens.groupBy(self.group, "_chunk").agg(
            sort_array(tokens).alias("_tokens")
        )

    def open(self, chunks: DataFrame) -> DataFrame:
        """Explode chunks back into token rows; the inverse of ``close``."""
        return chunks.selectExpr(self.group, "_chunk", "inline(_tokens)")

    def windows(self, chunks: DataFrame) -> DataFrame:
        """Return one row per ``group`` and ``pos`` that starts a contiguous context and target.

        Rows have ``context_ids`` and ``target_id``, plus ``features`` and ``target_vec`` if the tokens have a ``vec``.
        Any other token column becomes an array over the window's positions, with the target last.
        """
        size = self.window_size
        token_schema = chunks.schema["_tokens"].dataType.elementType

        def context_sql(name: str, length: int = size) -> str:
            return f"slice({name}, _first + 1, {length})"

        def target_sql(name: str) -> str:
            return f"get({name}, _first + {size})"

        columns = {
            "pos": "_start",
            "context_ids": context_sql("token_id"),
            "target_id": target_sql("token_id"),
        }
        if "vec" in token_schema.names:
            concat_template = _CONCAT_SQL_BY_TYPE[
                token_schema["vec"].dataType.typeName()
            ]
            columns |= {
                "features": concat_template.format(context_sql("vec")),
                "target_vec": target_sql("vec"),
            }
        columns |= {
            name: context_sql(name, size + 1)
            for name in token_schema.names
            if name not in ("pos", "token_id", "vec")
        }
        window_fields = ", ".join(f"{expr} AS {name}" for name, expr in columns.items())
        return (
            chunks.selectExpr(
                self.group, *(f"_tokens.{name}" for name in token_schema.names)
            )
            .selectExpr("*", "posexplode(pos) AS (_first, _start)")
            .filter(f"{target_sql('pos')} - _start = {size}")
            # Use a generator: Spark would collapse a plain projection into later steps, which would then copy whole chunks.
            .selectExpr(self.group, f"inline(array(struct({window_fields})))")
        )

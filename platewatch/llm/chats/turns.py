"""Order and number the turns of conversations of any length."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, lit, octet_length, substring, xxhash64

from platewatch.llm.documents import text_or_empty
from platewatch.operators.sequences import Lag, with_window_columns

# The two halves of a 128-bit hash of a turn's role and full text.
CONTENT_HASH_COLUMNS = ("high", "low")
# Keep sort keys short, because they are broadcast as the range boundaries of long conversations.
_SORT_CHARS = 48


def number_turns(turns: DataFrame, lags: Mapping[str, Lag] | None = None) -> DataFrame:
    """Return each turn with its ``CONTENT_HASH_COLUMNS``, text size ``n_bytes``, ``lags`` and 1-based ``place``.

    A null role or text is treated as empty, a null ``turn`` sorts first, and rows with a null ``conv_id`` form one
    conversation. Ties on ``turn`` are broken by a prefix of the role and text, then by hash. Duplicate rows are kept.
    """
    filled = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    hashes = {
        name: xxhash64(lit(name), "role", "text") for name in CONTENT_HASH_COLUMNS
    }
    sort_key = substring(
        concat_ws("\0", "role", substring("text", 1, _SORT_CHARS)), 1, _SORT_CHARS
    )
    keyed = filled.withColumns(
        {**hashes, "n_bytes": octet_length("text").cast("bigint"), "sort_key": sort_key}
    )
    return with_window_columns(
        keyed, "conv_id", ["turn", "sort_key", *CONTENT_HASH_COLUMNS], lags
    ).drop("sort_key")
